from math import inf, nan

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet
import pytest
from pyspark.errors import SparkRuntimeException

from patchrank.llm import top_k as search
from patchrank.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from patchrank.llm.top_k import BlockIndex, top_k
from tests.llm.support import table, with_extra_columns
from tests.support.tables import values

VECTORS_SCHEMA = "vec_id BIGINT, weights ARRAY<BIGINT>"


def brute_force_top_k(queries: dict, vectors: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries.items()):
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def test_breaks_ties_consistently_across_segments_and_batches(spark, many_partitions):
    vectors = dict(
        enumerate(
            np.random.default_rng(1).integers(-2, 3, (300, 4)).tolist(), start=-100
        )
    )
    queries = {
        vec_id: weights for vec_id, weights in vectors.items() if vec_id % 3 == 0
    }
    result_df = top_k(
        *(table(spark, VECTORS_SCHEMA, rows.items()) for rows in (queries, vectors)),
        7,
        block_size=4,
        max_rows=45
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        queries, vectors, 7
    )


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(2)
    weights = np.repeat(rng.integers(-100, 100, (100, 32)), 32, axis=0) + rng.integers(
        -3, 4, (3200, 32)
    )
    index = BlockIndex(np.arange(3200), weights, 16)
    query_ids = np.arange(0, 3200, 160)
    expected = brute_force_top_k(
        {i: weights[i].tolist() for i in query_ids},
        dict(enumerate(weights.tolist())),
        5,
    )
    assert index.search(query_ids, weights[query_ids], 5, True).T.tolist() == [
        [row[0], *row[2:]] for row in expected
    ]
    assert index.blocks_scored < 0.05 * len(query_ids) * 200


def test_handles_edge_cases_and_scores_beyond_double_precision(spark):
    int32_max = 2**31 - 1
    valid_vectors = {
        1: [int32_max, 1],
        2: [int32_max, 2],
        3: [int32_max, 3],
        4: [],
        5: [-1],
        6: [0, 1, 9],
    }
    ignored_rows = [(None, [1, 1]), (7, None), (8, [1, None]), (5, [-2]), (5, [-1])]
    input_df = with_extra_columns(
        table(spark, VECTORS_SCHEMA, [*valid_vectors.items(), *ignored_rows]),
        "segment",
        "score",
        "place",
    )
    assert sorted(
        map(tuple, top_k(input_df, input_df, 9).collect())
    ) == brute_force_top_k(valid_vectors, valid_vectors, 9)
    assert values(top_k(input_df.where("vec_id = 6"), input_df, 1, skip_own=False)) == [
        (6, 1, 6, 82)
    ]


def test_prunes_most_segments_for_clustered_vectors(spark, monkeypatch):
    probe_counts = []
    original_in_tiles = search._in_tiles

    def record_probes(routed_df, segments_df, *args):
        probe_counts.append(
            routed_df.count() if "weights" in segments_df.columns else 0
        )
        return original_in_tiles(routed_df, segments_df, *args)

    monkeypatch.setattr(search, "_in_tiles", record_probes)
    rng = np.random.default_rng(4)
    weights = np.repeat(rng.integers(-100, 100, (40, 32)), 16, axis=0) + rng.integers(
        -3, 4, (640, 32)
    )
    vectors = dict(enumerate(weights.tolist()))
    queries = {vec_id: vectors[vec_id] for vec_id in range(0, 640, 50)}
    result_df = top_k(
        *(table(spark, VECTORS_SCHEMA, rows.items()) for rows in (queries, vectors)),
        5,
        block_size=4,
        max_rows=16
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        queries, vectors, 5
    )
    assert len(queries) <= sum(probe_counts) < 0.05 * len(queries) * 40


def test_supports_large_magnitudes_and_raises_only_if_returned_score_overflows(
    spark, tmp_path
):
    def run_query(vectors: dict) -> list[tuple]:
        float_vectors = pa.array(list(vectors.values()), pa.list_(pa.float32()))
        embeddings = pa.table({"vec_id": list(vectors), "embedding": float_vectors})
        pyarrow.parquet.write_table(embeddings, tmp_path / "embeddings.parquet")
        return sorted(map(tuple, nearest_vectors(spark, str(tmp_path)).collect()))

    large_vectors = {0: [1, 0], 1: [2e7, 0], 2: [0.5, 0], 50: [0, 2e7]}
    cancelling_vectors = {
        0: [1, 1, 1],
        1: [2.0**100, -(2.0**100), 3],
        2: [-(2.0**100)],
        **dict.fromkeys(range(3, 7), [-1]),
    }
    for vectors, expected_count in ((large_vectors, 6), (cancelling_vectors, 5)):
        weights = {
            vec_id: [int(256 * x) for x in vector] for vec_id, vector in vectors.items()
        }
        expected = brute_force_top_k(
            {vec_id: weights[vec_id] for vec_id in weights if vec_id % 50 == 0},
            weights,
            5,
        )
        assert len(expected) == expected_count and run_query(vectors) == expected
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        run_query({0: [1], 1: [-(2.0**100)]})


def test_returns_no_rows_when_either_input_is_empty(spark):
    non_empty_df = table(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = table(spark, VECTORS_SCHEMA, [])
    assert (
        top_k(non_empty_df, empty_df, 1).isEmpty()
        and top_k(empty_df, non_empty_df, 1).isEmpty()
    )


def test_nearest_vectors_matches_reference_sql(spark, tmp_path):
    vectors = np.random.default_rng(3).normal(0, 0.1, (400, 16)).tolist()
    vectors[50], vectors[100][0], vectors[150][3], vectors[7][1], vectors[9] = (
        None,
        nan,
        None,
        -inf,
        vectors[0],
    )
    embeddings = pa.table(
        {"vec_id": range(400), "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    pyarrow.parquet.write_table(embeddings, tmp_path / "embeddings.parquet")
    expected = (
        duckdb.connect()
        .register("embeddings", embeddings)
        .sql(NEAREST_VECTORS_SQL)
        .fetchall()
    )
    assert len(expected) == 25 and values(
        nearest_vectors(spark, str(tmp_path))
    ) == sorted(expected, key=repr)
