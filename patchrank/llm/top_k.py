"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, SIGIR 2024).

A vector is an array of integer weights, one per term. Vectors with adjacent ids form a block, which stores each
term's maximum weight and, for negative query weights, its minimum. Summed over a query's terms, these give an upper
bound on every score in the block. A query scores blocks through the forward index in descending order of upper bound,
and stops once a bound falls below its k-th best score. Pruning is effective when adjacent ids have similar vectors.

The index is partitioned into segments of bounded size, each with its own upper bounds. A query first searches the
segment with the highest bound. Its k-th score from that segment then acts as a threshold, and it is routed only to
segments whose bound meets it. Each task searches one segment for one batch of queries, so neither side is broadcast
or collected on a single machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, explode, expr, lit, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patchrank.llm.batches import (
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
    prepare_workers,
)
from patchrank.operators.ordering import with_rank
from patchrank.operators.relational import look_up
from patchrank.sources.scratch import materialize

_NO_SCORE = np.iinfo(np.int64).min
# Scores saturate at this magnitude, keeping their sign.
_OVERFLOW_SCORE = np.iinfo(np.int64).max
_QUERY_BATCH_SIZE = 256
_MIN_SEGMENT_BLOCKS = 16


def quantize(vector: str, scale: int = 256) -> Column:
    """Compute ``floor(scale * x)`` per component, or null if the vector is null or contains a null, NaN or infinity.

    Weights are returned as doubles, which represent them exactly regardless of magnitude.
    """
    is_finite = (
        f"forall({vector}, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    quantized = f"IF(abs(x) < {2**53 // scale}, double(floor({scale} * double(x))), {scale} * double(x))"
    return expr(f"IF({is_finite}, transform({vector}, x -> {quantized}), NULL)")


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own: bool = True,
    block_size: int = 16,
    max_rows: int = 16384,
) -> DataFrame:
    """Return up to ``k`` highest-scoring vectors per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``weights``, with whole-number weights stored as integers or doubles. ``skip_own``
    excludes the vector with the same id as the query. Ties are broken by ascending id. ``max_rows`` limits the
    segment size and the average query batch size.

    Scores are exact for weights of any magnitude; an error is raised only if a returned score overflows BIGINT. Short
    and empty vectors are zero-padded. Rows with a null id, vector or weight are dropped. Rows with the same id are
    deduplicated, keeping the lexicographically greatest vector. If either input is empty, the result is empty. Other
    columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    prepare_workers(spark)
    index = with_rank(_prepare_vectors(vectors), ["vec_id"], "place")
    queries = materialize(_prepare_vectors(queries).toDF("query_id", "query_weights"))
    num_vectors = index.count()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    segment_rows = min(
        max_rows,
        max(ceil(num_vectors / num_partitions), _MIN_SEGMENT_BLOCKS * block_size),
    )
    index = index.selectExpr(
        f"(place - 1) div {segment_rows} AS part", "vec_id", "weights"
    )

    # Like the vectors, the segment summaries are searched in partitions of bounded size.
    summaries = materialize(
        index.groupBy("part").applyInArrow(
            _summarize_segment, "segment BIGINT, maxima ARRAY<DOUBLE>"
        )
    )
    summaries = summaries.withColumn("part", expr(f"segment div {max_rows}"))
    summary_parts = expr(
        f"explode(sequence(0L, {max(num_vectors - 1, 0) // segment_rows // max_rows}))"
    )

    def search_segment(segment: pa.Table, steps: Iterator[pa.Table]) -> Iterator[list]:
        segment = segment.sort_by("vec_id")
        block_index = BlockIndex(
            segment["vec_id"].to_numpy(), _to_matrix(segment["weights"]), block_size
        )
        for query_batch in steps:
            ids, thresholds = (
                query_batch[name].to_numpy() for name in ("query_id", "floor")
            )
            yield list(
                block_index.search(
                    ids,
                    _to_matrix(query_batch["query_weights"]),
                    k,
                    skip_own,
                    thresholds,
                )
            )

    def search(routed: DataFrame) -> DataFrame:
        return _in_tiles(
            routed,
            index,
            max_rows,
            search_segment,
            "query_id BIGINT, vec_id BIGINT, score BIGINT",
        )

    def route(with_thresholds: DataFrame) -> DataFrame:
        schema = "query_id BIGINT, best STRUCT<bound: DOUBLE, segment: BIGINT>, segments ARRAY<BIGINT>"
        return materialize(
            _in_tiles(
                with_thresholds.withColumn("part", summary_parts),
                summaries,
                max_rows,
                _route_queries,
                schema,
            )
        )

    routes_by_query = route(queries.withColumn("floor", lit(float("inf")))).groupBy(
        "query_id"
    )
    queries = materialize(
        queries.join(
            routes_by_query.agg(expr("max(best).segment AS first")), "query_id"
        )
    )
    initial_hits = materialize(
        search(queries.selectExpr("*", "first AS part", f"{_NO_SCORE}L AS floor"))
    )

    kth_scores = initial_hits.groupBy("query_id").agg(
        expr(f"IF(count(*) = {k}, min(score), NULL) AS kth")
    )
    with_thresholds = queries.join(kth_scores, "query_id", "left").withColumn(
        "floor", expr(f"coalesce(kth, {_NO_SCORE}L)")
    )
    routed = (
        with_thresholds.join(route(with_thresholds), "query_id")
        .withColumn("part", explode("segments"))
        .where("part <> first")
    )
    hits = initial_hits.union(
        search(routed.select("part", "query_id", "query_weights", "floor"))
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    overflow_error = (
        "raise_error('a best score of query ' || query_id || ' does not fit a BIGINT')"
    )
    ranked = hits.withColumn("rank", rank).where(f"rank <= {k}")
    return ranked.selectExpr(
        "query_id",
        "rank",
        "vec_id",
        f"IF(abs(score) = {_OVERFLOW_SCORE}, {overflow_error}, score) AS score",
    )


class BlockIndex:
    """Per-block forward index and term maxima for one segment. ``ids`` must be sorted in ascending order."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, block_size: int) -> None:
        row_indices = np.arange(ceil(len(ids) / block_size) * block_size).reshape(
            -1, block_size
        )
        self.is_filler = row_indices >= len(ids)
        row_indices = np.minimum(row_indices, len(ids) - 1)
        self.ids = ids[row_indices]
        self._exact = weights[row_indices]
        self.forward, self.maxima = _to_clipped_ints(self._exact), _term_maxima(
            self._exact
        )
        self._largest = np.abs(self.maxima).max(axis=1, initial=0)
        self.blocks_scored = 0

    def search(
        self,
        query_ids: np.ndarray,
        weights: np.ndarray,
        k: int,
        skip_own: bool,
        thresholds: np.ndarray | int = _NO_SCORE,
    ) -> np.ndarray:
        """Return query ids, vector ids and scores for each query's top ``k`` hits at or above its threshold.

        The search is vectorized across queries: each iteration scores one block per active query.
        """
        weights, thresholds = _pad_or_truncate(
            weights, self.forward.shape[2]
        ), np.broadcast_to(thresholds, len(weights))
        bounds = _score_upper_bounds(weights, self.maxima)
        int_weights = _to_clipped_ints(weights)
        l1_norms = np.abs(weights * 1.0).sum(axis=1)

        best_scores = np.full((len(weights), k), _NO_SCORE)
        best_ids = np.zeros((len(weights), k), np.int64)
        active = np.arange(len(weights))
        for next_blocks in np.argsort(-bounds, axis=1).T:
            cutoffs = np.maximum(best_scores[:, -1], thresholds)
            active = active[bounds[active, next_blocks[active]] >= cutoffs[active]]
            if not len(active):
                break
            blocks = next_blocks[active]
            self.blocks_scored += len(blocks)
            ids, scores = self.ids[blocks], np.einsum(
                "qvt,qt->qv", self.forward[blocks], int_weights[active]
            )
            for overflow_row in np.flatnonzero(
                l1_norms[active] * self._largest[blocks] >= 2.0**62
            ):
                exact_scores = _to_python_ints(
                    self._exact[blocks[overflow_row]]
                ) @ _to_python_ints(weights[active[overflow_row]])
                scores[overflow_row] = [
                    max(-_OVERFLOW_SCORE, min(score, _OVERFLOW_SCORE))
                    for score in exact_scores
                ]
            scores[
                self.is_filler[blocks] | (skip_own & (ids == query_ids[active, None]))
            ] = _NO_SCORE

            has_candidate = scores.max(axis=1) >= cutoffs[active]
            to_update = active[has_candidate]
            scores, ids = np.hstack(
                [best_scores[to_update], scores[has_candidate]]
            ), np.hstack([best_ids[to_update], ids[has_candidate]])
            top_indices = np.lexsort((ids, ~scores))[:, :k]
            best_scores[to_update], best_ids[to_update] = (
                np.take_along_axis(values, top_indices, 1) for values in (scores, ids)
            )
        is_hit = (best_scores != _NO_SCORE) & (best_scores >= thresholds[:, None])
        return np.stack(
            [
                np.repeat(query_ids, is_hit.sum(axis=1)),
                best_ids[is_hit],
                best_scores[is_hit],
            ]
        )


def _in_tiles(
    queries: DataFrame,
    parts: DataFrame,
    max_rows: int,
    work: Callable[[pa.Table, Iterator[pa.Table]], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Cogroup each partition (``part``) with each batch of queries routed to it, and apply ``work``.

    Partitions are replicated once per query batch, so those with no queries are skipped.
    """
    batch_counts = materialize(
        queries.groupBy("part").agg(expr(f"ceil(count(*) / {max_rows}) AS batches"))
    )
    batched_queries = look_up(queries, batch_counts, ["part"]).withColumn(
        "batch", expr("pmod(xxhash64(query_id), batches)")
    )
    replicated_parts = parts.join(
        batch_counts.selectExpr("part", "explode(sequence(0L, batches - 1)) AS batch"),
        "part",
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_tile(batch: pa.Table, part: pa.Table) -> pa.Table:
        query_batches = (
            batch.slice(start, _QUERY_BATCH_SIZE)
            for start in range(0, len(batch), _QUERY_BATCH_SIZE)
        )
        results = work(part, query_batches) if len(part) else []
        return pa.Table.from_batches(
            [pa.record_batch(result, arrow_schema) for result in results], arrow_schema
        )

    return (
        batched_queries.groupBy("part", "batch")
        .cogroup(replicated_parts.groupBy("part", "batch"))
        .applyInArrow(process_tile, schema)
    )


def _summarize_segment(segment: pa.Table) -> pa.Table:
    maxima = _term_maxima(_to_matrix(segment["weights"])[None])[0]
    return pa.table(
        {
            "segment": segment["part"][:1],
            "maxima": to_list_array(np.array([0, len(maxima)]), maxima),
        }
    )


def _route_queries(summaries: pa.Table, steps: Iterator[pa.Table]) -> Iterator[list]:
    """For each query, find the segment with the highest upper bound and all segments that meet its threshold."""
    segments = summaries["segment"].to_numpy()
    maxima = _to_matrix(summaries["maxima"])
    for query_batch in steps:
        bounds = _score_upper_bounds(
            _pad_or_truncate(
                _to_matrix(query_batch["query_weights"]), maxima.shape[1] // 2
            ),
            maxima,
        )
        best = pa.StructArray.from_arrays(
            [bounds.max(axis=1), segments[bounds.argmax(axis=1)]], ["bound", "segment"]
        )
        is_candidate = bounds >= query_batch["floor"].to_numpy()[:, None]
        candidates = to_list_array(
            lengths_to_offsets(is_candidate.sum(axis=1)),
            segments[np.nonzero(is_candidate)[1]],
        )
        yield [query_batch["query_id"].to_numpy(), best, candidates]


def _term_maxima(groups: np.ndarray) -> np.ndarray:
    """Return each term's maximum and negated minimum weight, interleaved, for each group of vectors."""
    return np.stack(
        [groups.max(axis=1) * 1.0, groups.min(axis=1) * -1.0], axis=2
    ).reshape(len(groups), -1)


def _score_upper_bounds(weights: np.ndarray, maxima: np.ndarray) -> np.ndarray:
    weights_by_sign = np.maximum(
        weights[:, :, None] * np.array([1.0, -1.0]), 0
    ).reshape(len(weights), -1)
    # The margin covers rounding error when the sums exceed a double's 53 bits of precision.
    return np.maximum(weights_by_sign @ (maxima + 1e-9 * np.abs(maxima)).T, _NO_SCORE)


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    element_type = (
        "DOUBLE"
        if dict(rows.select("weights").dtypes)["weights"]
        in ("array<double>", "array<float>")
        else "BIGINT"
    )
    typed = rows.selectExpr(
        "bigint(vec_id) AS vec_id", f"CAST(weights AS ARRAY<{element_type}>) AS weights"
    )
    max_valid_vector = expr(
        "max(IF(forall(weights, weight -> weight - weight = 0), weights, NULL)) AS weights"
    )
    return (
        typed.where("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(max_valid_vector)
        .where("weights IS NOT NULL")
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    offsets, weights = unpack_list_array(vectors.combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max()), weights.dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = weights
    return matrix


def _pad_or_truncate(weights: np.ndarray, num_terms: int) -> np.ndarray:
    return np.pad(
        weights[:, :num_terms], [(0, 0), (0, max(0, num_terms - weights.shape[1]))]
    )


def _to_clipped_ints(weights: np.ndarray) -> np.ndarray:
    """Clip weights to a magnitude of ``2**62`` and cast them to int64.

    Scores stay exact: either a clipped weight is multiplied by zero, or the score is recomputed from exact weights.
    """
    return weights.clip(-(2**62), 2**62).astype(np.int64)


def _to_python_ints(weights: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(weights)
