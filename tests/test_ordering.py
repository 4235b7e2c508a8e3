from random import Random

import pyarrow
import pytest
from pyspark.sql.functions import desc_nulls_last, input_file_name

from patchrank.operators.ordering import (
    range_join,
    rank_subset,
    with_group_rank,
    with_rank,
)
from tests.support.plans import capture_write_plans
from tests.support.tables import settings_of, values


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing, which would sort small tables in one partition and hide wrong offsets."""
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_with_rank_assigns_consecutive_ranks_and_distributes_skewed_values(spark):
    df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id % 11 END AS score"
    )
    ranked_df = with_rank(df, [desc_nulls_last("score"), "id"], "rank")
    sorted_rows = sorted(
        ranked_df.collect(),
        key=lambda row: (row.score is None, -(row.score or 0), row.id),
    )
    assert [row["rank"] for row in sorted_rows] == list(range(1, 3001))
    task_counts_df = (
        ranked_df.select(input_file_name().alias("file")).groupBy("file").count()
    )
    assert task_counts_df.where("count >= 700").isEmpty()


def test_with_group_rank_starts_at_one_for_groups_spanning_partitions(spark):
    df = spark.range(1000).selectExpr("id", "IF(id < 900, 0, id div 10) AS team")
    expected = [(id, id + 1 if id < 900 else id % 10 + 1) for id in range(1000)]
    assert (
        sorted(values(with_group_rank(df, ["team"], ["id"], "rank"), "id", "rank"))
        == expected
    )


def test_with_rank_handles_empty_input(spark):
    assert with_rank(spark.range(0), ["id"], "rank").collect() == []


@pytest.mark.parametrize("block_size", [4, 1000])
def test_range_join_matches_brute_force_join(spark, block_size):
    rng = Random(0)
    keys = ["hot"] * 20 + ["warm"] * 5 + ["cold", None]
    points = [
        {"key": rng.choice(keys), "value": rng.choice([None, *range(40)]), "point": n}
        for n in range(90)
    ]
    intervals = [
        {
            "key": rng.choice([*keys, "unused"]),
            "low": rng.randrange(40),
            "high": rng.choice([None, *range(45)]),
        }
        for _ in range(120)
    ]
    intervals += intervals[:20]
    expected = [
        (point["point"], interval["low"], interval["high"])
        for point in points
        for interval in intervals
        if None not in (*point.values(), *interval.values())
        and point["key"] == interval["key"]
        and interval["low"] <= point["value"] < interval["high"]
    ]
    input_dfs = (
        spark.createDataFrame(pyarrow.Table.from_pylist(rows))
        for rows in (points, intervals)
    )
    joined_df = range_join(
        *input_dfs,
        on="key",
        value="value",
        low="low",
        high="high",
        block_size=block_size,
    )
    assert sorted(values(joined_df, "point", "low", "high")) == sorted(expected)


@pytest.mark.parametrize(
    ("block_size", "broadcast_bytes"), [(1, "10m"), (7, "-1"), (2**16, "-1")]
)
def test_rank_subset_counts_all_rows_but_writes_only_the_subset(
    spark, written, block_size, broadcast_bytes
):
    team_expr = "int(IF(id % 2 = 0, -1, id % 3)) AS team"
    tag_expr = "IF(id % 3 < 2 AND id % 7 < 2, id, NULL) AS tag"
    df = spark.range(5000, numPartitions=5).selectExpr(
        team_expr, "xxhash64(id) AS key", tag_expr
    )
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        ranked_df = rank_subset(
            df, df.where("tag IS NOT NULL"), "team", "key", "tag", block_size
        )
    team_window = "OVER (PARTITION BY team"
    reference_df = df.selectExpr(
        "team",
        "tag",
        f"row_number() {team_window} ORDER BY key)",
        f"count(*) {team_window})",
    )
    assert values(ranked_df) == values(reference_df.where("tag IS NOT NULL"))
    assert max(written_df.count() for written_df in written) == ranked_df.count()


@pytest.mark.parametrize(
    "options", [{}, {"broadcast_keys": 99}], ids=["few keys", "too many keys"]
)
def test_block_join_avoids_sort_merge_and_shuffles_only_above_broadcast_limit(
    spark, monkeypatch, options
):
    plans = capture_write_plans(spark, monkeypatch, "_within")
    df = spark.range(1000).selectExpr(
        "int(id % 2) AS team", "id AS key", "IF(id % 20 < 2, id, NULL) AS tag"
    )
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ranked_df = rank_subset(
            df, df.where("tag IS NOT NULL"), "team", "key", "tag", 16, **options
        )
    assert sorted(values(ranked_df)) == sorted(
        (n % 2, n, n // 2 + 1, 500) for n in range(1000) if n % 20 < 2
    )
    (plan,) = plans
    assert "SortMergeJoin" not in plan
    assert ("ShuffledHashJoin" in plan) == bool(options)
