import pytest

from patchrank.operators.relational import hash_join
from patchrank.plans.tables import Tables
from tests.support.odd_inputs import generate_edge_case_inputs
from tests.support.plans import get_query_plan
from tests.support.tables import settings_of, values


def test_backtest_reach_shuffles_only_scores_of_exploited_cves(spark, inputs):
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_lines = get_query_plan(
            Tables(spark, inputs(**generate_edge_case_inputs(1))).backtest_reach
        ).splitlines()
    assert not any(
        "SortMergeJoin" in line and "LeftSemi" in line for line in plan_lines
    )


def test_backtest_candidates_plan_has_no_sort(spark, inputs):
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Sort" not in get_query_plan(
            Tables(spark, inputs(**generate_edge_case_inputs(1))).backtest_candidates
        )


@pytest.mark.parametrize(
    ("task_rows", "method"), [(100, "BroadcastHashJoin"), (5, "ShuffledHashJoin")]
)
def test_hash_join_matches_default_join_and_partitions_large_build_side(
    spark, task_rows, method
):
    df = spark.range(1000).selectExpr("nullif(id % 120, 7) AS key", "id")
    summary_df = spark.range(100).selectExpr("nullif(id, 9) AS key", "-id AS value")
    joined_df = hash_join(df, summary_df, "key", task_rows)
    assert method in get_query_plan(joined_df) and "Sort" not in get_query_plan(
        joined_df
    )
    assert joined_df.rdd.getNumPartitions() >= 100 / task_rows
    assert values(joined_df) == values(df.join(summary_df, "key"))
