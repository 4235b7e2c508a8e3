"""Tests for physical plan properties that jobs depend on to run at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from patchrank.operators.relational import look_up
from patchrank.plans.selection import DERIVED_TABLES
from patchrank.plans.tables import Tables
from patchrank.queries import backtest, cves
from tests.support.odd_inputs import generate_edge_case_inputs
from tests.support.tables import settings_of


def plan_of(table) -> str:
    with redirect_stdout(io.StringIO()) as output:
        table.explain("formatted")
    return output.getvalue()


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings_of(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield


def test_derived_tables_avoid_python_udfs_cross_joins_and_unpartitioned_windows(
    spark, sample_dir, written
):
    tables = Tables(spark, sample_dir)
    result_dfs = [
        getattr(tables, name)
        for name in (*DERIVED_TABLES, "status", "recent_kev", "ticket_actions")
    ]
    assert len(written) > 5
    for plan in map(plan_of, result_dfs + written):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|Python|InPandas|InArrow", plan
        )
        assert not re.search(
            r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))", plan
        )


def test_records_are_partially_deduplicated_before_single_shuffle_and_parsed_once(
    spark, sample_dir
):
    plan = plan_of(cves.chosen_cvss(spark, sample_dir))
    assert "row_number(), 1, Partial" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert (
        plan.count(
            "from_json(StructField(values,ArrayType(MapType(StringType,ArrayType"
        )
        == 1
    )
    assert re.search(
        r"ReadSchema: struct<cve_id:string,source_identifier:string,last_modified:\w+,metrics:string,loaded_at:\w+>",
        plan,
    )


def test_score_scans_push_down_date_filters(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    assert re.search(
        r"PushedFilters: .*EqualTo\(score_date,", plan_of(tables.latest_scores)
    )
    assert re.search(
        r"PushedFilters: .*In\(score_date,", plan_of(tables.decision_scores)
    )


def test_reloads_are_resolved_without_shuffling_the_scores(spark, sample_dir):
    assert "BroadcastHashJoin LeftSemi" in plan_of(
        Tables(spark, sample_dir).epss_history
    )


@pytest.mark.parametrize(
    "query",
    [
        backtest.backtest_carry_over,
        backtest.learned_exploit_ranking,
        backtest.backtest_report,
    ],
)
def test_scores_are_joined_to_cves_once(spark, inputs, written, query):
    result_df = query(spark, inputs(**generate_edge_case_inputs(1)))
    plans = [plan_of(df) for df in [*written, result_df]]
    assert (
        sum("epss_scores.parquet" in plan and "published_on" in plan for plan in plans)
        == 1
    )


@pytest.mark.parametrize("by_version", [True, False])
def test_increments_are_applied_without_shuffling_or_sorting_base_table(
    spark, warehouse, by_version
):
    for version, row_count in enumerate([1000, 20, 10]):
        df = spark.range(row_count).selectExpr("id", f"{version} AS version")
        with warehouse.change() as txn:
            if by_version:
                txn.merge("wide", df, "id", ["version"])
            else:
                txn.replace_groups("wide", df, df.select("id"))
    result_df = warehouse.read("wide")
    tree_lines = plan_of(result_df).split("\n\n")[0].splitlines()[1:]
    nodes = [(re.search("[A-Z]", line).start(), line) for line in tree_lines]
    base_scan_indices = [
        index for index, line in enumerate(tree_lines) if "spark_catalog" in line
    ]
    assert base_scan_indices and plan_of(result_df).count("Bucketed: true") == len(
        base_scan_indices
    )
    for index in base_scan_indices:
        depth = nodes[index][0]
        for indent, line in reversed(nodes[:index]):
            assert indent >= depth or not re.search("Exchange|Sort ", line)
            depth = min(depth, indent)
    assert sorted(result_df.groupBy("version").count().collect()) == [
        (0, 980),
        (1, 10),
        (2, 10),
    ]
    assert not spark.catalog.listTables(pattern="patchrank_*")


def test_lookup_against_own_aggregate_uses_skew_join(spark):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id, -1) AS key", "md5(string(id)) AS value"
    )
    joined_df = look_up(df, df.groupBy("key").count(), ["key"]).selectExpr(
        "max(value)", "sum(count)"
    )
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with settings_of(
        spark, {f"spark.sql.adaptive.{setting}": "256k" for setting in size_settings}
    ):
        joined_df.collect()
    assert "skew=true" in plan_of(joined_df)
