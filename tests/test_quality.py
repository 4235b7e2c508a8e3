"""Tests that each data quality check detects an injected violation."""

from datetime import timedelta

import pytest

from patchrank.operators import quality
from patchrank.queries.quality import check_column_rules, check_unique_keys
from patchrank.schemas import TableContract
from patchrank.sources.inputs import literal_table
from tests.support import builders as b
from tests.support.plans import get_query_plan
from tests.support.tables import values

CONTRACT = TableContract(
    "pets",
    {"id": "int", "name": "string", "legs": "int"},
    key=("id",),
    required=("name",),
)


def test_contract_violations_are_counted(spark):
    pets_df = literal_table(
        spark,
        "id BIGINT, name STRING, colour STRING",
        [(1, "a", "x"), (1, None, "x"), (1, None, "x")],
    )
    violations_df = quality.contract_violations(pets_df, CONTRACT).drop("table_name")
    assert values(violations_df) == [
        ("not_null:name", 2),
        ("schema", 3),
        ("unique_key", 1),
    ]


def test_conform_rejects_type_mismatch_instead_of_casting(spark):
    with pytest.raises(TypeError, match="legs"):
        CONTRACT.conform(literal_table(spark, "id INT, name STRING, legs DOUBLE", []))


def test_backtest_invariants_fail_on_missing_rows_duplicates_or_decreasing_coverage(
    spark,
):
    ranks = literal_table(
        spark,
        "strategy STRING",
        [("sound",), ("doubled",), ("doubled",), ("regressed",)],
    )
    reach = literal_table(spark, "reach STRING", [("rankable",), ("other",)])
    coverage = literal_table(
        spark,
        "strategy STRING, budget INT, coverage DOUBLE",
        [
            ("sound", 1, 0.5),
            ("sound", 10, 0.5),
            ("regressed", 2, 0.5),
            ("regressed", 10, 0.4),
        ],
    )
    assert values(
        quality.backtest_invariants(
            ranks, reach, coverage, ["sound", "lost", "doubled", "regressed"]
        )
    ) == [
        ("doubled", 2, 1, 0, False),
        ("lost", 0, 1, 0, False),
        ("regressed", 1, 1, 1, False),
        ("sound", 1, 1, 0, True),
    ]


def test_freshness_warns_after_two_days_and_errors_after_seven(spark):
    df = literal_table(spark, "loaded_at TIMESTAMP_NTZ", [(b.LOADED_AT,)])
    check_times = [
        b.LOADED_AT + timedelta(days=days, seconds=seconds)
        for days in (2, 7)
        for seconds in (0, 1)
    ]
    statuses = [
        row.status
        for row in quality.check_freshness(df, check_times)
        .orderBy("checked_at")
        .collect()
    ]
    assert statuses == ["pass", "warn", "warn", "error"]


def test_row_count_mismatch_is_reported(spark):
    assert values(quality.check_row_count(spark.range(3), 4)) == [(4, 3)]
    assert quality.check_row_count(spark.range(4), 4).isEmpty()


def test_checks_accept_custom_rules_and_keys(spark, inputs):
    data_dir = inputs(kev_entries=[b.make_kev_entry(1), b.make_kev_entry(2)])
    rule_results_df = check_column_rules(
        spark, data_dir, {"kev_entries": [quality.not_null("due_date")]}
    )
    assert values(rule_results_df.where("violations > 0")) == [
        ("due_date_filled", 2, 2)
    ]
    spark.range(3).selectExpr("id % 2 AS team").write.parquet(
        f"{data_dir}/owners.parquet"
    )
    duplicates_df = check_unique_keys(
        spark, data_dir, {"kev_entries": ["product", "date_added"], "owners": ["team"]}
    )
    assert values(duplicates_df) == [
        ("kev_entries", "Widget|2025-09-01", 2),
        ("owners", "0", 2),
    ]


def test_duplicate_counts_are_exact_across_partitions_with_null_and_skewed_keys(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 = 1 THEN NULL ELSE id % 5000 END AS count"
    df = spark.range(6000, numPartitions=6).selectExpr(
        key_expr, "IF(id % 2 = 0, 'even', NULL) AS copies"
    )
    reference_df = (
        df.groupBy(df.columns)
        .agg({"*": "count"})
        .toDF("one", "other", "size")
        .where("size > 1")
    )
    expected = values(reference_df.selectExpr("concat_ws('|', one, other)", "size"))
    assert (
        values(quality.find_duplicate_keys(df, df.columns, task_rows=500)) == expected
    )


def test_find_duplicate_keys_repartitions_large_split_before_aggregating(spark):
    plan = get_query_plan(
        quality.find_duplicate_keys(spark.range(200 * 2**20, numPartitions=1), ["id"])
    )
    above_scan = plan.partition("Range (")[0]
    assert ", 200), REPARTITION_BY_NUM" in above_scan.rpartition("HashAggregate")[2]
