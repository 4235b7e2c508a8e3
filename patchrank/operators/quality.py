"""Data quality checks. They return counts or invalid rows instead of raising, so one run reports every failure."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, lit, xxhash64

from patchrank.functions.cvss import severity_from_score
from patchrank.functions.expressions import (
    Scalar,
    columns,
    case_when,
    sql_literal_list,
    sql_literal,
)
from patchrank.operators.backtest import RANKABLE
from patchrank.operators.relational import compute_once, union_all
from patchrank.schemas import TableContract
from patchrank.sources.scratch import materialize

WARN_AFTER = timedelta(days=2)
ERROR_AFTER = timedelta(days=7)

# Rows sampled per task to detect hot keys: those that would make up at least 10% of a task's rows.
_SAMPLED_ROWS = 100


class Rule(NamedTuple):
    """A named SQL predicate that is true for invalid rows. A null result does not count as a violation."""

    name: str
    violated: str


def not_null(column: str) -> Rule:
    """Build a rule that requires the column to be non-null."""
    return Rule(f"{column}_filled", f"{column} IS NULL")


def accepted(column: str, values: Sequence[Scalar]) -> Rule:
    """Build a rule that requires the column to be null or one of ``values``."""
    return Rule(column, f"{column} NOT IN ({sql_literal_list(values)})")


def between(column: str, min_value: float, max_value: float) -> Rule:
    """Build a rule that requires the column to be null or within the inclusive range."""
    return Rule(
        column,
        f"{column} NOT BETWEEN {sql_literal(min_value)} AND {sql_literal(max_value)}",
    )


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``(rule_name, checked, violations)`` for every rule, computed in a single pass."""
    result_structs = ", ".join(
        f"struct({sql_literal(rule.name)} AS rule_name, count(*) AS checked, count_if({rule.violated}) AS violations)"
        for rule in rules
    )
    return df.selectExpr(f"array({result_structs}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], task_rows: int = 2**20
) -> DataFrame:
    """Return ``(key_text, copies)`` for every duplicate key. Each task counts up to about ``task_rows`` rows."""
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    duplicates = _find_duplicate_rows(df.select(*keys).toDF(*key_aliases), task_rows)
    return duplicates.select(
        concat_ws("|", *(col(alias).cast("string") for alias in key_aliases)).alias(
            "key_text"
        ),
        "copies",
    )


def _find_duplicate_rows(df: DataFrame, task_rows: int = 2**20) -> DataFrame:
    """Return each duplicated row with its occurrence count in ``copies``.

    Nearly all rows are unique, so map-side aggregation saves nothing and holds a whole file split in memory. The rows
    are therefore repartitioned first. Rows that sampling shows to be very frequent are salted across partitions and
    their partial counts are summed, so the sample affects only the partitioning, not the result.
    """
    cols = df.columns
    num_partitions = -(-df.count() // task_rows)
    if num_partitions < 2:
        return df.groupBy(cols).agg(F.expr("count(*) AS copies")).where("copies > 1")
    hashed = df.withColumn("_row_hash", xxhash64(*cols))
    sample_counts = (
        hashed.sample(min(1.0, _SAMPLED_ROWS / task_rows), seed=0)
        .groupBy("_row_hash")
        .count()
    )
    # Small enough to broadcast: at most about ten hot hashes per task.
    hot_hashes = sample_counts.where(f"count >= {_SAMPLED_ROWS // 10}").selectExpr(
        "_row_hash", "true AS _is_common"
    )
    salted = hashed.join(broadcast(hot_hashes), "_row_hash", "left").selectExpr(
        *cols, "IF(_is_common, spark_partition_id(), -1) AS _piece"
    )
    shuffled = salted.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism),
        *salted.columns,
    )
    partial_counts = (
        shuffled.groupBy(salted.columns).count().where("count > 1 OR _piece >= 0")
    )
    return (
        partial_counts.groupBy(cols)
        .agg(F.expr("sum(count) AS copies"))
        .where("copies > 1")
    )


def check_row_count(df: DataFrame, expected: int) -> DataFrame:
    """Return ``(expected, actual)`` if the row count differs from ``expected``, otherwise an empty DataFrame."""
    return df.selectExpr(f"{expected}L AS expected", "count(*) AS actual").where(
        "actual <> expected"
    )


def contract_violations(df: DataFrame, contract: TableContract) -> DataFrame:
    """Return ``(table_name, rule_name, violations)`` for a contract's not-null, unique key and schema checks."""
    padded = df.withColumns(
        {column: lit(None) for column in contract.types if column not in df.columns}
    )
    count_exprs = {
        f"not_null:{column}": f"count_if({column} IS NULL)"
        for column in contract.required
    }
    count_exprs["unique_key"] = f"{_count_duplicate_keys(padded, contract.key)}L"
    count_exprs["schema"] = f"{len(contract.misfits(df))}L"
    structs = ", ".join(
        f"struct('{name}' AS rule_name, {expr} AS violations)"
        for name, expr in count_exprs.items()
    )
    totals = padded.agg(F.expr(f"array({structs}) AS outcomes"))
    return totals.selectExpr(
        f"{sql_literal(contract.name)} AS table_name", "inline(outcomes)"
    )


def _count_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> int:
    """Count duplicate keys. None are expected, so shuffle only hashes and compare full keys where a hash repeats."""
    hashed = df.withColumn("_hash", xxhash64(*keys))
    dup_hashes = materialize(_find_duplicate_rows(hashed.select("_hash")))
    return (
        0
        if dup_hashes.isEmpty()
        else find_duplicate_keys(
            hashed.join(dup_hashes, "_hash", "left_semi"), keys
        ).count()
    )


def kev_missing_from_profile(
    kev_entries: DataFrame, profile: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the KEV entries that the ranking would silently omit because their CVE record is missing or rejected."""
    return (
        kev_entries.join(profile.select("cve_id"), "cve_id", "left_anti")
        .join(records.selectExpr("cve_id", "true AS has_record"), "cve_id", "left")
        .selectExpr(
            "cve_id", "date_added", "IF(has_record, 'rejected', 'no_record') AS reason"
        )
    )


def find_severity_mismatches(cves: DataFrame) -> DataFrame:
    """Return the CVEs whose CVSS v3 severity label does not match their score."""
    expected = compute_once(
        cves.select("cve_id", "cvss3_score", "cvss3_severity"),
        expected_severity=severity_from_score("cvss3_score"),
    )
    return expected.where("(cvss3_severity <> expected_severity) IS TRUE")


def backtest_invariants(
    ranks: DataFrame, reach: DataFrame, coverage: DataFrame, strategies: Sequence[str]
) -> DataFrame:
    """Check that each strategy ranks every rankable KEV addition once and that coverage never drops as budget grows.

    Output rows are seeded from ``strategies``, so a strategy whose ranks are all missing also fails.
    """
    rankable = reach.selectExpr(f"count_if(reach = '{RANKABLE}') AS rankable")
    previous_coverage = "lag(coverage) OVER (PARTITION BY strategy ORDER BY budget)"
    metrics = [
        rankable.selectExpr(
            f"explode(array({sql_literal_list(strategies)})) AS strategy", "rankable"
        ),
        ranks.groupBy("strategy").agg(F.expr("count(*) AS ranked")),
        coverage.selectExpr("strategy", f"coverage < {previous_coverage} AS drops"),
    ]
    aggregations = columns(
        "coalesce(max(ranked), 0) AS ranked",
        "max(rankable) AS rankable",
        "count_if(drops) AS coverage_drops",
    )
    per_strategy = union_all(metrics).groupBy("strategy").agg(*aggregations)
    return per_strategy.selectExpr(
        "*", "ranked <=> rankable AND coverage_drops = 0 AS passed"
    )


def check_freshness(df: DataFrame, check_times: Sequence[datetime]) -> DataFrame:
    """Return the age of the latest load at each check time, with a status of 'pass', 'warn' or 'error'."""
    latest_load = df.selectExpr("max(loaded_at) AS last_loaded_at")
    checks = latest_load.selectExpr(
        f"explode(array({sql_literal_list(check_times)})) AS checked_at",
        "last_loaded_at",
    )
    status_expr = case_when(
        {
            "pass": f"age_seconds <= {WARN_AFTER.total_seconds()}",
            "warn": f"age_seconds <= {ERROR_AFTER.total_seconds()}",
        },
        otherwise="error",
    )
    checks_with_age = checks.selectExpr(
        "*", "bigint(checked_at - last_loaded_at) AS age_seconds"
    )
    return checks_with_age.selectExpr("*", f"{status_expr} AS status")
