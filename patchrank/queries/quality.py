"""Standalone data quality checks. ``patchrank.plans.checks`` runs the same checks on stored or staged tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from patchrank.operators import quality
from patchrank.plans import checks
from patchrank.plans.tables import Tables


def check_unique_keys(
    spark: SparkSession,
    data_dir: str,
    keys: Mapping[str, Sequence[str]] = checks.RAW_KEYS,
) -> DataFrame:
    """Return duplicate keys in the raw tables, before merging deduplicates them."""
    return checks.unique_keys(Tables(spark, data_dir), keys)


def check_column_rules(
    spark: SparkSession,
    data_dir: str,
    further: Mapping[str, Sequence[quality.Rule]] | None = None,
) -> DataFrame:
    """Return violations of the not-null, accepted-value and range rules in the source and flattened tables."""
    return checks.column_rules(Tables(spark, data_dir), further)


def check_output_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the main output tables against their declared schemas, not-null constraints and keys."""
    return checks.output_contracts(
        Tables(spark, data_dir).sharing("record_facts", "score_days")
    )


def check_kev_in_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KEV entries missing from the CVE profile, which would be silently dropped from the ranking."""
    tables = Tables(spark, data_dir)
    return quality.kev_missing_from_profile(
        tables.kev_entries, tables.live_facts, tables.record_facts
    )


def check_severity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CVEs whose CVSS v3 severity label does not match their score."""
    return quality.find_severity_mismatches(Tables(spark, data_dir).live_facts)


def check_backtest_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the backtest neither drops nor duplicates exploited CVEs, and recall never falls as budget grows."""
    return checks.backtest_invariants(Tables(spark, data_dir).sharing("backtest_ranks"))


def check_freshness(
    spark: SparkSession, data_dir: str, now: datetime, earlier: Sequence[datetime] = ()
) -> DataFrame:
    """Check each source's freshness as of ``now`` and any ``earlier`` times."""
    return checks.check_source_freshness(Tables(spark, data_dir), [*earlier, now])
