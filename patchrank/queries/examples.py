"""Examples of queries that need a timestamp, search filters or multiple runs, set up for one week of September 2025.

These target a small sample of the feeds and are deterministic for the same input tables. In production, call the
underlying functions directly.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from patchrank.operators.gates import EPSS_MIN_ROWS
from patchrank.operators.relational import union_all
from patchrank.plans.ingest import start_empty
from patchrank.plans.load_nvd import FeedOptions
from patchrank.queries import cves, feeds, fleet, jobs, quality
from patchrank.settings import Settings
from patchrank.sources.scratch import new_scratch_path
from patchrank.sources.warehouse import Warehouse

_NOW = datetime(2025, 9, 20, 18, 0)
_EXTRACT_ROWS = 20
_LANDED_YEARS_ONLY = FeedOptions(needed_years=())


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job as of the last evening of the sample week."""
    return jobs.daily_run(spark, data_dir, now=_NOW, min_score_rows=_EXTRACT_ROWS)


def operate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline twice on the first day, once midweek and once on the last evening, reclaiming storage."""
    earlier_run_times = [
        datetime(2025, 9, 15, 15, 6),
        datetime(2025, 9, 15, 18, 0),
        datetime(2025, 9, 18, 18, 0),
    ]
    options = {"min_score_rows": _EXTRACT_ROWS, "reclaim": True}
    return jobs.operate_warehouse(
        spark, data_dir, now=_NOW, earlier=earlier_run_times, **options
    )


def rebuild_selected_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build and the week's loads, then rebuild the ranking at high impact, CVSS dependents and coverage."""
    out_dir = new_scratch_path(spark)
    runs = [jobs.rebuild_selected_tables(spark, data_dir, out_dir)]
    jobs.ingest_all(spark, data_dir, out_dir, now=_NOW, min_score_rows=_EXTRACT_ROWS)
    for selector, impact in [
        ("cve_priorities+", "high"),
        ("chosen_cvss+", "medium"),
        ("+backtest_coverage", "medium"),
    ]:
        runs.append(
            jobs.rebuild_selected_tables(
                spark, data_dir, out_dir, Settings(impact), [selector]
            )
        )
    return _union_numbered_runs(runs)


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse from the sample week's files only, without fleet data."""
    return jobs.bootstrap_warehouse(
        spark,
        data_dir,
        now=_NOW,
        min_score_rows=_EXTRACT_ROWS,
        feeds=_LANDED_YEARS_ONLY,
    )


def ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all feeds as of the last evening of the sample week."""
    return jobs.ingest_all(spark, data_dir, now=_NOW, min_score_rows=_EXTRACT_ROWS)


def ingest_epss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest EPSS scores with a minimum row count suited to the sample data."""
    return jobs.ingest_epss(spark, data_dir, min_score_rows=_EXTRACT_ROWS)


def retry_refused_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with too high a minimum row count, then lower it and retry one date, all dates, and all dates again."""
    out_dir = new_scratch_path(spark)
    runs = [
        (EPSS_MIN_ROWS, None),
        (_EXTRACT_ROWS, date(2025, 9, 16)),
        (_EXTRACT_ROWS, None),
        (_EXTRACT_ROWS, None),
    ]
    return _union_numbered_runs(
        jobs.retry_refused_loads(spark, data_dir, out_dir, min_rows, day)
        for min_rows, day in runs
    )


def backfill_epss_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill EPSS scores through the end of the sample week."""
    return jobs.backfill_epss_months(
        spark, data_dir, now=_NOW, min_score_rows=_EXTRACT_ROWS
    )


def ingest_nvd_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest NVD changes through the end of the sample week."""
    return jobs.ingest_nvd_changes(spark, data_dir, now=_NOW)


def rebuild_nvd_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild NVD records from the feeds as of the end of the sample week."""
    return jobs.rebuild_nvd_from_feeds(spark, data_dir, now=_NOW)


def sync_nvd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sequence of NVD syncs, starting from an empty warehouse.

    Covers an invalid year, a single year, two runs while feeds arrive, two later runs and one after a long gap.
    """
    warehouse = Warehouse(spark)
    start_empty(warehouse)
    runs = [
        (datetime(2025, 9, 15, 5, 2), FeedOptions(years=(1999, 2016))),
        (datetime(2025, 9, 15, 5, 2), FeedOptions(years=(2016,))),
        (datetime(2025, 9, 15, 5, 2), _LANDED_YEARS_ONLY),
        (datetime(2025, 9, 15, 5, 3), _LANDED_YEARS_ONLY),
        (datetime(2025, 9, 17, 18, 0), _LANDED_YEARS_ONLY),
        (_NOW, _LANDED_YEARS_ONLY),
        (datetime(2025, 12, 31, 18, 0), _LANDED_YEARS_ONLY),
    ]
    return _union_numbered_runs(
        jobs.sync_nvd(spark, data_dir, warehouse.folder.path, now=now, feeds=options)
        for now, options in runs
    )


def append_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append load log entries with a minimum row count suited to the sample data."""
    return jobs.append_load_log(spark, data_dir, min_score_rows=_EXTRACT_ROWS)


def validate_epss_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the daily EPSS batches with a minimum row count suited to the sample data."""
    return feeds.validate_epss_batches(spark, data_dir, _EXTRACT_ROWS)


def nvd_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the effect of NVD changes through the end of the sample week."""
    return feeds.nvd_change_counts(spark, data_dir, _NOW)


def top_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a case-insensitive wildcard search over CVEs published since 2020."""
    return cves.top_priorities(
        spark, data_dir, vendor="OMBRE", product="r_s", since=date(2020, 1, 1)
    )


def asset_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the package upgrades for web assets."""
    return fleet.asset_worklist(spark, data_dir, search="web")


def remediation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remediation history as of the end of the sample week."""
    return fleet.remediation_history(spark, data_dir, _NOW)


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check source freshness early in the sample week and again at the end."""
    return quality.check_freshness(
        spark, data_dir, _NOW, earlier=[datetime(2025, 9, 16, 20, 0)]
    )


def _union_numbered_runs(runs: Iterable[DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(f"{run_number} AS run", "*")
        for run_number, df in enumerate(runs, 1)
    )
