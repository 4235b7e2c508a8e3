"""Jobs that load and publish the warehouse, each returning its result as a DataFrame."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from patchrank.functions.expressions import sql_literal, is_in
from patchrank.operators import loads
from patchrank.operators.gates import EPSS_MIN_ROWS
from patchrank.operators.history import KEEP_DAYS
from patchrank.operators.records import ENTRY_LISTS
from patchrank.operators.relational import union_all
from patchrank.plans import (
    bootstrap,
    build,
    daily,
    ingest,
    load_epss,
    load_kev,
    load_nvd,
    operate,
    publish,
    scan,
    site,
)
from patchrank.plans.load_nvd import FeedOptions
from patchrank.plans.selection import DERIVED_TABLES
from patchrank.plans.tables import Tables
from patchrank.settings import Settings
from patchrank.sources.exports import Export, read_documents
from patchrank.sources.scratch import temporary_tables
from patchrank.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime,
    min_score_rows: int = EPSS_MIN_ROWS,
) -> DataFrame:
    """Load, build, validate and publish. Return the new ranking with each CVE's previous rank, even if unpublished."""
    result = daily.run_day(
        Warehouse(spark, out_dir), data_dir, now, min_score_rows=min_score_rows
    )
    _warn_of_failures(result.outcomes)
    return result.ranking


def operate_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime,
    earlier: Sequence[datetime] = (),
    min_score_rows: int = EPSS_MIN_ROWS,
    reclaim: bool = False,
) -> DataFrame:
    """Run the daily job for each ``earlier`` time and for ``now``, preserving ticket state. Return run summaries."""
    warehouse = Warehouse(spark, out_dir)
    summaries = []
    for run_time in (*earlier, now):
        with temporary_tables(spark):
            report = operate.operate(
                warehouse,
                data_dir,
                run_time,
                min_score_rows=min_score_rows,
                reclaim=reclaim,
            )
        _warn("; ".join(report.day.problems))
        summaries.append(report.summary)
    return union_all(summaries)


def bootstrap_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_dir: str | None = None,
    *,
    now: datetime,
    fleet_dir: str | None = None,
    min_score_rows: int = EPSS_MIN_ROWS,
    feeds: FeedOptions = FeedOptions(),
) -> DataFrame:
    """Build a warehouse from landed files only. Return each step's outcome and the resulting status."""
    warehouse = Warehouse(spark, out_dir)
    return bootstrap.bootstrap(
        warehouse,
        data_dir,
        now,
        export_dir,
        fleet_dir,
        Settings(),
        min_score_rows,
        feeds,
    )


def ingest_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime,
    sources: Sequence[str] | None = None,
    min_score_rows: int = EPSS_MIN_ROWS,
) -> DataFrame:
    """Ingest the given sources (all by default). Return counts of loaded and failed batches or assets per source."""
    warehouse = Warehouse(spark, out_dir)
    _warn_of_failures(ingest.ingest(warehouse, data_dir, now, sources, min_score_rows))
    return warehouse.read(ingest.OUTCOMES).select(
        "source", "loaded", "failed", "table_rows", "ok"
    )


def ingest_kev(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the landed KEV snapshots that pass validation and return the resulting catalog."""
    warehouse = Warehouse(spark, out_dir)
    load_kev.load_kev(warehouse, data_dir)
    return warehouse.read(load_kev.TABLE)


def ingest_epss(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_score_rows: int = EPSS_MIN_ROWS,
) -> DataFrame:
    """Load the landed EPSS scores, prune old dates and return the score history."""
    warehouse = Warehouse(spark, out_dir)
    load_epss.load_epss(warehouse, data_dir, min_score_rows)
    return warehouse.read(load_epss.TABLE)


def retry_refused_loads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_score_rows: int = EPSS_MIN_ROWS,
    day: date | None = None,
) -> DataFrame:
    """Revalidate rejected EPSS batches, optionally for one day, and load those that pass. Return per-batch results."""
    report_df, error = load_epss.retry_report(
        Warehouse(spark, out_dir), data_dir, min_score_rows, day
    )
    _warn(error)
    return report_df


def epss_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each day's latest EPSS load, partitioned so that a single day can be read or overwritten."""
    warehouse = Warehouse(spark, out_dir)
    load_epss.store_history(warehouse, data_dir)
    return warehouse.read(load_epss.TABLE)


def backfill_epss_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime,
    since: date = date(2021, 12, 1),
    min_score_rows: int = EPSS_MIN_ROWS,
) -> DataFrame:
    """Backfill each month that has no scores with one day of landed data. Return the status of every month."""
    return load_epss.backfill_months(
        Warehouse(spark, out_dir), data_dir, since, now.date(), min_score_rows
    )


def prune_epss_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_days: int = KEEP_DAYS,
) -> DataFrame:
    """Write the score history, retaining only recent days and one day per month. Return each day's retention status."""
    return load_epss.prune_history(Warehouse(spark, out_dir), data_dir, keep_days)


def ingest_nvd_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert the landed NVD changes since the last sync, or from ``since`` if given. Return the CVE records."""
    warehouse = Warehouse(spark, out_dir)
    load_nvd.load_changes(warehouse, data_dir, now, since)
    return _stored_records(warehouse)


def rebuild_nvd_from_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, now: datetime
) -> DataFrame:
    """Upsert the modified yearly feeds, then any later incremental changes. Return the CVE records."""
    warehouse = Warehouse(spark, out_dir)
    _warn(load_nvd.rebuild_from_feeds(warehouse, data_dir, now).problem)
    return _stored_records(warehouse)


def sync_nvd(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime,
    feeds: FeedOptions = FeedOptions(),
) -> DataFrame:
    """Sync the CVE records from yearly feeds or incremental change pages, as needed. Return a run summary."""
    warehouse = Warehouse(spark, out_dir)

    def read_tables() -> Tables:
        return Tables.loaded(warehouse, data_dir).optional(
            load_nvd.TABLE, load_nvd.SYNCS
        )

    before_df = read_tables().current_records
    start_commit = warehouse.commit_no
    run = load_nvd.sync(warehouse, data_dir, now, feeds)
    synced_tables = read_tables()
    _warn(run.problem)
    fetch_times = {
        batch.fetched_at
        for batch in run.verdicts
        if batch.accepted and batch.commit_no > start_commit
    }
    return loads.count_upserts(
        before_df, synced_tables.current_records.where(is_in("loaded_at", fetch_times))
    ).selectExpr(
        f"{sql_literal(run.mode)} AS mode",
        f"{len(run.failed_years)}L AS failed_years",
        f"{run.feed_files}L AS feed_files",
        "*",
        f"CAST({sql_literal(loads.watermark(synced_tables.nvd_syncs))} AS TIMESTAMP_NTZ) AS watermark",
    )


def append_load_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_score_rows: int = EPSS_MIN_ROWS,
) -> DataFrame:
    """Log the origin and content hash of every accepted file. Return the log entries for the landed files."""
    return ingest.log_accepted_files(
        Warehouse(spark, out_dir), data_dir, min_score_rows
    )


def refresh_advisories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge fetched advisories into the cache and return it: one row per advisory, with its vulnerability key."""
    with Warehouse(spark, out_dir).change() as transaction:
        return scan.stage_advisories(
            transaction, Tables(spark, data_dir).advisory_docs
        ).rows.drop("affected")


def scan_dependencies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scan the fleet and return the vulnerabilities in each asset's packages, with their fixed versions."""
    warehouse = Warehouse(spark, out_dir)
    scan.scan_dependencies(warehouse, data_dir)
    return warehouse.read(scan.FLAWS)


def rescan_fleet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime | None = None,
    registry: DataFrame | None = None,
) -> DataFrame:
    """Refresh the stored fleet tables. Return the added, changed and removed vulnerabilities, each with a reason."""
    return scan.scan_dependencies(
        Warehouse(spark, out_dir), data_dir, now, registry
    ).changes


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
    select: Sequence[str] = DERIVED_TABLES,
) -> DataFrame:
    """Build the derived tables and publish them if all checks pass. Return their sizes and the validation result."""
    return build.build(Warehouse(spark, out_dir), data_dir, settings, select).summary()


def rebuild_selected_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
    select: Sequence[str] = DERIVED_TABLES,
) -> DataFrame:
    """Rebuild the tables selected by 'name', 'name+', '+name' or layer. Return the resulting state of all tables."""
    warehouse = Warehouse(spark, out_dir)
    build.build(warehouse, data_dir, settings, select)
    return build.written_tables(warehouse)


def export_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard's ten JSON datasets at ``<out_dir>/<name>.jsonl`` and return their sizes."""
    with Export(spark, out_dir) as export:
        return publish.stage_dashboard(export, _dashboard_tables(spark, data_dir))


def publish_site_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the static site's documents at ``<out_dir>/<name>.json``, then read back and return every field."""
    with Export(spark, out_dir) as export:
        documents = site.stage_documents(export, _dashboard_tables(spark, data_dir))
    _warn(documents.problem)
    return read_documents(export.folder, documents.names)


def _dashboard_tables(spark: SparkSession, data_dir: str) -> Tables:
    tables = Tables(spark, data_dir).sharing("record_facts", without=ENTRY_LISTS)
    return tables.sharing("score_days", "backtest_ranks", "asset_packages")


def _stored_records(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(load_nvd.TABLE).selectExpr(
        "cve_id",
        "source_identifier",
        "published",
        "last_modified",
        "vuln_status",
        "description_en",
        "coalesce(cpes, array()) AS cpes",
        "loaded_at",
    )


def _warn_of_failures(outcomes: Sequence[ingest.Outcome]) -> None:
    for outcome in outcomes:
        _warn(None if outcome.ok else outcome.describe())


def _warn(problem: str | None) -> None:
    if problem:
        log.warning("%s", problem)
