"""Stream early exploitation warnings from KEV, EPSS and NVD downloads without waiting for the next batch build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patchrank.operators import gates, signals
from patchrank.operators.relational import look_up, union_all
from patchrank.plans.tables import Tables
from patchrank.session import run_concurrently
from patchrank.sources import epss, kev, nvd
from patchrank.sources.landing import LANDED_SOURCES, Landed
from patchrank.sources.scratch import materialize
from patchrank.sources.warehouse import Change, Warehouse
from patchrank.streaming.increments import StreamOptions, start_file_stream

WARNINGS_TABLE = "exploit_warnings"
REJECTED_FILES_TABLE = "refused_warning_files"

_BASELINE_TABLES = ("kev_entries", "epss_scores", "nvd_records")


def stream_warnings(
    warehouse: Warehouse, data_dir: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain one warning per CVE and new exploitation signal.

    Files are validated independently, and warnings are never retracted. New signals are detected against a baseline
    snapshot of the loaded tables, taken when the stream starts.
    """
    spark = warehouse.spark
    tables = (
        Tables.loaded(warehouse, data_dir)
        .optional(*_BASELINE_TABLES)
        .sharing("score_days")
    )
    kev_cves, likely_cves, assessments, latest_score_date = run_concurrently(
        spark,
        lambda: materialize(tables.kev_entries.select("cve_id")),
        lambda: materialize(
            tables.latest_scores.where(signals.IS_LIKELY).select("cve_id")
        ),
        lambda: materialize(tables.latest_ssvc.select("cve_id", "ssvc_exploitation")),
        lambda: tables.score_days.agg(F.max("score_date")).first()[0],
    )

    def process_kev(landed: Landed) -> tuple[DataFrame, DataFrame]:
        catalogs = kev.stage_catalogs(landed)
        rejected = _get_rejected_files(gates.validate_kev_files(catalogs), "kev")
        return rejected, signals.detect_newly_listed(
            kev.catalog_entries(catalogs), kev_cves
        )

    def process_epss(landed: Landed) -> tuple[DataFrame, DataFrame]:
        scores = epss.read_scores(landed)
        rejected = _get_rejected_files(
            gates.validate_epss(scores, min_rows=1, batch="path"), "epss"
        )
        return rejected, signals.detect_newly_likely(
            scores.lines, likely_cves, latest_score_date
        )

    def process_nvd(landed: Landed) -> tuple[DataFrame, DataFrame]:
        staged = nvd.stage_records(landed, nvd.FILE_KEY)
        return _get_rejected_files(
            gates.validate_nvd(staged), nvd.FEED_SOURCE
        ), signals.detect_newly_assessed(staged.records, assessments)

    def process_batch(txn: Change, landed: Landed) -> None:
        warehouse.compact(WARNINGS_TABLE)
        feed_results = run_concurrently(
            spark,
            lambda: process_kev(landed),
            lambda: process_epss(landed),
            lambda: process_nvd(landed),
        )
        rejections, detected_signals = map(union_all, zip(*feed_results))
        rejected = txn.append(REJECTED_FILES_TABLE, rejections)
        new_warnings = materialize(
            signals.aggregate_signals(
                look_up(
                    detected_signals, rejected.select("path"), ["path"], "left_anti"
                )
            )
        )
        affected_cves = new_warnings.select("cve_id").distinct()
        if not warehouse.has(WARNINGS_TABLE):
            txn.replace_groups(WARNINGS_TABLE, new_warnings, affected_cves)
        elif not new_warnings.isEmpty():
            existing_warnings = warehouse.read(WARNINGS_TABLE).join(
                affected_cves, "cve_id", "left_semi"
            )
            txn.replace_groups(
                WARNINGS_TABLE,
                signals.aggregate_signals(existing_warnings.unionByName(new_warnings)),
                affected_cves,
            )

    return start_file_stream(
        warehouse,
        data_dir,
        LANDED_SOURCES,
        "warnings",
        REJECTED_FILES_TABLE,
        process_batch,
        options,
    )


def get_ranked_warnings(warehouse: Warehouse, data_dir: str | None = None) -> DataFrame:
    """Return warnings with each CVE's published priority rank. If no ranking is published, use the loaded tables."""
    tables_factory = (
        Tables.published if warehouse.has("cve_priorities") else Tables.loaded
    )
    ranking = (
        tables_factory(warehouse, data_dir).optional(*_BASELINE_TABLES).cve_priorities
    )
    return warehouse.read(WARNINGS_TABLE).join(
        ranking.select("cve_id", "priority_rank"), "cve_id", "left"
    )


def _get_rejected_files(validation_results: DataFrame, source: str) -> DataFrame:
    return validation_results.selectExpr(
        "path", f"{gates.rejection_reason_expr(source)} AS reason"
    ).where("reason IS NOT NULL")
