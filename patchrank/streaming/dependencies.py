"""Streaming ingestion of dependency scan reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from patchrank.operators import inventory, matching
from patchrank.operators.relational import look_up
from patchrank.plans.tables import Tables
from patchrank.session import run_concurrently
from patchrank.sources.resolver import explode_report_packages
from patchrank.sources.scratch import materialize
from patchrank.sources.warehouse import Change, Warehouse
from patchrank.streaming.increments import StreamOptions, start_stream

# One row per asset: the timestamp of its latest readable report and any exploited vulnerabilities in that report.
SCANS_TABLE = "streamed_scans"


def stream_exploited_dependencies(
    warehouse: Warehouse, data_dir: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Track exploited vulnerabilities across all assets. Each asset's latest readable report replaces all its rows.

    The asset registry, advisories and KEV catalog are read once, when the stream starts.
    """
    tables = Tables.loaded(warehouse, data_dir)
    kev = tables.kev_entries.selectExpr(
        "cve_id AS vuln_key", "date_added AS kev_date_added"
    )
    assets, advisories = run_concurrently(
        warehouse.spark,
        lambda: materialize(tables.valid_assets.select("asset")),
        lambda: materialize(tables.advisories.join(kev.select("vuln_key"), "vuln_key")),
    )

    def find_exploited_vulnerabilities(reports: DataFrame) -> DataFrame:
        packages = explode_report_packages(reports)
        matches = matching.match_advisories(
            materialize(matching.installed_versions(packages)), advisories
        )
        vulnerabilities = (
            matches.select("package", "version", "vuln_key")
            .distinct()
            .join(kev, "vuln_key")
        )
        findings = look_up(packages, vulnerabilities, ["package", "version"])
        agg_expr = (
            "collect_list(struct(package, vuln_key, version, kev_date_added)) AS flaws"
        )
        return findings.groupBy("asset").agg(expr(agg_expr))

    def process_batch(txn: Change, batch_df: DataFrame) -> None:
        warehouse.compact(SCANS_TABLE)
        reports = materialize(inventory.get_latest_valid_reports(batch_df, assets))
        scans = reports.select("asset", "scanned_at").join(
            find_exploited_vulnerabilities(reports), "asset", "left"
        )
        txn.merge(SCANS_TABLE, scans, "asset", ["scanned_at"])

    return start_stream(
        warehouse, data_dir, "resolver_reports", "dependencies", process_batch, options
    )


def get_exploited_dependencies(warehouse: Warehouse) -> DataFrame:
    """Return the current findings, with one row per asset, package and exploited vulnerability."""
    return warehouse.read(SCANS_TABLE).selectExpr(
        "asset", "inline(flaws)", "scanned_at"
    )
