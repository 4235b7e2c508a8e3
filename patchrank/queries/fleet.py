"""Queries on the vulnerabilities that affect an organisation's own assets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from patchrank.operators import advisories, alerts, findings, matching, remediation
from patchrank.operators.relational import look_up
from patchrank.plans import publish
from patchrank.plans.build import write_tables
from patchrank.plans.tables import Tables
from patchrank.session import run_concurrently
from patchrank.sources import resolver
from patchrank.sources.exports import Export
from patchrank.sources.inputs import SCHEMAS, empty_table
from patchrank.sources.scratch import materialize
from patchrank.sources.warehouse import Warehouse


def registered_assets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected assets separately. Return each registry entry with its defaults or rejection reason."""
    tables = write_tables(
        Warehouse(spark, out_dir), data_dir, "valid_assets", "refused_assets"
    )
    return tables.registered_assets.drop("requirements", "direct_requirements")


def requirement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line of the requirements files, classified as a package, an include or a violation."""
    return Tables(spark, data_dir).requirement_lines


def requirement_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure of each asset's requirements file includes."""
    return Tables(spark, data_dir).requirement_closure


def asset_scan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's scan status, failure reason and the age of its retained inventory."""
    return Tables(spark, data_dir).asset_scan_status


def scanned_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid assets that have an inventory, with the settings used to prioritise their findings."""
    return Tables(spark, data_dir).scanned_assets


def resolved_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packages in each asset's latest readable resolver report."""
    return resolver.explode_report_packages(Tables(spark, data_dir).good_reports)


def package_version_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each package's installed versions by version precedence rather than lexicographically."""
    return matching.rank_versions(
        Tables(spark, data_dir).sharing("installed_versions").installed_versions
    )


def advisory_flaws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vulnerability with its advisories, summary and severity vectors."""
    return advisories.aggregate_vulnerabilities(Tables(spark, data_dir).advisories)


def advisory_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group advisories by transitive aliases to reveal vulnerabilities counted under more than one key."""
    aliases_df = Tables(spark, data_dir).advisories.select(
        "osv_id", "vuln_key", "aliases"
    )
    return advisories.find_alias_groups(materialize(aliases_df))


def advisory_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advisories that affect each package version installed in the fleet."""
    return Tables(spark, data_dir).advisory_matches.select(
        "package", "version", "osv_id", "vuln_key"
    )


def first_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest fixed version for each installed version and advisory."""
    return Tables(spark, data_dir).first_fixes.selectExpr(
        "package", "version", "osv_id", "fix.normal AS fixed_in"
    )


def asset_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each installed package, its direct dependency flag and the version fixing all fixable vulnerabilities."""
    return Tables(spark, data_dir).asset_packages


def approx_exposed_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many assets have ever run a vulnerable version of each package, using the full scan history."""
    tables = Tables(spark, data_dir)
    reports_df, _ = run_concurrently(
        spark,
        lambda: materialize(resolver.readable_reports(tables.resolver_reports)),
        lambda: tables.keep("advisories"),
    )
    packages_df = resolver.explode_report_packages(reports_df)
    matches_df = matching.match_advisories(
        materialize(matching.installed_versions(packages_df)), tables.advisories
    )
    return matching.approx_historical_exposure(packages_df, matches_df)


def asset_findings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return all findings, prioritised using each asset's settings and ranked across the fleet."""
    return write_tables(
        Warehouse(spark, out_dir), data_dir, "asset_findings"
    ).asset_findings


def asset_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one upgrade per asset and vulnerable package, with its urgency and the vulnerabilities it fixes."""
    return Tables(spark, data_dir).asset_upgrades


def check_upgrade_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upgrade's fixed, remaining and new vulnerabilities, and the nearest fix version that has none."""
    tables = Tables(spark, data_dir)
    tables.keep("version_flaws")
    effects_df = remediation.upgrade_effects(
        tables.installed_versions, tables.version_flaws, tables.advisories
    )
    return look_up(tables.resolved_packages, effects_df, ["package", "version"]).select(
        "asset", *effects_df.columns
    )


def remediation_history(spark: SparkSession, data_dir: str, now: datetime) -> DataFrame:
    """Return when each finding was detected and resolved across all scans, and whether its deadline was met."""
    # Deadlines do not depend on EPSS scores, so skip reading the score history.
    tables = Tables(spark, data_dir).given(
        latest_scores=empty_table(spark, SCHEMAS["epss_scores"])
    )
    tables.keep("valid_assets", "advisories")
    reports_df = look_up(
        tables.resolver_reports,
        tables.valid_assets.select("asset"),
        ["asset"],
        "left_semi",
    )
    episodes_df = remediation.build_exposure_episodes(
        resolver.readable_reports(reports_df), tables.advisories
    )
    return remediation.with_overdue(
        episodes_df, tables.valid_assets, tables.flaw_evidence, now
    )


def asset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each scanned asset's packages, findings and shortest deadline."""
    return Tables(spark, data_dir).asset_summary


def asset_worklist(
    spark: SparkSession, data_dir: str, search: str | None = None, details: bool = False
) -> DataFrame:
    """Search assets by name and return their upgrades, most urgent first, or ranked findings if ``details`` is set."""
    tables = Tables(spark, data_dir).sharing("asset_packages")
    if details:
        return findings.search_findings(tables.asset_findings, search)
    return findings.build_worklist(tables.asset_summary, tables.asset_upgrades, search)


def fleet_flaw_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet-wide exposure to each vulnerability, for planning one fix across many assets."""
    return findings.fleet_exposure(Tables(spark, data_dir).ranked_findings)


def asset_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export as JSON and return the findings that need a ticket: known exploited, or with SSVC decision 'act'."""
    tables = Tables(spark, data_dir).sharing("asset_alerts")
    alerts_df = tables.asset_alerts
    with Export(spark, out_dir) as export:
        publish.stage_alerts(export, tables)
    return alerts_df


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each alert as a ticket title and body, sanitising untrusted text to prevent markup and mentions."""
    return alerts.alert_messages(Tables(spark, data_dir).asset_alerts)


def sync_alert_tickets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Return the tickets to create, update and close, and queue them in the outbox unless ``dry_run`` is set."""
    tables = Tables(spark, data_dir)
    if dry_run:
        return tables.ticket_actions
    with Warehouse(spark, out_dir).change() as transaction:
        return publish.stage_ticket_actions(transaction, tables)
