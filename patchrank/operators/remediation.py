"""Vulnerability exposure over the scan history, and the impact of planned upgrades."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from patchrank.functions.expressions import columns, case_when, sql_literal
from patchrank.operators import matching
from patchrank.operators.decisions import with_deadline
from patchrank.operators.ordering import with_rank, with_running_total
from patchrank.operators.relational import look_up, union_all
from patchrank.sources.decision_tables import DEADLINES, DecisionTable
from patchrank.sources.scratch import materialize

_VERSION_KEY = ["package", "version"]
_FINDING_KEY = ["asset", "package", "vuln_key"]


def build_exposure_episodes(reports: DataFrame, advisories: DataFrame) -> DataFrame:
    """Return one row per exposure episode, with its outcome.

    An episode is a run of consecutive readable reports in which an asset's package has the same vulnerability. This is
    a gaps-and-islands query: the scan number minus the detection number is constant within a run, so it serves as the
    group key. Neither ranking shuffles an asset's whole history into a single task.
    """
    scans = with_rank(
        reports.dropDuplicates(["asset", "scanned_at"]),
        ["asset", "scanned_at"],
        "scan_no",
    )
    installs = scans.selectExpr(
        "asset", "scanned_at", "scan_no", "inline(packages)"
    ).drop("place", "requested")
    matches = matching.match_advisories(
        materialize(matching.installed_versions(installs)), advisories
    )
    detections = look_up(
        installs, matches.select(*_VERSION_KEY, "vuln_key").distinct(), _VERSION_KEY
    )
    episodes = (
        with_rank(detections, [*_FINDING_KEY, "scan_no"], "sighting_no")
        .groupBy(*_FINDING_KEY, expr("scan_no - sighting_no AS run"))
        .agg(
            *columns(
                "min(scanned_at) AS opened_at",
                "min_by(version, scan_no) AS version",
                "count(*) AS scans",
                "max(scan_no) + 1 AS scan_no",
            )
        )
    )
    outcome = case_when(
        {"open": "closed_at IS NULL", "changed": "is_listed"}, otherwise="removed"
    )
    return (
        episodes.join(
            scans.selectExpr("asset", "scan_no", "scanned_at AS closed_at"),
            ["asset", "scan_no"],
            "left",
        )
        .join(
            installs.selectExpr("scan_no", "package", "true AS is_listed"),
            ["scan_no", "package"],
            "left",
        )
        .selectExpr(
            *_FINDING_KEY,
            "opened_at",
            "version",
            "scans",
            "closed_at",
            f"{outcome} AS outcome",
        )
    )


def with_overdue(
    episodes: DataFrame,
    assets: DataFrame,
    evidence: DataFrame,
    now: datetime,
    decision_table: DecisionTable = DEADLINES,
) -> DataFrame:
    """Add each episode's remediation deadline, based on current evidence, and an ``overdue`` flag.

    Closed episodes are evaluated as of their close time, and open ones as of ``now``.
    """
    with_exposure = look_up(
        episodes, assets.select("asset", "publicly_exposed"), ["asset"]
    )
    return with_deadline(
        look_up(with_exposure, evidence, ["vuln_key"]), decision_table
    ).selectExpr(
        *episodes.columns,
        "remediation_days",
        f"(coalesce(closed_at, {sql_literal(now)}) > opened_at + make_dt_interval(remediation_days)) IS TRUE AS overdue",
    )


def upgrade_effects(
    versions: DataFrame, version_vulns: DataFrame, advisories: DataFrame
) -> DataFrame:
    """Count the vulnerabilities cleared, remaining and introduced after upgrading each vulnerable version.

    Also returns ``clean_version``, the nearest fix release with no known vulnerabilities.
    """
    vulnerable_versions = versions.join(
        version_vulns, _VERSION_KEY, "left_semi"
    ).select(*_VERSION_KEY, "sort_key")
    upgrades = materialize(
        matching.with_upgrade_target(vulnerable_versions, version_vulns)
    )
    releases = matching.fix_releases(advisories)
    releases = materialize(
        look_up(
            releases, upgrades.select("package").distinct(), ["package"], "left_semi"
        )
    )
    matches = matching.match_advisories(releases, advisories)
    release_vulns = materialize(matches.select(*_VERSION_KEY, "vuln_key").distinct())

    target_vulns = look_up(
        upgrades,
        release_vulns.withColumnRenamed("version", "upgrade_to"),
        ["package", "upgrade_to"],
    )
    effects = {
        "gone": "NOT after",
        "kept": "before AND after",
        "introduced": "NOT before",
    }
    counts = (
        union_all(
            [
                version_vulns.selectExpr("*", "true AS before"),
                target_vulns.selectExpr("*", "true AS after"),
            ]
        )
        .groupBy(*_VERSION_KEY, "vuln_key")
        .agg(*columns("count(before) > 0 AS before", "count(after) > 0 AS after"))
        .groupBy(*_VERSION_KEY)
        .agg(
            *columns(
                *(
                    f"count_if({condition}) AS {effect}"
                    for effect, condition in effects.items()
                )
            )
        )
    )
    recommendations = _with_clean_version(
        upgrades, releases.join(release_vulns, _VERSION_KEY, "left_anti")
    )
    # A version with no upgrade target stays as it is, so all of its vulnerabilities count as remaining.
    return recommendations.join(counts, _VERSION_KEY).selectExpr(
        *_VERSION_KEY,
        "upgrade_to",
        "IF(upgrade_to IS NULL, 0, gone) AS cleared",
        "IF(upgrade_to IS NULL, gone, kept) AS remaining",
        "introduced",
        "clean_version",
    )


def _with_clean_version(versions: DataFrame, clean_releases: DataFrame) -> DataFrame:
    """Add the package's lowest clean release above each version.

    Both inputs are sorted together with a running count of clean releases. A version at count n joins to release n + 1.
    """
    releases = clean_releases.groupBy("package", "sort_key").agg(
        *columns("min(version) AS clean_version", "1 AS is_clean")
    )
    combined = union_all(
        [versions.selectExpr("*", "0 AS is_clean"), releases]
    ).selectExpr("*", "-is_clean AS clean_first")
    combined = with_running_total(
        combined, ["package", "sort_key", "clean_first"], "is_clean", "seen"
    )
    keyed_versions = combined.where("is_clean = 0").selectExpr(
        *versions.columns, "IF(sort_key IS NULL, 0, seen + 1) AS seen"
    )
    clean_lookup = combined.where("is_clean = 1").select(
        "package", "seen", "clean_version"
    )
    return keyed_versions.join(clean_lookup, ["package", "seen"], "left")
