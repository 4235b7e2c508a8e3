"""Per-asset vulnerability findings, their SSVC decisions and the resulting package upgrades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from patchrank.functions import cvss
from patchrank.functions.expressions import columns
from patchrank.functions.text import CVE_PREFIX, contains_search
from patchrank.operators.advisories import aggregate_vulnerabilities
from patchrank.operators.decisions import (
    priority_reason_expr,
    urgency_order,
    with_deadline,
    with_decision,
)
from patchrank.operators.ordering import with_group_rank, with_rank
from patchrank.operators.relational import look_up, union_all
from patchrank.schemas import ASSET_FINDINGS
from patchrank.settings import Settings

_ADVISORY_FAMILIES = ("cvss3", "cvss4")


def flaw_evidence(advisories: DataFrame, decision_inputs: DataFrame) -> DataFrame:
    """Return each vulnerability's CVE evidence, falling back to values derived from its advisories' CVSS vectors."""
    cves = decision_inputs.selectExpr(
        "cve_id AS vuln_key",
        "struct(in_kev, kev_ransomware, kev_date_added, epss, cvss_score, exploitation, automatable, technical_impact)"
        " AS cve",
    )
    return (
        aggregate_vulnerabilities(advisories)
        .join(cves, "vuln_key", "left")
        .selectExpr(
            "vuln_key",
            f"IF(startswith(vuln_key, '{CVE_PREFIX}'), vuln_key, NULL) AS cve_id",
            "summary",
            "cve.in_kev IS TRUE AS in_kev",
            "cve.kev_ransomware",
            "cve.kev_date_added",
            "cve.epss",
            "cve.cvss_score",
            "coalesce(cve.exploitation, 'none') AS exploitation",
            f"coalesce(cve.automatable, {cvss.derive_automatable(_ADVISORY_FAMILIES)}) AS automatable",
            f"coalesce(cve.technical_impact, {cvss.derive_technical_impact(_ADVISORY_FAMILIES)}) AS technical_impact",
        )
    )


def ranked_findings(
    asset_vulns: DataFrame,
    assets: DataFrame,
    evidence: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Assign each finding a decision using its asset's exposure and mission impact, then rank across all assets."""
    reason = priority_reason_expr(
        public_exploit="'public exploit'",
        closing="coalesce('fixed in ' || fixed_in, 'no fix released')",
    )
    findings = (
        look_up(asset_vulns, evidence, ["vuln_key"])
        .join(assets.select("asset", "publicly_exposed", "mission_impact"), "asset")
        .selectExpr("*", "vuln_key AS vuln_id", f"{reason} AS priority_reason")
    )
    decisions = with_deadline(
        with_decision(findings, settings.decisions), settings.deadlines
    )
    decisions = decisions.selectExpr(
        *(column for column in decisions.columns if column in ASSET_FINDINGS.types)
    )
    return with_rank(
        decisions, [*urgency_order(), "asset", "package", "vuln_id"], "priority_rank"
    )


def asset_findings(ranked: DataFrame, packages: DataFrame) -> DataFrame:
    """Add the direct dependency flag to the ranked findings and conform them to the output schema."""
    return ASSET_FINDINGS.conform(
        ranked.join(
            packages.select("asset", "package", "is_direct"), ["asset", "package"]
        )
    )


def asset_upgrades(findings: DataFrame, packages: DataFrame) -> DataFrame:
    """Return one upgrade per asset and vulnerable package, with vulnerability counts and the highest urgency."""
    package_stats = findings.groupBy("asset", "package").agg(
        *columns(
            "count(*) AS vulnerabilities",
            "count_if(fixed_in IS NULL) AS without_fix",
            "count_if(in_kev) AS in_kev",
            "min_by(ssvc_decision, priority_rank) AS ssvc_decision",
            "min(remediation_days) AS deadline_days",
            "min_by(vuln_id, priority_rank) AS most_urgent",
            "min(priority_rank) AS priority_rank",
        )
    )
    return packages.select(
        "asset", "package", "version", "upgrade_to", "is_direct"
    ).join(package_stats, ["asset", "package"])


def asset_summary(
    findings: DataFrame, packages: DataFrame, assets: DataFrame
) -> DataFrame:
    """Return package and finding counts per scanned asset. Assets without findings get zero finding counts."""
    package_counts = {"packages": "count(*)", "direct_packages": "count_if(is_direct)"}
    finding_counts = {
        "vulnerable_packages": "count(DISTINCT package)",
        "findings": "count(*)",
        "in_kev": "count_if(in_kev)",
        "act_or_attend": "count_if(ssvc_decision IN ('act', 'attend'))",
        "without_fix": "count_if(fixed_in IS NULL)",
    }
    deadline = {"shortest_deadline_days": "min(remediation_days)"}

    def aggregate_by_asset(df: DataFrame, aggregates: dict[str, str]) -> DataFrame:
        return df.groupBy("asset").agg(
            *columns(*(f"{expr} AS {name}" for name, expr in aggregates.items()))
        )

    return (
        assets.join(aggregate_by_asset(packages, package_counts), "asset", "left")
        .join(aggregate_by_asset(findings, finding_counts | deadline), "asset", "left")
        .selectExpr(
            "asset",
            "location",
            "publicly_exposed",
            "mission_impact",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in package_counts | finding_counts
            ),
            "shortest_deadline_days",
            "scanned_at",
        )
    )


def build_worklist(
    summary: DataFrame, upgrades: DataFrame, search: str | None = None
) -> DataFrame:
    """Rank matching assets by finding count and their upgrades by urgency. Assets without upgrades get step 0."""
    search_filter = contains_search("asset", search)
    assets = with_rank(
        summary.where(search_filter).select("asset", "findings"),
        [desc("findings"), "asset"],
        "asset_position",
    )
    steps = with_group_rank(
        upgrades.where(search_filter), ["asset"], ["priority_rank"], "step"
    )
    # Spark cannot split a skewed key on the right side of a left join, so union in assets without upgrades separately.
    clean_assets = assets.join(steps.select("asset").distinct(), "asset", "left_anti")
    return union_all([look_up(steps, assets, ["asset"]), clean_assets]).selectExpr(
        "asset",
        "coalesce(step, 0) AS step",
        "asset_position",
        "findings",
        "package",
        "version",
        "upgrade_to",
        "vulnerabilities",
        "ssvc_decision",
        "deadline_days",
        "most_urgent",
        "priority_rank",
    )


def search_findings(findings: DataFrame, search: str | None = None) -> DataFrame:
    """Return findings for assets whose name matches ``search``, ordered by priority rank."""
    return findings.where(contains_search("asset", search)).orderBy("priority_rank")


def fleet_exposure(findings: DataFrame) -> DataFrame:
    """Summarize exposure per vulnerability. Distinct counts shuffle by vulnerability and value, which avoids skew."""
    return findings.groupBy("vuln_id", "in_kev").agg(
        *columns(
            "count(DISTINCT asset) AS assets",
            "count(DISTINCT asset) FILTER (WHERE publicly_exposed = 'yes') AS exposed_assets",
            "count(DISTINCT asset) FILTER (WHERE ssvc_decision = 'act') AS act_assets",
            "count(DISTINCT package) AS packages",
            "count_if(fixed_in IS NULL) AS without_fix",
            "min(remediation_days) AS shortest_deadline_days",
            "min(priority_rank) AS best_rank",
        )
    )
