"""Summary reports on load status and agreement between sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from patchrank.functions import cvss
from patchrank.functions.expressions import columns, case_when, rounded_ratio
from patchrank.operators.records import PROVIDERS
from patchrank.operators.relational import union_all

FIRST_SHARE_YEAR = 2018
HIGH_SEVERITY = "7.0"


def warehouse_status(
    facts: DataFrame,
    score_days: DataFrame,
    kev_entries: DataFrame,
    load_log: DataFrame,
    syncs: DataFrame,
) -> DataFrame:
    """Return a single row with the counts and date coverage of each loaded source."""
    metrics = union_all(
        [
            kev_entries.selectExpr(
                "count(*) AS kev_rows", "max(catalog_version) AS kev_version"
            ),
            score_days.selectExpr(
                "count(*) AS epss_days",
                "min(score_date) AS epss_first_day",
                "max(score_date) AS epss_last_day",
            ),
            facts.selectExpr(
                "count(*) AS nvd_cves", "count_if(NOT is_rejected) AS live_cves"
            ),
            syncs.selectExpr("max(covered_until) AS nvd_covered_until"),
            load_log.selectExpr("max(loaded_at) AS updated_at"),
        ]
    )
    return metrics.selectExpr(
        *(f"max({column}) AS {column}" for column in metrics.columns)
    )


def cvss_source_shares(
    cves: DataFrame, first_year: int = FIRST_SHARE_YEAR
) -> DataFrame:
    """Compute each provider's share of CVSS v3 scores by publication year.

    Provider shares are relative to scored CVEs and the unscored share to all CVEs, so a row may sum to more than 1.
    """
    shares = {
        f"{provider}_share": rounded_ratio(
            f"count_if(cvss3_provider = '{provider}')", "count(cvss3_provider)", 3
        )
        for provider in PROVIDERS
    }
    shares["unscored_share"] = rounded_ratio(
        "count_if(cvss3_score IS NULL)", "count(*)", 3
    )
    by_year = cves.where(f"year(published) >= {first_year}").groupBy(
        year("published").alias("year")
    )
    return by_year.agg(
        *columns(
            "count(*) AS cves",
            *(f"{share} AS {name}" for name, share in shares.items()),
        )
    )


def score_disagreement(facts: DataFrame) -> DataFrame:
    """Measure how often and by how much the NVD and CNA CVSS v3.1 scores differ, for CVEs that have both."""
    conditions = {
        "differ": "nvd_v31_score <> cna_v31_score",
        "differ_by_point": "abs(nvd_v31_score - cna_v31_score) >= 1",
        "opposite_sides": f"(nvd_v31_score < {HIGH_SEVERITY}) <> (cna_v31_score < {HIGH_SEVERITY})",
    }
    counts = facts.selectExpr(
        "count(nvd_v31_score, cna_v31_score) AS compared",
        *(f"count_if({condition}) AS {name}" for name, condition in conditions.items()),
    )
    return counts.selectExpr(
        "*", *(f"try_divide({name}, compared) AS {name}_share" for name in conditions)
    )


def derivation_agreement(cves: DataFrame) -> DataFrame:
    """Compute the agreement rate between each derived decision input and the SSVC assessment, where both exist."""
    derived_exprs = {
        "automatable": f"CASE {cvss.is_automatable()} WHEN true THEN 'yes' WHEN false THEN 'no' END",
        "technical_impact": f"CASE {cvss.has_total_impact()} WHEN true THEN 'total' WHEN false THEN 'partial' END",
        "exploitation": case_when(
            {"active": "in_kev", "poc": "has_exploit_reference"}, "none"
        ),
    }
    match_flags = cves.selectExpr(
        *(f"{expr} = ssvc_{name} AS {name}" for name, expr in derived_exprs.items())
    )
    count_structs = ", ".join(
        f"struct('{name}' AS input_name, count({name}) AS compared, count_if({name}) AS agreeing)"
        for name in derived_exprs
    )
    counts = match_flags.selectExpr(f"array({count_structs}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )
    return counts.selectExpr("*", "try_divide(agreeing, compared) AS agreement")
