"""Derive SSVC decisions, remediation deadlines and human-readable priority reasons from evidence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, desc_nulls_last, expr

from patchrank.functions import cvss
from patchrank.functions.expressions import (
    columns,
    case_when,
    sql_literal_list,
    sql_literal,
    ordinal_position,
)
from patchrank.sources.decision_tables import (
    DEADLINE_DAYS,
    DEADLINES,
    EXPOSURES,
    FORENSIC,
    MISSION_IMPACTS,
    SSVC,
    DecisionTable,
)

INPUT_COLUMNS = (
    "exploitation",
    "exploitation_evidence",
    "automatable",
    "automatable_source",
    "technical_impact",
    "technical_impact_source",
)
UNDECIDED = "undecided"

# Only 'act' and 'attend' raise priority. Ranking 'track*' over 'track' would put low-risk CVEs above high-EPSS ones.
TIER = ordinal_position("ssvc_decision", ("act", "attend"))


def with_decision_inputs(cves: DataFrame) -> DataFrame:
    """Add the three decision table inputs and the source of each.

    Exploitation uses the strongest evidence, since an assessment may predate a KEV entry. The other two inputs use
    CISA's assessment, falling back to the CVSS vector and then to the least severe value.
    """
    exploitation_cases = {
        "active": "in_kev OR ssvc_exploitation = 'active'",
        "poc": "ssvc_exploitation = 'poc' OR has_exploit_reference",
    }
    evidence_cases = {
        "kev": "in_kev",
        "cisa": "ssvc_exploitation IN ('poc', 'active')",
        "nvd exploit reference": "has_exploit_reference",
    }
    fallback_source = f"coalesce({cvss.vector_source()}, 'unknown')"
    return cves.selectExpr(
        "*",
        f"{case_when(exploitation_cases, 'none')} AS exploitation",
        f"{case_when(evidence_cases, 'no evidence')} AS exploitation_evidence",
        f"coalesce(ssvc_automatable, {cvss.derive_automatable()}) AS automatable",
        f"IF(ssvc_automatable IS NULL, {fallback_source}, 'cisa') AS automatable_source",
        f"coalesce(ssvc_technical_impact, {cvss.derive_technical_impact()}) AS technical_impact",
        f"IF(ssvc_technical_impact IS NULL, {fallback_source}, 'cisa') AS technical_impact_source",
    )


def with_decision(df: DataFrame, table: DecisionTable = SSVC) -> DataFrame:
    """Add ``ssvc_decision`` from the decision inputs and ``mission_impact``."""
    return df.selectExpr("*", f"{table.lookup()} AS ssvc_decision")


def with_deadline(df: DataFrame, table: DecisionTable = DEADLINES) -> DataFrame:
    """Add the deadline, as a label and in days, from the decision inputs, ``in_kev`` and ``publicly_exposed``."""
    remediation = table.lookup(in_kev="IF(in_kev, 'yes', 'no')")
    when_clauses = " ".join(
        f"WHEN {sql_literal(label)} THEN {sql_literal(days)}"
        for label, days in DEADLINE_DAYS.items()
    )
    return df.selectExpr("*", f"{remediation} AS remediation").selectExpr(
        "*",
        f"CASE remediation {when_clauses} END AS remediation_days",
        f"remediation = {sql_literal(FORENSIC)} AS forensic_investigation",
    )


def cross_join_mission_impacts(df: DataFrame) -> DataFrame:
    """Repeat each row for every value of ``mission_impact``."""
    return df.selectExpr(
        "*", f"explode(array({sql_literal_list(MISSION_IMPACTS)})) AS mission_impact"
    )


def cross_join_exposures(df: DataFrame) -> DataFrame:
    """Repeat each row for every value of ``publicly_exposed``."""
    return df.selectExpr(
        "*", f"explode(array({sql_literal_list(EXPOSURES)})) AS publicly_exposed"
    )


def priority_reason_expr(
    public_exploit: str = "'public exploit (' || exploitation_evidence || ')'",
    closing: str = "NULL",
) -> str:
    """Build a SQL expression that summarizes the evidence as text.

    EPSS is truncated rather than rounded, so a probability below 1 never displays as 100%.
    """
    return f"""concat_ws('; ',
        CASE WHEN in_kev AND kev_ransomware THEN 'exploited in the wild (KEV, ransomware)'
            WHEN in_kev THEN 'exploited in the wild (KEV)'
            WHEN exploitation = 'poc' THEN {public_exploit} END,
        IF(automatable = 'yes', 'automatable', NULL),
        IF(technical_impact = 'total', 'total control', NULL),
        'EPSS ' || floor(epss * 1000) * 0.1 || '%',
        'CVSS ' || cvss_score,
        {closing})"""


def urgency_order() -> list[Column]:
    """Return the sort keys: KEV membership, decision tier, EPSS, then CVSS score. The deadline is not a sort key."""
    return [
        desc("in_kev"),
        expr(TIER),
        desc_nulls_last("epss"),
        desc_nulls_last("cvss_score"),
    ]


def count_by_scenario(
    inputs: DataFrame,
    decisions: DecisionTable = SSVC,
    deadlines: DecisionTable = DEADLINES,
) -> DataFrame:
    """Count CVEs per decision and deadline for every combination of mission impact and exposure.

    CVEs are pre-aggregated by their inputs before the decision tables are applied.
    """
    input_counts = inputs.groupBy(
        "exploitation", "automatable", "technical_impact", "in_kev"
    ).count()
    scenarios = with_deadline(
        with_decision(
            cross_join_exposures(cross_join_mission_impacts(input_counts)), decisions
        ),
        deadlines,
    )
    outcome_cols = ["ssvc_decision", "remediation"]
    return (
        scenarios.fillna(UNDECIDED, outcome_cols)
        .groupBy("mission_impact", "publicly_exposed", *outcome_cols)
        .agg(*columns("sum(count) AS cves", "sum(IF(in_kev, count, 0)) AS in_kev"))
    )
