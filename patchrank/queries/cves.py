"""Queries for CVE attributes and patch priorities."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patchrank.operators import (
    decisions,
    history,
    lead_times,
    priorities,
    profile,
    records,
    reports,
)
from patchrank.operators.relational import union_all
from patchrank.plans import train
from patchrank.plans.build import write_tables
from patchrank.plans.tables import Tables
from patchrank.settings import Settings
from patchrank.sources.decision_tables import DEADLINES, SSVC, DecisionTable
from patchrank.sources.warehouse import Warehouse


def nvd_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each CVE record, regardless of arrival order."""
    return records.record_headers(Tables(spark, data_dir).record_facts)


def cvss_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CVE's CVSS scores across all versions and sources."""
    return Tables(spark, data_dir).cvss_scores


def chosen_cvss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CVE's preferred score per CVSS version family, plus one headline score."""
    return Tables(spark, data_dir).chosen_cvss


def ssvc_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all SSVC assessments of each CVE's exploitation, automatability and technical impact."""
    return Tables(spark, data_dir).ssvc_assessments


def latest_ssvc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinator's latest SSVC assessment of each CVE."""
    return Tables(spark, data_dir).latest_ssvc


def weakness_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CVE's weakness entries and their sources, including placeholders."""
    return Tables(spark, data_dir).weakness_entries


def cve_weaknesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specific weakness classes (CWEs) of each CVE."""
    return Tables(spark, data_dir).cve_weaknesses


def reference_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CVE's reference URLs and their tags."""
    return Tables(spark, data_dir).reference_entries


def cve_reference_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each CVE references exploit code, a patch or a vendor advisory."""
    return Tables(spark, data_dir).cve_reference_flags


def cve_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CVE's affected vendors and products, and its primary vendor/product pair."""
    return Tables(spark, data_dir).cve_products


def vector_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each CVE's severity vector describes an automatable attack, and one that gives total control."""
    return records.vector_traits(Tables(spark, data_dir).live_facts)


def clean_kev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Known Exploited Vulnerabilities (KEV) catalog, cleaned for joins and display."""
    return profile.clean_kev(Tables(spark, data_dir).kev_entries)


def latest_epss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the EPSS scores for the latest loaded score date, as used by the ranking."""
    return Tables(spark, data_dir).latest_scores.selectExpr(
        "cve_id",
        "epss",
        "percentile AS epss_percentile",
        "score_date AS epss_date",
        "model_version AS epss_model_version",
    )


def approx_epss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate daily p50, p90 and p99 EPSS scores, which shift between model versions."""
    return history.daily_quantiles(Tables(spark, data_dir).epss_history)


def cve_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return one row per published CVE: severity, weaknesses, products, exploitation and latest EPSS score."""
    return write_tables(Warehouse(spark, out_dir), data_dir, "cve_profile").cve_profile


def decision_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CVE's exploitation, automatability and technical impact, with supporting evidence."""
    return _with_inputs(spark, data_dir).select("cve_id", *decisions.INPUT_COLUMNS)


def ssvc_decisions(
    spark: SparkSession, data_dir: str, table: DecisionTable = SSVC
) -> DataFrame:
    """Return the SSVC decision for every CVE at each mission impact level."""
    cve_decisions = decisions.with_decision(
        decisions.cross_join_mission_impacts(_with_inputs(spark, data_dir)), table
    )
    return cve_decisions.select("cve_id", "mission_impact", "ssvc_decision")


def remediation_deadlines(
    spark: SparkSession, data_dir: str, table: DecisionTable = DEADLINES
) -> DataFrame:
    """Return each CVE's remediation deadline for publicly exposed and internal systems."""
    deadlines = decisions.with_deadline(
        decisions.cross_join_exposures(_with_inputs(spark, data_dir)), table
    )
    return deadlines.select(
        "cve_id",
        "publicly_exposed",
        "remediation",
        "remediation_days",
        "forensic_investigation",
    )


def priority_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable explanation of each CVE's rank."""
    cves = decisions.with_decision_inputs(Tables(spark, data_dir).cve_profile)
    return cves.selectExpr(
        "cve_id", f"{decisions.priority_reason_expr()} AS priority_reason"
    )


def priority_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patching workload for each of the six mission impact and exposure combinations."""
    return decisions.count_by_scenario(_with_inputs(spark, data_dir))


def cve_priorities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write and return all published CVEs ranked by patch priority, with decision, deadline and reason."""
    return write_tables(
        Warehouse(spark, out_dir), data_dir, "cve_priorities", settings=settings
    ).cve_priorities


def top_priorities(
    spark: SparkSession,
    data_dir: str,
    vendor: str | None = None,
    product: str | None = None,
    since: date | None = None,
    limit: int = 20,
) -> DataFrame:
    """Return the highest-priority CVEs, both overall ('all') and matching the search filters ('filtered')."""
    ranking = Tables(spark, data_dir).cve_priorities
    search_results = {
        "all": priorities.search_priorities(ranking, limit=limit),
        "filtered": priorities.search_priorities(
            ranking, vendor, product, since, limit
        ),
    }
    return union_all(
        df.selectExpr(f"'{name}' AS search_name", "*")
        for name, df in search_results.items()
    )


def top_not_exploited(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the top-ranked CVEs that are not yet known to be exploited."""
    return priorities.get_top_ranked(
        priorities.get_top_non_kev(Tables(spark, data_dir).cve_profile, limit), limit
    )


def recent_kev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CVEs added in the KEV catalog's last 60 days, flagging those with a high score."""
    return Tables(spark, data_dir).recent_kev


def exploit_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead time from an EPSS or SSVC warning to each exploited CVE's KEV listing."""
    tables = Tables(spark, data_dir)
    facts = tables.facts_of(tables.kev_entries.select("cve_id"))
    return lead_times.lead_times(tables.kev_entries, tables.epss_history, facts)


def cvss_source_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of CVSS v3 scores from each source, by publication year."""
    return reports.cvss_source_shares(Tables(spark, data_dir).live_facts)


def score_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often NVD analysts and a CVE's publisher disagree on its severity."""
    return reports.score_disagreement(Tables(spark, data_dir).live_facts)


def derivation_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the derived decision inputs agree with the coordinator's assessments."""
    return reports.derivation_agreement(Tables(spark, data_dir).cve_evidence)


def learned_ssvc_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on assessed CVEs to predict automatability and technical impact. Store the model and its test accuracy."""
    predictions = train.train_ssvc_inputs(
        Warehouse(spark, out_dir), Tables(spark, data_dir)
    )
    return predictions.select(
        "cve_id", "subset", "predicted_automatable", "predicted_impact"
    )


def _with_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.with_decision_inputs(Tables(spark, data_dir).cve_evidence)
