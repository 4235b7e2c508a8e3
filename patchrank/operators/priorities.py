"""Rank all CVEs by patch priority and derive filtered lists from the ranking."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, date_sub, desc

from patchrank.functions.expressions import sql_literal
from patchrank.functions.text import contains_search
from patchrank.operators.decisions import (
    priority_reason_expr,
    urgency_order,
    with_deadline,
    with_decision,
    with_decision_inputs,
)
from patchrank.operators.ordering import with_rank
from patchrank.schemas import CVE_PRIORITIES
from patchrank.settings import Settings

RECENT_DAYS = 60
HIGH_EPSS_PERCENTILE = 0.9


def cve_priorities(
    profile: DataFrame, settings: Settings = Settings(), cols: Collection[str] = ()
) -> DataFrame:
    """Return every CVE with its decision, deadline, reason and priority rank, where 1 is the most urgent.

    The sorted rows are materialized, so pass ``cols`` to write only those columns alongside the rank.
    """
    unranked = _build_unranked_priorities(profile, settings)
    ranked = with_rank(
        unranked,
        _patching_order(),
        "priority_rank",
        unranked.drop(*cols).columns if cols else (),
    )
    return ranked if cols else CVE_PRIORITIES.conform(ranked)


def get_top_non_kev(
    profile: DataFrame, limit: int, settings: Settings = Settings()
) -> DataFrame:
    """The first rows of ``cve_priorities`` after the exploited CVEs, found without sorting or numbering the rest."""
    top_n = (
        _build_unranked_priorities(profile.where("NOT in_kev"), settings)
        .orderBy(*_patching_order())
        .limit(limit)
    )
    kev_count = profile.where("in_kev").selectExpr("count(*)").scalar()
    return with_rank(top_n, _patching_order(), "place").withColumn(
        "priority_rank", col("place") + kev_count
    )


def _patching_order() -> list[Column]:
    return [*urgency_order(), desc("published"), asc("cve_id")]


def _build_unranked_priorities(profile: DataFrame, settings: Settings) -> DataFrame:
    cves = with_decision_inputs(profile).selectExpr(
        "*",
        f"{sql_literal(settings.mission_impact)} AS mission_impact",
        f"{sql_literal(settings.publicly_exposed)} AS publicly_exposed",
        f"{priority_reason_expr()} AS priority_reason",
    )
    decisions = with_deadline(
        with_decision(cves, settings.decisions), settings.deadlines
    )
    return decisions.selectExpr(
        *(column for column in CVE_PRIORITIES.types if column != "priority_rank")
    )


def search_priorities(
    priorities: DataFrame,
    vendor: str | None = None,
    product: str | None = None,
    since: date | None = None,
    limit: int = 20,
) -> DataFrame:
    """Return the top-ranked CVEs that match the search filters, preserving their global ranks."""
    conditions = [
        contains_search("vendor", vendor),
        contains_search("product", product),
    ]
    if since:
        conditions.append(f"published >= {sql_literal(since)}")
    top_n = (
        priorities.where(" AND ".join(conditions)).orderBy("priority_rank").limit(limit)
    )
    return top_n.selectExpr(
        "priority_rank",
        "cve_id",
        "coalesce(vendor || ' ' || product, '?') AS label",
        "remediation",
        "ssvc_decision",
        "priority_reason",
    )


def get_top_ranked(priorities: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top-ranked CVEs with the columns shown on the dashboard."""
    top_n = priorities.orderBy("priority_rank").limit(limit)
    return top_n.select(
        "priority_rank",
        "cve_id",
        "vendor",
        "product",
        "remediation",
        "ssvc_decision",
        "priority_reason",
    )


def collect_top_ids(priorities: DataFrame, limit: int = 20) -> list[str]:
    """Collect the IDs of the top-ranked CVEs in rank order."""
    top_rows = (
        priorities.where(f"priority_rank <= {limit}")
        .select("priority_rank", "cve_id")
        .collect()
    )
    return [row.cve_id for row in sorted(top_rows)]


def top_not_exploited(priorities: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top-ranked CVEs outside the KEV catalog, which can still be patched before known exploitation."""
    return get_top_ranked(priorities.where("NOT in_kev"), limit)


def get_recent_kev_additions(
    kev_entries: DataFrame, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Return the CVE IDs added within ``lookback_days`` of the KEV catalog's latest addition."""
    cutoff_date = kev_entries.agg(date_sub(F.max("date_added"), lookback_days)).scalar()
    return kev_entries.where(col("date_added") >= cutoff_date).select("cve_id")


def rank_exploited_by_recency(profile: DataFrame) -> DataFrame:
    """Rank exploited CVEs by KEV addition date, newest first, and flag those with a high EPSS percentile."""
    cves = profile.selectExpr(
        "cve_id",
        "vendor",
        "product",
        "kev_date_added",
        "kev_ransomware",
        "date(published) AS published",
        "epss_percentile",
        "cvss_score",
        f"(epss_percentile >= {sql_literal(HIGH_EPSS_PERCENTILE)}) IS TRUE AS high_epss",
    )
    return with_rank(cves, [desc("kev_date_added"), "cve_id"], "position").select(
        "position", *cves.columns
    )
