"""Lead time between a CVE's early warning signals and its addition to the KEV catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patchrank.functions.expressions import columns, sql_literal
from patchrank.operators.priorities import HIGH_EPSS_PERCENTILE
from patchrank.operators.records import COORDINATOR_ROLE


def lead_times(
    kev_entries: DataFrame,
    history: DataFrame,
    facts: DataFrame,
    high_percentile: float = HIGH_EPSS_PERCENTILE,
) -> DataFrame:
    """Return each KEV entry's last score before listing, the start of its high-score streak and its first assessment.

    Only scores and assessments strictly before ``date_added`` are used. A CVE has at most one score per day, so the
    collected ``high_days`` array is bounded by the number of days in the history.
    """
    listings = kev_entries.select("cve_id", "date_added")
    is_high = f"(percentile >= {sql_literal(high_percentile)}) IS TRUE"
    score_stats = (
        history.join(listings, "cve_id")
        .where("score_date < date_added")
        .groupBy("cve_id")
        .agg(
            *columns(
                "max(struct(score_date, epss, percentile)) AS last",
                f"max(score_date) FILTER (WHERE NOT {is_high}) AS last_low_day",
                f"collect_list(score_date) FILTER (WHERE {is_high}) AS high_days",
            )
        )
    )
    is_warning = f"entry.role = {sql_literal(COORDINATOR_ROLE)} AND entry.exploitation IN ('poc', 'active')"
    cve_dates = facts.selectExpr(
        "cve_id",
        "IF(is_rejected, NULL, date(published)) AS published_on",
        f"date(array_min(filter(assessments, entry -> {is_warning}).assessed_at)) AS first_assessed_on",
    )
    signals = (
        listings.join(score_stats, "cve_id", "left")
        .join(cve_dates, "cve_id", "left")
        .selectExpr(
            "cve_id",
            "date_added",
            "datediff(date_added, published_on) AS days_to_listing",
            "last.score_date AS last_score_date",
            "last.epss AS last_epss",
            "last.percentile AS last_percentile",
            "array_min(filter(high_days, day -> (day < last_low_day) IS NOT TRUE)) AS high_since",
            "IF(first_assessed_on < date_added, first_assessed_on, NULL) AS assessed_on",
        )
    )
    return signals.selectExpr(
        "*", "datediff(date_added, least(high_since, assessed_on)) AS warning_days"
    )
