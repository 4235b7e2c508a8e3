"""Operations on the EPSS score history, by far the largest table.

Planning uses a small summary table with one row per score date. That table is broadcast or converted to pushdown
filters, so the scores themselves are never shuffled by date.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, desc, expr

from patchrank.functions.expressions import (
    columns,
    case_when,
    sql_literal_list,
    sql_literal,
)
from patchrank.operators.relational import latest_per_key, nth_per_key

KEEP_DAYS = 35
BACKFILL_LAST_DAY_OF_MONTH = 3


def score_days(scores: DataFrame) -> DataFrame:
    """Return ``(score_date, loaded_at, row_count)`` for the latest load of each score date."""
    loads = scores.groupBy("score_date", "loaded_at").agg(expr("count(*) AS row_count"))
    return latest_per_key(loads, ["score_date"], ["loaded_at"])


def get_current_scores(scores: DataFrame, days: DataFrame) -> DataFrame:
    """Return scores from the latest loads listed in ``days``. A reload supersedes all earlier rows for its date."""
    loads = broadcast(days.selectExpr("score_date AS day", "loaded_at AS latest_load"))
    return scores.join(
        loads, expr("score_date = day AND loaded_at >= latest_load"), "left_semi"
    )


def get_current_scores_pruned(scores: DataFrame, days: DataFrame) -> DataFrame:
    """Apply ``get_current_scores`` to selected dates, pushing the date filter down so the scan skips other files."""
    dates = [row.score_date for row in days.select("score_date").collect()]
    return get_current_scores(
        scores.where(
            f"score_date IN ({sql_literal_list(dates)})" if dates else "false"
        ),
        days,
    )


def latest_scores(scores: DataFrame, days: DataFrame) -> DataFrame:
    """Return scores for the latest date in the history. CVEs missing on that date do not fall back to older scores."""
    latest = days.orderBy(desc("score_date")).first()
    if latest is None:
        return scores.limit(0)
    return scores.where(
        f"score_date = {sql_literal(latest.score_date)} AND loaded_at = {sql_literal(latest.loaded_at)}"
    )


def get_first_day_per_month(days: DataFrame) -> DataFrame:
    """Return the row with the earliest score date in each calendar month, adding ``month_start``."""
    with_month = days.selectExpr("*", "trunc(score_date, 'month') AS month_start")
    return nth_per_key(with_month, ["month_start"], [asc("score_date")])


def classify_retention(days: DataFrame, retention_days: int = KEEP_DAYS) -> DataFrame:
    """Add each date's retention ``outcome``: 'recent', 'monthly' (retained for the backtest) or 'removed'.

    Age is relative to the latest score date rather than the current date, so a stalled feed does not expire history.
    """
    if retention_days < 0:
        raise ValueError("the days to keep cannot be negative")
    outcome = case_when(
        {
            "recent": f"datediff(latest_day, score_date) <= {retention_days}",
            "monthly": "score_date = min(score_date) OVER (PARTITION BY trunc(score_date, 'month'))",
        },
        otherwise="removed",
    )
    with_latest_day = days.withColumn(
        "latest_day", days.agg(F.max("score_date")).scalar()
    )
    return with_latest_day.selectExpr(*days.columns, f"{outcome} AS outcome")


def backfill_days(
    stored_dates: Collection[date], since: date, until: date
) -> set[date]:
    """Return candidate backfill dates for the months from ``since`` to ``until`` that have no stored date."""
    start_date = since.replace(day=1)
    stored_months = {day.replace(day=1) for day in stored_dates}
    days = (
        start_date + timedelta(offset)
        for offset in range((until - start_date).days + 1)
    )
    return {
        day
        for day in days
        if day.day <= BACKFILL_LAST_DAY_OF_MONTH
        and day.replace(day=1) not in stored_months
    }


def backfill_plan(
    days: DataFrame, validation_results: DataFrame, since: date, until: date
) -> DataFrame:
    """Mark each month as 'present' (already stored), 'loaded' (an accepted batch can backfill it) or 'unavailable'.

    Selects the earliest eligible date of the month and that date's latest fetch, identified by ``fetched_at``.
    """
    if since > until:
        raise ValueError("the backfill cannot start after its end")
    month_count = (until.year - since.year) * 12 + until.month - since.month + 1
    months = days.sparkSession.range(month_count, numPartitions=1).selectExpr(
        f"add_months({sql_literal(since.replace(day=1))}, int(id)) AS month_start"
    )
    is_eligible = f"day(score_date) <= {BACKFILL_LAST_DAY_OF_MONTH} AND score_date <= {sql_literal(until)}"
    batches = latest_per_key(
        validation_results.where(f"accepted AND {is_eligible}"),
        ["score_date"],
        ["fetched_at"],
    )
    stored = get_first_day_per_month(days).selectExpr(
        "month_start", "struct(score_date, row_count) AS stored"
    )
    candidates = get_first_day_per_month(batches).selectExpr(
        "month_start", "struct(score_date, row_count) AS offered", "fetched_at"
    )
    status = case_when(
        {"present": "stored IS NOT NULL", "loaded": "offered IS NOT NULL"},
        "unavailable",
    )
    return (
        months.join(broadcast(stored), "month_start", "left")
        .join(broadcast(candidates), "month_start", "left")
        .selectExpr(
            "month_start",
            f"{status} AS status",
            "coalesce(stored, offered).score_date AS score_date",
            "coalesce(stored.row_count, offered.row_count, 0) AS row_count",
            "IF(stored IS NULL, fetched_at, NULL) AS fetched_at",
        )
    )


def daily_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate p50, p90 and p99 scores per date, with a relative rank error of 1/``accuracy``.

    Quantile sketches are merged across tasks, which avoids sorting each date's rows.
    """
    daily_stats = history.groupBy("score_date").agg(
        *columns(
            "max(model_version) AS model_version",
            "count(*) AS row_count",
            f"percentile_approx(epss, array(0.5, 0.9, 0.99), {accuracy}) AS marks",
        )
    )
    return daily_stats.selectExpr(
        "* EXCEPT (marks)", "marks[0] AS p50", "marks[1] AS p90", "marks[2] AS p99"
    )
