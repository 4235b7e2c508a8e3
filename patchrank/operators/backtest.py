"""Backtest monthly patching decisions using point-in-time data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, year

from patchrank.functions import cvss
from patchrank.functions.expressions import (
    columns,
    case_when,
    sql_literal_list,
    sql_literal,
    rounded_ratio,
)
from patchrank.operators.decisions import UNDECIDED
from patchrank.operators.history import get_first_day_per_month
from patchrank.operators.relational import hash_join
from patchrank.schemas import BACKTEST_CANDIDATES
from patchrank.settings import Settings

RANKABLE = "rankable"
PUBLISHED_LATER = "published after the decision date"

# Broadcast the KEV catalog's CVE ids up to this row count, so that only the matching scores are shuffled.
_MAX_BROADCAST_IDS = 2**20


def decision_days(
    days: DataFrame, kev_entries: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the first scored day of each month whose outcome window is fully covered by the KEV catalog."""
    first_days = get_first_day_per_month(days).selectExpr(
        "*", f"date_add(score_date, {settings.window_days}) AS window_end"
    )
    latest_kev_date = kev_entries.agg(F.max("date_added")).scalar()
    return first_days.where(
        f"score_date >= {sql_literal(settings.backtest_start)}"
    ).where(col("window_end") <= latest_kev_date)


def build_outcome_windows(decision_days: DataFrame) -> DataFrame:
    """Return the half-open outcome window ``[decision_date, window_end)`` for each decision day."""
    return decision_days.selectExpr("score_date AS decision_date", "window_end")


def decision_scores(scores: DataFrame) -> DataFrame:
    """Project decision-day scores to ``(decision_date, cve_id, epss)``."""
    return scores.selectExpr("score_date AS decision_date", "cve_id", "epss")


def cve_timelines(cves: DataFrame) -> DataFrame:
    """Select the CVE attributes needed by the backtest and the dates on which they became known.

    References are excluded because they have no timestamps. Severity uses the current score because historical scores
    are not retained.
    """
    return cves.selectExpr(
        "cve_id",
        "date(published) AS published_on",
        "date(ssvc_assessed_at) AS assessed_on",
        "kev_date_added",
        "cvss_score",
        "IF(ssvc_exploitation IN ('poc', 'active'), ssvc_exploitation, 'none') AS assessed_exploitation",
        "ssvc_automatable",
        "ssvc_technical_impact",
        f"{cvss.derive_automatable()} AS derived_automatable",
        f"{cvss.derive_technical_impact()} AS derived_impact",
    )


def build_candidates(
    scores: DataFrame, timelines: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the candidate CVEs for each decision date: scored that day, already published and not yet in KEV.

    An assessment takes effect the day after it was made. ``age_days`` is appended to the ``BACKTEST_CANDIDATES``
    columns. This triggers a count of ``timelines``, so pass a materialized DataFrame.
    """
    point_in_time = (
        hash_join(scores, timelines, "cve_id")
        .where(
            "published_on < decision_date AND (kev_date_added IS NULL OR kev_date_added >= decision_date)"
        )
        .selectExpr(
            "*",
            "IF(assessed_on < decision_date, assessed_exploitation, 'none') AS exploitation",
            "IF(assessed_on < decision_date, ssvc_automatable, derived_automatable) AS automatable",
            "IF(assessed_on < decision_date, ssvc_technical_impact, derived_impact) AS technical_impact",
        )
    )
    remediation = settings.deadlines.lookup(
        in_kev="'no'", publicly_exposed=sql_literal(settings.publicly_exposed)
    )
    candidates = point_in_time.selectExpr(
        "*",
        f"{settings.decisions.lookup(mission_impact=sql_literal(settings.mission_impact))} AS ssvc_decision",
        f"{remediation} AS remediation",
        f"(kev_date_added < date_add(decision_date, {settings.window_days})) IS TRUE AS exploited",
    )
    return candidates.selectExpr(
        *BACKTEST_CANDIDATES.types, "datediff(decision_date, published_on) AS age_days"
    )


def build_exploited_candidates(
    scores: DataFrame, timelines: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the exploited subset of ``build_candidates``, filtering both inputs to KEV entries before the join."""
    kev_timelines = timelines.where("kev_date_added IS NOT NULL")
    return build_candidates(
        _filter_scores_to_catalog(scores, kev_timelines), kev_timelines, settings
    ).where("exploited")


def compute_coverage(
    ranks: DataFrame, candidates: DataFrame, budgets: Sequence[int]
) -> DataFrame:
    """Compute coverage and efficiency per strategy and monthly budget.

    Coverage is the fraction of exploited CVEs patched; efficiency is the fraction of patches spent on exploited CVEs.
    """
    counts_by_date = candidates.groupBy("decision_date").count()
    cycle_count, candidate_count = counts_by_date.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    total_patches = f"budget * {cycle_count}L"
    return _aggregate_coverage(
        _explode_budgets(ranks, budgets), "strategy", "budget"
    ).selectExpr(
        "strategy",
        "budget",
        "caught",
        "exploited",
        "coverage",
        f"{rounded_ratio('caught', total_patches, 6)} AS efficiency",
        f"{rounded_ratio(total_patches, f'{candidate_count}L', 4)} AS budget_share",
        f"{cycle_count}L AS cycles",
    )


def compute_coverage_by_year(ranks: DataFrame, budget: int) -> DataFrame:
    """Compute coverage per year and strategy for a single budget."""
    return _aggregate_coverage(
        ranks.selectExpr("*", "year(decision_date) AS year", f"{budget} AS budget"),
        "year",
        "strategy",
    )


def period_names(split_date: date) -> tuple[str, str]:
    """Return the labels of the periods before and starting on ``split_date``."""
    return f"before {split_date.year}", f"from {split_date.year}"


def compute_coverage_by_period(
    ranks: DataFrame, budgets: Sequence[int], split_date: date
) -> DataFrame:
    """Compute coverage on each side of ``split_date``, to detect strategies that perform well in only one period."""
    earlier, later = period_names(split_date)
    with_period = ranks.selectExpr(
        "*",
        f"IF(decision_date < {sql_literal(split_date)}, '{earlier}', '{later}') AS period",
    )
    return _aggregate_coverage(
        _explode_budgets(with_period, budgets), "period", "strategy", "budget"
    )


def pivot_coverage_by_budget(coverage: DataFrame, budgets: Sequence[int]) -> DataFrame:
    """Pivot to one row per strategy and one coverage column per budget."""
    agg_exprs = (
        f"max(coverage) FILTER (WHERE budget = {budget}) AS coverage_{budget}"
        for budget in budgets
    )
    return coverage.groupBy("strategy").agg(*columns(*agg_exprs))


def pivot_coverage_by_period(
    by_period: DataFrame, budget: int, split_date: date
) -> DataFrame:
    """Pivot to one row per strategy, with each period's coverage and exploited CVE count for a single budget."""
    filters = {
        period.replace(
            " ", "_"
        ): f"FILTER (WHERE period = '{period}' AND budget = {budget})"
        for period in period_names(split_date)
    }
    return by_period.groupBy("strategy").agg(
        *columns(
            *(
                f"max(coverage) {clause} AS coverage_{name}"
                for name, clause in filters.items()
            )
        ),
        *columns(
            *(
                f"coalesce(max(exploited) {clause}, 0) AS exploited_{name}"
                for name, clause in filters.items()
            )
        ),
    )


def classify_rankability(
    scores: DataFrame,
    outcome_windows: DataFrame,
    cves: DataFrame,
    kev_entries: DataFrame,
) -> DataFrame:
    """Label each KEV addition in an outcome window as rankable on the decision date, or with the reason it was not."""
    # Explode windows into days to turn the range join into an equi-join. The date range bounds this table's size.
    window_days = outcome_windows.selectExpr(
        "decision_date",
        "explode(sequence(decision_date, window_end - 1)) AS date_added",
    )
    additions = kev_entries.select("cve_id", "date_added").join(
        broadcast(window_days), "date_added"
    )
    kev_scores = _filter_scores_to_catalog(scores, kev_entries)
    rankability = case_when(
        {
            "not in NVD or rejected": "published IS NULL",
            PUBLISHED_LATER: "date(published) >= decision_date",
            "not scored by EPSS that day": "epss IS NULL",
        },
        otherwise=RANKABLE,
    )
    return (
        additions.join(cves.select("cve_id", "published"), "cve_id", "left")
        .join(kev_scores, ["decision_date", "cve_id"], "left")
        .selectExpr("decision_date", "cve_id", "date_added", f"{rankability} AS reach")
    )


def reach_summary(rankability: DataFrame) -> DataFrame:
    """Count KEV additions per rankability category and compute the fraction published too late for a monthly cycle."""
    counts = rankability.groupBy("reach").agg(expr("count(*) AS kev_additions"))
    late_count = f"sum(IF(reach = '{PUBLISHED_LATER}', kev_additions, 0))"
    rankable_count = f"sum(IF(reach = '{RANKABLE}', kev_additions, 0))"
    summary = counts.selectExpr(
        "collect_list(struct(*)) AS kinds",
        f"try_divide({late_count}, {late_count} + {rankable_count}) AS late_share",
    )
    return summary.selectExpr("inline(kinds)", "late_share")


def compute_decision_yield(candidates: DataFrame) -> DataFrame:
    """Compute candidate counts and exploitation rates per year, decision and deadline."""
    outcome_cols = ["ssvc_decision", "remediation"]
    groups = candidates.fillna(UNDECIDED, outcome_cols).groupBy(
        year("decision_date").alias("year"), *outcome_cols
    )
    return groups.agg(
        *columns(
            "count(*) AS candidates",
            "count(DISTINCT cve_id) AS cves",
            "count_if(exploited) AS exploited",
            "count_if(exploited) / count(*) AS hit_rate",
            "avg(epss) AS mean_epss",
        )
    )


def _filter_scores_to_catalog(scores: DataFrame, kev_cves: DataFrame) -> DataFrame:
    ids = kev_cves.select("cve_id")
    return scores.join(
        broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids,
        "cve_id",
        "left_semi",
    )


def _explode_budgets(ranks: DataFrame, budgets: Sequence[int]) -> DataFrame:
    return ranks.selectExpr(
        "*", f"explode(array({sql_literal_list(budgets)})) AS budget"
    )


def _aggregate_coverage(ranks: DataFrame, *group_cols: str) -> DataFrame:
    counts = ranks.groupBy(*group_cols).agg(
        *columns("count(*) AS exploited", "count_if(rank <= budget) AS caught")
    )
    return counts.selectExpr(
        "*", f"{rounded_ratio('caught', 'exploited', 4)} AS coverage"
    )
