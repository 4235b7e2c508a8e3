"""Backtest in which patches carry over: each date's budget is spent on its top-ranked unpatched candidates.

Each selection depends on all earlier ones. However, before the n-th date of a batch, at most ``(n - 1) * budget`` CVEs
have been patched within that batch, so the sequential step only needs a shortlist whose size depends on the budget
rather than the data volume. Larger budgets use smaller batches, and patches from earlier batches are materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from patchrank.functions.expressions import columns, sql_literal_list
from patchrank.operators.strategies import Strategy, get_top_candidates
from patchrank.sources.inputs import empty_table
from patchrank.sources.scratch import materialize


def simulate_carry_over(
    candidates: DataFrame,
    strategies: Sequence[Strategy],
    budget: int,
    max_ids_per_row: int = 1_000_000,
) -> DataFrame:
    """Count the CVEs patched, still unpatched, exploited, and exploited but patched in time, per strategy and date.

    ``max_ids_per_row`` limits how many shortlisted ids are aggregated into one row. It does not affect the result.
    """
    if budget < 1:
        raise ValueError("the budget must be positive")
    dates = sorted(
        row.decision_date
        for row in candidates.select("decision_date").distinct().collect()
    )
    patches = empty_table(
        candidates.sparkSession, "strategy STRING, cve_id STRING, patched_on DATE"
    )
    # The shortlists for a batch of n dates hold up to budget * n * (n + 1) / 2 ids.
    for date_batch in batched(
        dates, max(1, (isqrt(8 * max_ids_per_row // budget + 1) - 1) // 2)
    ):
        limit = f"{budget} * array_position(array({sql_literal_list(date_batch)}), decision_date)"
        shortlists = get_top_candidates(
            candidates.where(f"decision_date IN ({sql_literal_list(date_batch)})"),
            strategies,
            limit,
            patches,
        )
        single_date_patches = shortlists.select("strategy", "cve_id", "decision_date")
        patches = patches.union(
            materialize(
                _select_cves_to_patch(shortlists, budget)
                if len(date_batch) > 1
                else single_date_patches
            )
        )

    strategy_names = sql_literal_list(strategy.name for strategy in strategies)
    return (
        candidates.selectExpr(
            "decision_date",
            "cve_id",
            "exploited",
            f"explode(array({strategy_names})) AS strategy",
        )
        .join(patches, ["strategy", "cve_id"], "left")
        .groupBy("strategy", "decision_date")
        .agg(
            *columns(
                "count_if(patched_on = decision_date) AS patched",
                "count(*) - count_if(patched_on <= decision_date) AS backlog",
                "count_if(exploited) AS exploited",
                "count_if(exploited AND patched_on <= decision_date) AS caught",
            )
        )
    )


def _select_cves_to_patch(shortlists: DataFrame, budget: int) -> DataFrame:
    cycles = (
        shortlists.groupBy("strategy", "decision_date")
        .agg(expr("sort_array(collect_list(struct(rank, cve_id))).cve_id AS cve_ids"))
        .groupBy("strategy")
        .agg(expr("sort_array(collect_list(struct(decision_date, cve_ids))) AS cycles"))
    )
    selection_expr = f"""aggregate(cycles, CAST(array() AS ARRAY<ARRAY<STRING>>), (chosen, cycle) ->
        array_append(chosen, slice(array_except(cycle.cve_ids, flatten(chosen)), 1, {budget})))"""
    patches_by_date = cycles.selectExpr(
        "strategy",
        f"inline(arrays_zip(cycles.decision_date, {selection_expr})) AS (patched_on, ids)",
    )
    return patches_by_date.selectExpr(
        "strategy", "explode(ids) AS cve_id", "patched_on"
    )
