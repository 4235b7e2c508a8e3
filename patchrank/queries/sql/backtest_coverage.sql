-- uses: budgeted_ranks, backtest_candidates
SELECT strategy, budget, caught, exploited,
    (20000 * caught + exploited) // (2 * exploited) / 10000 AS coverage,
    (2000000 * caught + budget * cycles) // (2 * budget * cycles) / 1000000 AS efficiency,
    (20000 * cycles * budget + panel) // (2 * panel) / 10000 AS budget_share,
    cycles
FROM (
    SELECT strategy, budget, count(*) FILTER (rank <= budget) AS caught, count(*) AS exploited,
        (SELECT count(DISTINCT decision_date) FROM backtest_candidates) AS cycles,
        (SELECT count(*) FROM backtest_candidates) AS panel
    FROM budgeted_ranks
    GROUP BY strategy, budget
)
