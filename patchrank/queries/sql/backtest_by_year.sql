-- uses: backtest_ranks
SELECT year(decision_date)::INTEGER AS year, strategy, count(*) AS exploited, count(*) FILTER (rank <= 1000) AS caught,
    (20000 * caught + exploited) // (2 * exploited) / 10000 AS coverage
FROM backtest_ranks
GROUP BY 1, 2
