-- uses: budgeted_ranks
SELECT if(year(decision_date) < 2025, 'before 2025', 'from 2025') AS period, strategy, budget,
    count(*) AS exploited, count(*) FILTER (rank <= budget) AS caught,
    (20000 * caught + exploited) // (2 * exploited) / 10000 AS coverage
FROM budgeted_ranks
GROUP BY 1, 2, 3
