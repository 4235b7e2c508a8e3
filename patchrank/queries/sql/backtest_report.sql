-- uses: backtest_coverage, backtest_by_period
SELECT strategy, by_budget[100] AS coverage_100, by_budget[500] AS coverage_500, by_budget[1000] AS coverage_1000,
    by_budget[5000] AS coverage_5000, by_budget[10000] AS coverage_10000,
    by_period['before 2025'] AS coverage_before_2025, by_period['from 2025'] AS coverage_from_2025,
    ifnull(sizes['before 2025'], 0) AS exploited_before_2025, ifnull(sizes['from 2025'], 0) AS exploited_from_2025
FROM (SELECT strategy, map(list(budget), list(coverage)) AS by_budget FROM backtest_coverage GROUP BY strategy)
NATURAL JOIN (
    SELECT strategy, map(list(period), list(coverage)) AS by_period, map(list(period), list(exploited)) AS sizes
    FROM backtest_by_period
    WHERE budget = 1000
    GROUP BY strategy
)
