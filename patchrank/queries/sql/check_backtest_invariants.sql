-- uses: backtest_ranks, backtest_reach, backtest_coverage
SELECT *, ranked = rankable AND coverage_drops = 0 AS passed
FROM (
    SELECT name AS strategy,
        (SELECT count(*) FROM backtest_ranks WHERE strategy = name) AS ranked,
        (SELECT count(*) FROM backtest_reach WHERE reach = 'rankable') AS rankable,
        (
            SELECT count(*)
            FROM backtest_coverage AS larger
            ASOF JOIN backtest_coverage AS smaller
                ON larger.strategy = smaller.strategy AND larger.budget > smaller.budget
            WHERE larger.strategy = name AND larger.coverage < smaller.coverage
        ) AS coverage_drops
    FROM unnest(['random', 'cvss', 'epss', 'priority', 'track_star_first', 'timeline_first']) AS strategies (name)
)
