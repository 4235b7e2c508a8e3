-- uses: backtest_reach
SELECT reach, count(*) AS kev_additions,
    (
        SELECT avg((reach <> 'rankable')::INTEGER)
        FROM backtest_reach
        WHERE reach IN ('rankable', 'published after the decision date')
    ) AS late_share
FROM backtest_reach
GROUP BY reach
