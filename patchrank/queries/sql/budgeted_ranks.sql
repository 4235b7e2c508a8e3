-- uses: backtest_ranks
SELECT *, unnest([100, 250, 500, 1000, 2500, 5000, 10000, 25000, 50000]) AS budget FROM backtest_ranks
