-- uses: backtest_orders
SELECT * EXCLUDE (exploited) FROM backtest_orders WHERE exploited
