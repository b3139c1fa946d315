-- uses: backtest_signals
SELECT * FROM backtest_signals
