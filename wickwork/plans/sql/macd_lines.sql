-- uses: indicator_columns
SELECT symbol_id, interval_id, open_time, macd, macd_signal, macd_hist FROM indicator_columns
