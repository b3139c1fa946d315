-- uses: indicator_columns
SELECT symbol_id, interval_id, open_time, sma14, ema9, ema20, ema21, ema50, ema200
FROM indicator_columns
