-- uses: indicator_columns
SELECT symbol_id, interval_id, open_time, atr14, plus_di14, minus_di14, adx14 FROM indicator_columns
