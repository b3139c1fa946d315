-- uses: indicator_columns
SELECT symbol_id, interval_id, open_time, rsi14, stoch_rsi FROM indicator_columns
