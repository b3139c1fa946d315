-- uses: loaded_candles
SELECT symbol_id, interval_id, open_time, indicator, indicator_value, is_new
FROM (WITH fact_kline AS (SELECT * FROM loaded_candles) SELECT * FROM {compute_indicators})
JOIN (
    SELECT * FROM loaded_candles
    QUALIFY bool_or(is_new) OVER (PARTITION BY symbol_id, interval_id ORDER BY open_time)
) USING (symbol_id, interval_id, open_time)
