-- uses: full_kline_history
SELECT symbol_name, interval_name, open_time, open_price, high_price, low_price, close_price, volume
FROM full_kline_history
JOIN (
    SELECT symbol_id, symbol_name FROM fact_kline JOIN dim_symbol USING (symbol_id)
    GROUP BY ALL ORDER BY count(*) DESC, symbol_name LIMIT 3
) USING (symbol_id)
JOIN dim_interval USING (interval_id)
WHERE interval_name IN ('1h', '2h')
    AND open_time >= '2024-07-01 00:00:00+00' AND open_time < '2024-08-30 00:00:00+00'
