WITH moved AS (SELECT * FROM fact_kline WHERE open_time < '2024-08-15 00:00:00+00')
SELECT tier, symbol_id, interval_id, open_time, close_time,
    open_price, high_price, low_price, close_price, volume
FROM (
    SELECT 'current' AS tier, * FROM fact_kline ANTI JOIN moved USING (kline_id)
    UNION ALL SELECT 'history', * FROM moved
    UNION ALL SELECT 'history', *
    FROM fact_kline_history ANTI JOIN moved USING (symbol_id, interval_id, open_time)
)
