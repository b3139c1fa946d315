WITH tiers AS (
    SELECT *, 'current' AS found_in FROM fact_kline
    UNION ALL BY NAME SELECT *, 'history' AS found_in FROM fact_kline_history
)
SELECT symbol_id, interval_id, open_time, close_time,
    open_price, high_price, low_price, close_price, volume,
    if(count(*) OVER candle = 2, 'both', found_in) AS tier,
    count(DISTINCT (close_time, open_price, high_price, low_price, close_price, volume))
        OVER candle = 2 AS differs
FROM tiers
WINDOW candle AS (PARTITION BY symbol_id, interval_id, open_time)
QUALIFY found_in = min(found_in) OVER candle
