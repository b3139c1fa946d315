-- uses: bars
SELECT symbol_id, interval_id, open_time, if(close_price > top, 'UP', 'DOWN') AS direction,
    if(close_price > top, top, bottom) AS broken_level,
    20 * (volume / nullif(traded, 0)) AS volume_ratio, 40 * volume >= 3 * traded AS confirmed
FROM (
    SELECT *, max(high_price) OVER earlier AS top, min(low_price) OVER earlier AS bottom,
        sum(volume) OVER earlier AS traded
    FROM bars
    WINDOW earlier AS (
        PARTITION BY symbol_id, interval_id ORDER BY n ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    )
)
WHERE n > 20 AND (close_price > top OR close_price < bottom)
