-- uses: indicator_columns
SELECT symbol_id, interval_id, open_time, squeeze, expanding,
    n - max(n) FILTER (squeeze) OVER (PARTITION BY symbol_id, interval_id ORDER BY n)
        AS candles_since_squeeze
FROM (
    SELECT *, bb_width IS NOT NULL AND count(bb_width) OVER earlier = 20 AS is_full,
        min(bb_width) OVER earlier AS lowest, avg(bb_width) OVER earlier AS usual,
        is_full AND lowest - bb_width > 1e-9 * greatest(abs(lowest), abs(bb_width)) AS squeeze,
        is_full AND bb_width - usual > 1e-9 * greatest(abs(usual), abs(bb_width)) AS expanding
    FROM indicator_columns
    WINDOW earlier AS (
        PARTITION BY symbol_id, interval_id ORDER BY n ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    )
)
