-- uses: indicator_columns
SELECT *, adx14 IS NOT NULL AND bb_width IS NOT NULL AS has_regime,
    CASE WHEN NOT has_regime THEN NULL WHEN adx14 < 20 * (1 - 1e-9) THEN 'RANGE'
        WHEN plus_di14 * (1 - 1e-9) > minus_di14 THEN 'UP' ELSE 'DOWN' END AS trend,
    CASE WHEN has_regime THEN if(bb_width >= 0.03 * (1 - 1e-9), 'HIGH', 'LOW') END AS volatility,
    count(bb_width) OVER recent AS widths,
    min(bb_width) OVER recent AS narrowest, max(bb_width) OVER recent AS widest
FROM indicator_columns
WINDOW recent AS (PARTITION BY symbol_id, interval_id ORDER BY n ROWS 49 PRECEDING)
