-- uses: compute_indicators
WITH operands AS (
    SELECT k.symbol_id, k.interval_id, k.open_time, k.close_time, metric_id, direction, side,
        inclusive, window_size, x.indicator_value AS x,
        if(compare_name IS NULL, threshold_start::DOUBLE, y.indicator_value) AS y,
        if(compare_name IS NULL, threshold_end::DOUBLE, NULL) AS band_end,
        high_price::DOUBLE AS high, low_price::DOUBLE AS low, close_price::DOUBLE AS close
    FROM fact_kline k
    JOIN dim_metric m ON is_active IS NOT false
        AND coalesce(m.symbol_id = k.symbol_id, true)
            AND coalesce(m.interval_id = k.interval_id, true)
    LEFT JOIN compute_indicators x ON x.indicator = indicator_name
        AND (x.symbol_id, x.interval_id, x.open_time) = (k.symbol_id, k.interval_id, k.open_time)
    LEFT JOIN compute_indicators y ON y.indicator = compare_name
        AND (y.symbol_id, y.interval_id, y.open_time) = (k.symbol_id, k.interval_id, k.open_time)
), history AS (
    SELECT *, lag(x, greatest(window_size, 1)) OVER rule AS old_x,
        if(count(x) OVER earlier = window_size, avg(x) OVER earlier, NULL) AS usual_x
    FROM operands
    WINDOW rule AS (PARTITION BY symbol_id, interval_id, metric_id ORDER BY open_time),
        earlier AS (rule ROWS BETWEEN greatest(window_size, 1) PRECEDING AND 1 PRECEDING)
), signs AS (
    -- Whether x lies above (1), at (0) or below (-1) each thing that it may be compared with.
    SELECT *, [if(abs(x - v) <= 1e-9 * greatest(abs(x), abs(v)), 0, sign(x - v))
            FOR v IN [y, band_end, old_x, usual_x, high, low, close]] AS s,
        s[1] AS vs_y, s[2] AS vs_end, s[3] AS vs_old, s[4] AS vs_usual,
        s[5] AS vs_high, s[6] AS vs_low, s[7] AS vs_close
    FROM history
)
SELECT symbol_id, interval_id, open_time, close_time AS calculating_at, metric_id,
    if(window_size >= 1 AND CASE
        WHEN direction IN ('ABOVE', 'BELOW') AND band_end IS NOT NULL THEN vs_y >= 0 AND vs_end <= 0
        WHEN direction = 'ABOVE' THEN vs_y = 1 OR (vs_y = 0 AND inclusive)
        WHEN direction = 'BELOW' THEN vs_y = -1 OR (vs_y = 0 AND inclusive)
        WHEN direction = 'CROSS_UP' THEN vs_y = 1 AND lag(vs_y) OVER rule <= 0
        WHEN direction = 'CROSS_DOWN' THEN vs_y = -1 AND lag(vs_y) OVER rule >= 0
        WHEN direction = 'TREND_UP' THEN vs_old = 1
        WHEN direction = 'TREND_DOWN' THEN vs_old = -1
        WHEN direction = 'EXPAND' THEN vs_usual = 1
        WHEN direction = 'REJECT' AND side = 'SELL' THEN vs_high <= 0 AND vs_close = 1
        WHEN direction = 'REJECT' THEN vs_low >= 0 AND vs_close = -1
    END, 1, 0)::DECIMAL(8, 4) AS metric_value
FROM signs
WINDOW rule AS (PARTITION BY symbol_id, interval_id, metric_id ORDER BY open_time)
