-- uses: bars
WITH points AS (
    SELECT symbol_id, interval_id, open_time, price, unnest(range(1, 51)) - 25.5 AS x,
        unnest(closes) - close_price AS y
    FROM (
        SELECT *, list(close_price)
            OVER (PARTITION BY symbol_id, interval_id ORDER BY n ROWS 49 PRECEDING) AS closes
        FROM bars
    )
    WHERE n >= 50
), residuals AS (
    -- The squares of x add up to 10412.5. Dividing last keeps the residuals of a line at zero.
    SELECT *, sum(x * y) OVER fit AS moment, sum(y) OVER fit AS total,
        (10412.5 * (50 * y - total) - 50 * x * moment) / (50 * 10412.5) AS residual
    FROM points WINDOW fit AS (PARTITION BY symbol_id, interval_id, open_time)
)
SELECT symbol_id, interval_id, open_time, slope, price - excess AS fitted, sigma,
    1 - sigma * sigma / nullif(variance, 0) AS r2,
    CASE WHEN excess > 2 * sigma THEN 'OVERBOUGHT' WHEN -excess > 2 * sigma THEN 'OVERSOLD'
        ELSE 'NEUTRAL' END AS zone
FROM (
    SELECT symbol_id, interval_id, open_time, price, moment / 10412.5 AS slope,
        arg_max(residual, x) AS excess, sqrt(avg(residual * residual)) AS sigma,
        var_pop(y) AS variance
    FROM residuals GROUP BY ALL
)
