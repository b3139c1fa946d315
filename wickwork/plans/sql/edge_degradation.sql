-- uses: trades, rolling_performance
WITH falling AS (
    SELECT trades.*, rolling_expectancy, lag(rolling_expectancy) OVER series AS previous
    FROM trades JOIN rolling_performance USING (prediction_id, symbol_id, interval_id, trade_no)
    WINDOW series AS (PARTITION BY symbol_id, interval_id ORDER BY trade_no)
    QUALIFY pnl_pct < lag(pnl_pct, 20) OVER series
)
SELECT arg_min(prediction_id, trade_no) AS first_prediction_id,
    arg_max(prediction_id, trade_no) AS last_prediction_id, symbol_id, interval_id,
    count(*) AS falls, list(confirmed_at ORDER BY trade_no)[5] AS flagged_at,
    arg_min(previous, trade_no) AS expectancy_before,
    arg_max(rolling_expectancy, trade_no) AS expectancy_after
FROM (
    SELECT *, trade_no - row_number()
        OVER (PARTITION BY symbol_id, interval_id ORDER BY trade_no) AS run
    FROM falling
)
GROUP BY symbol_id, interval_id, run HAVING falls >= 5
