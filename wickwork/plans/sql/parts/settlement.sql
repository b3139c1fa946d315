-- The rows of to_settle, which the caller defines with a horizon, and their results if decided.
WITH signals AS MATERIALIZED (
    SELECT to_settle.*, row_number() OVER () AS signal_no, if(signal_type = 'BUY', 1, -1) AS sign,
        signal_time + to_seconds(horizon * interval_seconds::BIGINT) AS due_at
    FROM to_settle JOIN dim_interval USING (interval_id)
), ahead AS (
    SELECT signal_no, k.open_time, k.close_time, k.close_price::DOUBLE AS close,
        if(sign = 1, k.high_price, k.low_price)::DOUBLE AS best,
        if(sign = 1, k.low_price, k.high_price)::DOUBLE AS worst,
        sign * (best - take_profit_price) >= -1e-12 * greatest(abs(best), abs(take_profit_price))
            AS wins,
        sign * (worst - stop_loss_price) <= 1e-12 * greatest(abs(worst), abs(stop_loss_price))
            AS loses
    FROM signals s JOIN fact_kline k USING (symbol_id, interval_id)
    WHERE k.open_time >= signal_time AND k.open_time < due_at
), seen AS (
    SELECT signal_no, arg_max(close, open_time) AS last_close,
        arg_min(if(loses, 'LOSS', 'WIN'), open_time) FILTER (wins OR loses) AS touch,
        arg_min(close_time, open_time) FILTER (wins OR loses) AS touched_at
    FROM ahead GROUP BY signal_no
)
SELECT signals.*, coalesce(touch, if(candles_until >= due_at, 'EXPIRED', NULL)) AS result_status,
    CASE result_status WHEN 'WIN' THEN take_profit_price WHEN 'LOSS' THEN stop_loss_price
        WHEN 'EXPIRED' THEN coalesce(last_close, entry_price) END AS exit_price,
    sign * 100 * (exit_price - entry_price) / entry_price AS pnl_pct,
    if(result_status = 'EXPIRED', due_at, touched_at) AS confirmed_at
FROM signals
LEFT JOIN seen USING (signal_no)
LEFT JOIN (
    SELECT symbol_id, interval_id, max(close_time) AS candles_until FROM fact_kline GROUP BY ALL
) USING (symbol_id, interval_id)
