-- uses: trades
SELECT prediction_id, symbol_name, interval_name, signal_type, result_status, pnl_pct,
    (epoch_us(confirmed_at) - epoch_us(signal_time)) // 1000000 AS held_seconds,
    if(signal_type = 'BUY', 1, -1) * (exit_price - entry_price) / risk AS r_multiple,
    abs(take_profit_price - entry_price) / risk AS reward_to_risk
FROM (SELECT *, nullif(abs(entry_price - stop_loss_price), 0) AS risk FROM trades)
LEFT JOIN dim_symbol USING (symbol_id)
LEFT JOIN dim_interval USING (interval_id)
