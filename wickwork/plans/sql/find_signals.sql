SELECT p.id AS prediction_id, symbol_id, interval_id, signal_time, signal_type,
    entry_price, take_profit_price, stop_loss_price, market_score, market_bias,
    exit_price, pnl_pct, confirmed_at, coalesce(result_status, status) AS current_status
FROM fact_prediction p LEFT JOIN fact_prediction_result r ON r.prediction_id = p.id
