SELECT id AS prediction_id, symbol_id, signal_time,
    signal_time + to_seconds(12 * interval_seconds::BIGINT) AS due_at, candles_until,
    CASE WHEN signal_type NOT IN ('BUY', 'SELL') OR entry_price <= 0 OR due_at IS NULL
            OR entry_price IS NULL OR take_profit_price IS NULL OR stop_loss_price IS NULL
            THEN 'unusable'
        WHEN candles_until IS NULL THEN 'no_candles'
        WHEN candles_until >= due_at THEN 'overdue' ELSE 'waiting' END AS reason
FROM fact_prediction
LEFT JOIN dim_interval USING (interval_id)
LEFT JOIN (
    SELECT symbol_id, interval_id, max(close_time) AS candles_until FROM fact_kline GROUP BY ALL
) USING (symbol_id, interval_id)
WHERE status = 'PENDING' AND id NOT IN (SELECT prediction_id FROM fact_prediction_result)
