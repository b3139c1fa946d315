WITH to_settle AS (
    SELECT *, id AS prediction_id, 12 AS horizon FROM fact_prediction
    WHERE signal_type IN ('BUY', 'SELL') AND status = 'PENDING' AND entry_price > 0
        AND take_profit_price IS NOT NULL AND stop_loss_price IS NOT NULL
        AND id NOT IN (SELECT prediction_id FROM fact_prediction_result)
)
SELECT prediction_id, result_status, exit_price, pnl_pct, confirmed_at
FROM {settlement} WHERE result_status IS NOT NULL
