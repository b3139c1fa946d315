SELECT p.* EXCLUDE (id, created_at), r.* EXCLUDE (id), result_status = 'WIN' AS won,
    row_number() OVER (
        PARTITION BY symbol_id, interval_id ORDER BY confirmed_at, signal_time, prediction_id
    ) AS trade_no
FROM fact_prediction p JOIN fact_prediction_result r ON r.prediction_id = p.id
WHERE signal_type IN ('BUY', 'SELL') AND pnl_pct IS NOT NULL AND confirmed_at IS NOT NULL
