-- uses: backtest_signals
SELECT p.id AS prediction_id, symbol_id, signal_time, signal_type,
    coalesce(r.result_status, b.result_status, status) AS status,
    CASE WHEN r.result_status IS NOT NULL THEN 'stored_result'
        WHEN b.result_status IS NOT NULL THEN 'backtest' ELSE 'unchanged' END AS origin
FROM fact_prediction p
LEFT JOIN fact_prediction_result r ON r.prediction_id = p.id
LEFT JOIN backtest_signals b ON b.prediction_id = p.id
