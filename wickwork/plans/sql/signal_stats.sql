SELECT symbol_id, signal_type, coalesce(result_status, status) AS current_status, symbol_name,
    count(*) AS signals, count(*) / sum(count(*)) OVER (PARTITION BY symbol_id) AS share,
    avg(market_score) AS mean_market_score,
    min(signal_time) AS first_signal, max(signal_time) AS last_signal
FROM fact_prediction p
LEFT JOIN fact_prediction_result ON prediction_id = p.id
LEFT JOIN dim_symbol USING (symbol_id)
GROUP BY symbol_id, signal_type, current_status, symbol_name
