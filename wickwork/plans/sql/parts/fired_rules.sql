SELECT v.symbol_id, v.interval_id, calculating_at AS signal_time,
    metric_id, metric_code, side, metric_weight, trial_weights
FROM fact_metric_value v JOIN dim_metric USING (metric_id)
WHERE metric_value > 0
