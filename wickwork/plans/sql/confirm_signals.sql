WITH required AS (
    SELECT metric_id, side FROM dim_metric SEMI JOIN fact_metric_value USING (metric_id)
    QUALIFY row_number() OVER (PARTITION BY side ORDER BY metric_weight DESC, metric_id) <= 2
)
SELECT p.id AS prediction_id, signal_type, count(*) FILTER (metric_value > 0)::INT AS fired,
    count(*) FILTER (metric_value <= 0)::INT AS not_fired,
    (count(required.metric_id) - count(metric_value))::INT AS not_logged,
    fired > 0 AND not_fired = 0 AND not_logged = 0 AS confirmed
FROM fact_prediction p
LEFT JOIN required ON side = signal_type
LEFT JOIN fact_metric_value v ON v.metric_id = required.metric_id AND v.symbol_id = p.symbol_id
    AND v.interval_id = p.interval_id AND calculating_at = signal_time
WHERE signal_type IN ('BUY', 'SELL')
GROUP BY p.id, signal_type
