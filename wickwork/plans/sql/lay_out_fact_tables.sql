-- uses: loaded_candles
WITH facts(table_name, symbol_id, interval_id, moment, is_new) AS (
    SELECT 'fact_kline', symbol_id, interval_id, open_time, is_new FROM loaded_candles
    UNION ALL SELECT 'fact_kline_history', symbol_id, interval_id, open_time, false
    FROM fact_kline_history
    UNION ALL SELECT 'fact_metric_value', symbol_id, interval_id, calculating_at, false
    FROM fact_metric_value
    UNION ALL SELECT 'fact_prediction', symbol_id, interval_id, signal_time, false
    FROM fact_prediction
)
SELECT table_name, interval_id, date_trunc('month', moment)::DATE AS slice_month,
    count(*) AS row_count, count(*) FILTER (is_new) AS added, count(DISTINCT symbol_id) AS pairs,
    min(moment) AS first_time, max(moment) AS last_time
FROM facts GROUP BY ALL
