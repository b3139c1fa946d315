WITH keys(table_name, key) AS (
    SELECT 'dim_symbol', symbol_name FROM dim_symbol
    UNION ALL SELECT 'dim_interval', interval_name FROM dim_interval
    UNION ALL SELECT 'dim_metric', metric_code FROM dim_metric
    UNION ALL SELECT 'kline_feed', msg_id FROM kline_feed
    UNION ALL SELECT 'fact_kline', symbol_id || ' ' || interval_id || ' ' || open_time
    FROM fact_kline
    UNION ALL SELECT 'fact_kline_history', symbol_id || ' ' || interval_id || ' ' || open_time
    FROM fact_kline_history
    UNION ALL SELECT 'fact_prediction',
        symbol_id || ' ' || interval_id || ' ' || signal_time || ' ' || signal_type
    FROM fact_prediction
    UNION ALL SELECT 'fact_prediction_result', prediction_id FROM fact_prediction_result
    UNION ALL SELECT 'fact_metric_value',
        symbol_id || ' ' || interval_id || ' ' || calculating_at || ' ' || metric_id
    FROM fact_metric_value
    UNION ALL SELECT 'news_pages', page_id FROM news_pages
    UNION ALL SELECT 'news_terms', term_id FROM news_terms
    UNION ALL SELECT 'news_fact', url FROM news_fact
)
SELECT table_name, count(*) AS row_count, count(*) - count(key) AS null_keys,
    count(key) - count(DISTINCT key) AS repeated_keys
FROM keys GROUP BY ALL
