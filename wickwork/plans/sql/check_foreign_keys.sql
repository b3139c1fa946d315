-- uses: compute_indicators, map_news_coins, weight_news_sentiment, aggregate_news_sentiment
WITH refs(table_name, column_name, value) AS (
    SELECT 'indicator', unnest(['symbol_id', 'interval_id', 'indicator']),
        unnest([symbol_id::VARCHAR, interval_id::VARCHAR, indicator]) FROM compute_indicators
    UNION ALL SELECT 'metric_value', unnest(['symbol_id', 'interval_id', 'metric_id']),
        unnest([symbol_id, interval_id, metric_id]) FROM fact_metric_value
    UNION ALL SELECT 'mapping', unnest(['symbol_id', 'news_id']), unnest([symbol_id, news_id])
    FROM map_news_coins
    UNION ALL SELECT 'weighted', unnest(['symbol_id', 'news_id']), unnest([symbol_id, news_id])
    FROM weight_news_sentiment
    UNION ALL SELECT 'aggregated', 'symbol_id', symbol_id FROM aggregate_news_sentiment
), parents(column_name, value, doomed) AS (
    SELECT 'indicator', unnest(string_split(
        'SMA14 EMA9 EMA20 EMA50 EMA200 RSI14 STOCH_RSI MACD MACD_SIGNAL MACD_HIST ATR14 BB_UP14 '
        || 'BB_DOWN14 BB_WIDTH ADX14 PLUS_DI14 MINUS_DI14 OBV PRICE', ' ')), false
    UNION ALL SELECT 'indicator', 'EMA21', true
    UNION ALL SELECT 'symbol_id', symbol_id, symbol_id NOT IN (
        SELECT symbol_id FROM fact_kline WHERE open_time >= '2024-08-15 00:00:00+00') FROM dim_symbol
    UNION ALL SELECT 'interval_id', interval_id, interval_name = '30m' FROM dim_interval
    UNION ALL SELECT 'metric_id', metric_id, metric_weight < 0 FROM dim_metric
    UNION ALL SELECT 'news_id', id, created_date < '2024-08-01 00:00:00+00' FROM news_fact
), listed(table_name, column_name) AS (
    SELECT unnest(['indicator', 'metric_value', 'mapping', 'weighted', 'aggregated']), 'symbol_id'
    UNION ALL VALUES ('indicator', 'interval_id'), ('indicator', 'indicator'),
        ('metric_value', 'interval_id'), ('metric_value', 'metric_id'),
        ('mapping', 'news_id'), ('weighted', 'news_id')
)
SELECT table_name, column_name, count(value) AS checked, count(value) - count(doomed) AS orphans,
    count(*) FILTER (doomed) AS at_risk, count(DISTINCT value) FILTER (doomed) AS parents_in_use
FROM listed LEFT JOIN refs USING (table_name, column_name)
LEFT JOIN parents USING (column_name, value)
GROUP BY ALL
