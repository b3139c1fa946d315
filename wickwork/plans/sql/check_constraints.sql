WITH candles AS (
    SELECT 'fact_kline' AS table_name, * FROM fact_kline
    UNION ALL SELECT 'fact_kline_history', * FROM fact_kline_history
), referring AS (
    SELECT table_name, kline_id AS row_id, symbol_id, interval_id FROM candles
    UNION ALL SELECT 'fact_prediction', id, symbol_id, interval_id FROM fact_prediction
)
SELECT table_name, row_id, 'unknown_symbol' AS rule FROM referring
ANTI JOIN dim_symbol USING (symbol_id)
UNION SELECT table_name, row_id, 'unknown_interval'
FROM referring ANTI JOIN dim_interval USING (interval_id)
UNION SELECT table_name, kline_id, 'bad_prices' FROM candles
WHERE low_price <= 0 OR volume < 0
    OR open_price NOT BETWEEN low_price AND high_price
    OR close_price NOT BETWEEN low_price AND high_price
UNION SELECT 'fact_kline_history', kline_id, 'in_both_tiers'
FROM fact_kline_history SEMI JOIN fact_kline USING (symbol_id, interval_id, open_time)
UNION SELECT 'fact_prediction', id, 'bad_label' FROM fact_prediction
WHERE signal_type NOT IN ('BUY', 'SELL', 'SIDEWAY')
    OR market_bias NOT IN ('BULLISH', 'BEARISH', 'SIDEWAY')
    OR status NOT IN ('PENDING', 'WIN', 'LOSS', 'EXPIRED')
UNION SELECT 'fact_prediction', id, 'missing_price' FROM fact_prediction
WHERE signal_type IN ('BUY', 'SELL')
    AND (entry_price IS NULL OR take_profit_price IS NULL OR stop_loss_price IS NULL)
UNION SELECT 'fact_prediction_result', id, 'orphan' FROM fact_prediction_result
WHERE prediction_id NOT IN (SELECT id FROM fact_prediction)
UNION SELECT 'fact_prediction_result', id, 'bad_label' FROM fact_prediction_result
WHERE result_status NOT IN ('WIN', 'LOSS', 'EXPIRED')
UNION SELECT 'fact_prediction_result', r.id, 'before_signal'
FROM fact_prediction_result r JOIN fact_prediction p ON p.id = prediction_id
WHERE confirmed_at < signal_time
UNION SELECT 'news_pages', page_id, 'long_url' FROM news_pages WHERE length(url) > 500
UNION SELECT 'news_pages', page_id, 'repeated_url' FROM news_pages
QUALIFY page_id > min(page_id) OVER (PARTITION BY url)
