-- uses: aggregate_news_sentiment
SELECT k.symbol_id, interval_id, open_time, window_end, coalesce(news_count, 0) AS news_count,
    sentiment_weighted
FROM fact_kline k
LEFT JOIN aggregate_news_sentiment w ON w.symbol_id = k.symbol_id
    AND window_end <= close_time AND close_time < window_end + INTERVAL 2 HOUR
