-- uses: weight_news_sentiment
SELECT symbol_id, to_timestamp(floor(epoch(event_time) / 7200) * 7200) AS window_start,
    window_start + INTERVAL 2 HOUR AS window_end, count(*) AS news_count,
    avg(final_score) AS sentiment_weighted
FROM weight_news_sentiment GROUP BY symbol_id, window_start
