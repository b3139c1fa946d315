-- uses: weight_news_sentiment, aggregate_news_sentiment
SELECT symbol_id, window_start, news_id, url, title, final_score,
    final_score / news_count AS contribution, news_count, sentiment_weighted
FROM aggregate_news_sentiment JOIN weight_news_sentiment USING (symbol_id)
JOIN news_fact ON id = news_id
WHERE event_time >= window_start AND event_time < window_end
