-- uses: map_news_coins, latest_terms
SELECT *, raw_sentiment * confidence * tag_weight AS weighted_score,
    greatest(-1, least(1, weighted_score)) AS final_score
FROM (
    SELECT news_id, symbol_id, created_date AS event_time, sentiment_score AS raw_sentiment,
        CASE WHEN sentiment_score >= 0.05 THEN 'POSITIVE' WHEN sentiment_score <= -0.05
            THEN 'NEGATIVE'
            ELSE 'NEUTRAL' END AS sentiment_label,
        coalesce(source.weight, 1) * coins.confidence AS confidence,
        coalesce(tag.weight, 1) AS tag_weight
    FROM map_news_coins coins
    JOIN news_fact ON id = news_id
    LEFT JOIN latest_terms source ON source.kind = 'source' AND contains(url, '://')
        AND source.term = lower(regexp_extract(url, '://([^/:?#]*)', 1))
    LEFT JOIN latest_terms tag ON tag.kind = 'tag'
        AND tag.term = nullif(lower(trim(tag_name, ' ')), '')
)
