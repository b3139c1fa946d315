-- uses: new_articles
WITH crawled AS (
    SELECT *, row_number() OVER (ORDER BY url) + (SELECT coalesce(max(id), 0) FROM news_fact) AS id
    FROM new_articles
), together AS (SELECT * FROM news_fact UNION ALL BY NAME SELECT * FROM crawled)
SELECT whole.*, coalesce(added.news_count, 0) AS new_articles
FROM (WITH news_fact AS (FROM together) FROM {aggregate_news_sentiment}) whole
LEFT JOIN (WITH news_fact AS (FROM crawled) FROM {aggregate_news_sentiment}) added
    USING (symbol_id, window_start)
