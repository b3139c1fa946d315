-- The articles that the crawled pages add, without the ids that the job is free to choose.
-- uses: extract_articles
WITH kept AS (
    SELECT a.* FROM extract_articles a
    JOIN (SELECT DISTINCT page_id, fetched_at FROM news_pages) USING (page_id)
    ANTI JOIN news_fact USING (url)
    WHERE length(title) <= 500 AND length(url) <= 500
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, page_id) = 1
)
SELECT url, title, created_date, view_number, lexicon_score AS sentiment_score, tag_name
FROM kept JOIN (
    WITH news_fact AS (SELECT page_id AS id, title FROM kept)
    SELECT * FROM {score_titles} JOIN {tag_articles} USING (news_id)
) ON news_id = page_id
