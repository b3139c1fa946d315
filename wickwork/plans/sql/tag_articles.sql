-- uses: title_tokens
WITH best AS (
    SELECT news_id, tag, count(*) AS hits
    FROM title_tokens JOIN (
        SELECT DISTINCT lower(term) AS token, lower(tag_name) AS tag
        FROM news_terms WHERE kind = 'keyword' AND tag_name IS NOT NULL
    ) USING (token)
    GROUP BY news_id, tag
    QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY hits DESC, tag) = 1
)
SELECT id AS news_id, tag AS tag_name, coalesce(hits, 0)::INT AS hits
FROM news_fact LEFT JOIN best ON best.news_id = id
