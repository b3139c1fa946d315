-- uses: title_tokens
SELECT news_id, symbol_id, max(coalesce(alias.relevance, 1)) AS confidence
FROM title_tokens
JOIN (SELECT symbol_id, unnest(aliases) AS alias FROM dim_symbol) ON lower(alias.token) = token
GROUP BY ALL
