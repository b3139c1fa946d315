-- uses: title_tokens, latest_terms
SELECT id AS news_id, count(weight)::INT AS matched, coalesce(avg(weight), 0) AS lexicon_score
FROM news_fact
LEFT JOIN title_tokens ON title_tokens.news_id = id
LEFT JOIN latest_terms ON kind = 'polarity' AND term = token
GROUP BY id
