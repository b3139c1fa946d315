-- uses: baskets, win_patterns
SELECT to_json(codes)::VARCHAR AS items, count(*) AS matches, count(*) FILTER (won) AS wins,
    wins / matches AS confidence, wins / (SELECT count(*) FROM baskets) AS support,
    confidence / (SELECT avg(won::INT) FROM baskets) AS lift
FROM win_patterns JOIN baskets ON list_has_all(basket, codes)
GROUP BY codes
