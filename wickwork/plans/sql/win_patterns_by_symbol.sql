-- uses: trades, winning_subsets
SELECT symbol_id, to_json(codes)::VARCHAR AS items, count(*) AS freq,
    len(codes)::INT AS pattern_size, symbol_wins
FROM winning_subsets
JOIN (SELECT symbol_id, count(*) AS symbol_wins FROM trades WHERE won GROUP BY ALL)
    USING (symbol_id)
WHERE symbol_wins >= 10
GROUP BY symbol_id, codes, symbol_wins HAVING 4 * freq >= symbol_wins
