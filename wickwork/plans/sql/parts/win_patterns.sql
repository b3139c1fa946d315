-- uses: trades, winning_subsets
SELECT codes, count(*) AS freq, (SELECT count(*) FROM trades WHERE won) AS total
FROM winning_subsets GROUP BY codes HAVING 10 * count(*) >= (SELECT count(*) FROM trades WHERE won)
