-- Every non-empty subset of every winning trade's basket.
-- uses: baskets
WITH RECURSIVE subsets AS (
    SELECT symbol_id, signal_time, confirmed_at, basket, []::VARCHAR[] AS codes FROM baskets
    WHERE won
    UNION ALL
    SELECT symbol_id, signal_time, confirmed_at, basket, codes || [code]
    FROM (SELECT *, unnest(basket) AS code FROM subsets)
    WHERE len(codes) = 0 OR code > codes[-1]
)
SELECT * FROM subsets WHERE len(codes) > 0
