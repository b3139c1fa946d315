-- uses: baskets, winning_subsets
WITH periods AS (
    SELECT *, signal_time >= '2024-08-15 00:00:00+00' AS tests,
        greatest(signal_time, confirmed_at) < '2024-08-15 00:00:00+00' AS trains
    FROM baskets
), patterns AS (
    SELECT codes FROM winning_subsets
    WHERE greatest(signal_time, confirmed_at) < '2024-08-15 00:00:00+00'
    GROUP BY codes HAVING 10 * count(*) >= (SELECT count(*) FROM periods WHERE trains AND won)
)
SELECT to_json(codes)::VARCHAR AS items, count(*) FILTER (trains) AS train_matches,
    avg(won::INT) FILTER (trains) AS train_win_rate, count(*) FILTER (tests) AS test_matches,
    avg(won::INT) FILTER (tests) AS test_win_rate,
    coalesce(train_win_rate > (SELECT avg(won::INT) FROM periods WHERE trains)
        AND test_win_rate > (SELECT avg(won::INT) FROM periods WHERE tests), false) AS held_up
FROM patterns JOIN periods ON list_has_all(basket, codes)
GROUP BY codes
