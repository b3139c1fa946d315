-- Each trade once per five-day fold that it tests or trains.
-- uses: trades
SELECT *, ahead = 0 AS is_test,
    to_timestamp((floor(epoch(signal_time) / 432000) + ahead) * 432000) AS test_start
FROM (SELECT *, unnest([0, 1, 2]) AS ahead FROM trades)
WHERE is_test OR confirmed_at < test_start
