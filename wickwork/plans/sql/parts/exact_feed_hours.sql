-- What feed_health counts, and the exact values that it estimates.
-- uses: decoded_messages
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS deliveries,
    count(*) FILTER (verdict = 'ok') AS accepted,
    count(*) FILTER (verdict NOT IN ('ok', 'unclosed')) AS rejected,
    count(DISTINCT (symbol_id, interval_id, open_time)) FILTER (verdict = 'ok') AS candles,
    list(epoch(received_at - close_time)) FILTER (verdict = 'ok') AS lags
FROM kline_feed JOIN decoded_messages USING (msg_id) GROUP BY ALL
