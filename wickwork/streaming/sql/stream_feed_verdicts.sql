-- uses: decoded_messages
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, verdict,
    count(DISTINCT msg_id) AS messages
FROM kline_feed JOIN decoded_messages USING (msg_id) GROUP BY ALL
