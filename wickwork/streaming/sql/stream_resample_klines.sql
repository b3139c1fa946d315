-- uses: decoded_messages
SELECT symbol_id, bucket AS open_time, bucket + INTERVAL 2 HOUR AS close_time,
    arg_min(open_price, parts.open_time) AS open_price, max(high_price) AS high_price,
    min(low_price) AS low_price, arg_max(close_price, parts.open_time) AS close_price,
    sum(volume) AS volume
FROM (
    SELECT *, to_timestamp(floor(epoch(open_time) / 7200) * 7200) AS bucket
    FROM decoded_messages WHERE verdict = 'ok' AND interval_name = '15m'
    QUALIFY row_number() OVER (PARTITION BY symbol_id, open_time ORDER BY msg_id) = 1
) parts
GROUP BY symbol_id, bucket HAVING count(*) = 8
