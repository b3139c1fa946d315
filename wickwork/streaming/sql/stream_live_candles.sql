-- uses: decoded_messages
SELECT symbol_id, interval_id, open_time, open_price, high_price, low_price, close_price, volume,
    closed, msg_id
FROM decoded_messages WHERE verdict IN ('ok', 'unclosed')
QUALIFY row_number() OVER (
    PARTITION BY symbol_id, interval_id ORDER BY open_time DESC, closed DESC, msg_id DESC
) = 1
