-- The candles that the feed adds to the stored ones.
-- uses: decoded_messages
SELECT symbol_id, interval_id, open_time, close_time,
    open_price, high_price, low_price, close_price, volume
FROM decoded_messages ANTI JOIN fact_kline USING (symbol_id, interval_id, open_time)
WHERE verdict = 'ok'
QUALIFY row_number() OVER (PARTITION BY symbol_id, interval_id, open_time ORDER BY msg_id) = 1
