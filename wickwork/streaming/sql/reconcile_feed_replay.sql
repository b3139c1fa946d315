-- uses: decoded_messages, full_kline_history
WITH fed AS (
    SELECT symbol_id, interval_id, open_time, count(DISTINCT msg_id) AS messages,
        max(msg_id) AS last_msg_id,
        list([open_price, high_price, low_price, close_price] ORDER BY msg_id) AS prices,
        list(volume ORDER BY msg_id) AS volumes
    FROM decoded_messages WHERE verdict = 'ok' GROUP BY ALL
)
SELECT symbol_id, interval_id, open_time, messages, last_msg_id,
    prices[1] <> prices[-1] OR volumes[1] <> volumes[-1] AS corrected,
    CASE WHEN tier IS NULL THEN 'missing'
        WHEN [open_price, high_price, low_price, close_price] <> prices[-1] THEN 'price_differs'
        WHEN volume <> volumes[-1] THEN 'volume_differs' ELSE 'equal' END AS state
FROM fed LEFT JOIN full_kline_history USING (symbol_id, interval_id, open_time)
