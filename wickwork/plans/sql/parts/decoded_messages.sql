-- One row per message with its verdict and typed fields.
WITH objects AS (
    SELECT DISTINCT msg_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS j
    FROM kline_feed
), fields AS (
    SELECT msg_id, json_type(j) AS kind,
        json_type(j, ['symbol', 'interval', 'open', 'high', 'low', 'close', 'volume'])
            AS text_kinds,
        json_type(j, 'open_time') AS time_kind, json_type(j, 'closed') AS closed_kind,
        json_extract_string(j, ['open', 'high', 'low', 'close']) AS prices,
        j ->> 'volume' AS volume_text, upper(trim(j ->> 'symbol', ' ')) AS name,
        j ->> 'interval' AS interval_name, TRY_CAST(j ->> 'open_time' AS BIGINT) AS millis,
        TRY_CAST(j ->> 'closed' AS BOOLEAN) AS closed
    FROM objects
), typed AS (
    SELECT *,
        TRY_CAST(prices[1] AS DECIMAL(20, 10)) AS open_price,
        TRY_CAST(prices[2] AS DECIMAL(20, 10)) AS high_price,
        TRY_CAST(prices[3] AS DECIMAL(20, 10)) AS low_price,
        TRY_CAST(prices[4] AS DECIMAL(20, 10)) AS close_price,
        TRY_CAST(volume_text AS DECIMAL(38, 18)) AS volume,
        CASE WHEN millis >= epoch_ms(DATE '2000-01-01') AND millis < epoch_ms(DATE '2100-01-01')
            THEN make_timestamptz(millis * 1000) END AS open_time
    FROM fields
)
SELECT msg_id,
    CASE
        WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN len([k FOR k IN text_kinds || [time_kind, closed_kind] IF k <> 'NULL']) < 9
            THEN 'missing_field'
        WHEN list_distinct(text_kinds) <> ['VARCHAR'] OR closed_kind <> 'BOOLEAN'
            OR time_kind NOT IN ('BIGINT', 'UBIGINT') OR open_time IS NULL
            OR len([p FOR p IN prices IF regexp_full_match(p, '0*\d{1,10}(\.\d{1,10}0*)?')]) < 4
            OR NOT regexp_full_match(volume_text, '0*\d{1,20}(\.\d{1,18}0*)?') THEN 'bad_value'
        WHEN low_price = 0 OR low_price > least(open_price, close_price)
            OR high_price < greatest(open_price, close_price) THEN 'bad_prices'
        WHEN interval_id IS NULL THEN 'unknown_interval'
        WHEN millis % (interval_seconds::BIGINT * 1000) <> 0 THEN 'misaligned'
        WHEN symbol_id IS NULL THEN 'unknown_symbol'
        WHEN NOT closed THEN 'unclosed'
        ELSE 'ok'
    END AS verdict,
    CASE WHEN verdict NOT IN ('malformed', 'missing_field', 'bad_value') THEN name END AS symbol,
    symbol_id, interval_id, interval_name, open_time,
    open_time + to_seconds(interval_seconds) AS close_time,
    open_price, high_price, low_price, close_price, volume, closed
FROM typed
LEFT JOIN dim_interval USING (interval_name)
LEFT JOIN dim_symbol ON symbol_name = name
