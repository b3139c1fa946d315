WITH parts AS (
    SELECT k.*, target.interval_id AS target_id, target.interval_seconds AS length,
        length / source.interval_seconds AS needed,
        to_timestamp(floor(epoch(open_time) / length) * length) AS bucket
    FROM fact_kline k
    JOIN dim_interval source USING (interval_id)
    JOIN dim_interval target ON (source.interval_name = '1s' AND target.interval_name = '15m')
        OR (source.interval_name = '15m' AND target.interval_seconds > source.interval_seconds
            AND target.interval_seconds % source.interval_seconds = 0)
)
SELECT symbol_id, target_id AS interval_id, bucket AS open_time,
    bucket + to_seconds(length) AS close_time, arg_min(open_price, parts.open_time) AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, parts.open_time) AS close_price, sum(volume) AS volume,
    count(*) AS source_candles, count(*) = needed AS complete
FROM parts GROUP BY symbol_id, target_id, bucket, length, needed
