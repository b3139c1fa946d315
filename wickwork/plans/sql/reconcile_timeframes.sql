-- uses: resample_klines
WITH compared AS (
    SELECT symbol_id, interval_id, open_time, s.volume IS NULL AS is_missing,
        b.open_price <> s.open_price OR b.high_price <> s.high_price
            OR b.low_price <> s.low_price OR b.close_price <> s.close_price AS price_differs,
        200 * abs(s.volume - b.volume) > abs(b.volume) AS volume_differs
    FROM resample_klines b LEFT JOIN fact_kline s USING (symbol_id, interval_id, open_time)
    WHERE complete
)
SELECT symbol_id, interval_id, count(*) AS built, count(*) FILTER (is_missing) AS missing,
    count(*) FILTER (price_differs) AS price_mismatches,
    count(*) FILTER (volume_differs) AS volume_mismatches,
    min(open_time) FILTER (price_differs OR volume_differs) AS first_mismatch
FROM compared GROUP BY ALL
