-- uses: bars, candles_with_sentiment
WITH observed AS (
    SELECT now.symbol_id, lead_candles, sentiment_weighted AS sentiment,
        later.price / now.price - 1 AS gain
    FROM (
        SELECT *, unnest([1, 3, 6, 12]) AS lead_candles
        FROM bars
        JOIN candles_with_sentiment USING (symbol_id, interval_id, open_time)
        JOIN dim_interval USING (interval_id)
        WHERE interval_name = '2h' AND price > 0 AND news_count > 0
    ) now
    JOIN bars later ON later.symbol_id = now.symbol_id AND later.interval_id = now.interval_id
        AND later.n = now.n + lead_candles AND later.price > 0
)
SELECT symbol_id, lead_candles, count(*) AS observations, avg(gain) AS mean_return,
    CASE WHEN count(*) >= 3 AND least(stddev_pop(sentiment), stddev_pop(gain)) >= 1e-12
        THEN corr(sentiment, gain) END AS correlation
FROM observed GROUP BY ALL
