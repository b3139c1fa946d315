-- All the values whose percentiles return_quantiles estimates.
SELECT interval_id, list(100 * (close_price - open_price) / open_price) AS body,
    list(100 * (high_price - low_price) / open_price) AS range
FROM fact_kline WHERE open_price > 0 GROUP BY ALL
