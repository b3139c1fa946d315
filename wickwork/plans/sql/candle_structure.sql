-- uses: bars
SELECT symbol_id, interval_id, open_time, close_price - open_price AS body,
    high_price - low_price AS price_range,
    high_price - greatest(open_price, close_price) AS upper_wick,
    least(open_price, close_price) - low_price AS lower_wick,
    100 * (close_price - previous_close) / nullif(previous_close, 0) AS return_pct
FROM bars
