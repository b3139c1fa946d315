-- Candles with their number in the series and their changes since the previous candle.
SELECT *, row_number() OVER series AS n, close_price::DOUBLE AS price,
    lag(close_price) OVER series AS previous_close,
    high_price - lag(high_price) OVER series AS up,
    lag(low_price) OVER series - low_price AS down
FROM fact_kline
WINDOW series AS (PARTITION BY symbol_id, interval_id ORDER BY open_time)
