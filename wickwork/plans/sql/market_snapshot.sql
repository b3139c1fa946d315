-- uses: indicator_columns
SELECT symbol_id, interval_id,
    row_number() OVER (PARTITION BY symbol_id, interval_id ORDER BY n DESC)::INT AS recency,
    symbol_name, interval_name, open_time, close_price, ema20, ema200, rsi14, atr14, adx14
FROM indicator_columns LEFT JOIN dim_symbol USING (symbol_id)
LEFT JOIN dim_interval USING (interval_id)
QUALIFY recency <= 3
