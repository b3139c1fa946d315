-- uses: indicator_columns
SELECT symbol_id, interval_id, open_time, exact_obv AS obv,
    CASE WHEN n < 15 THEN NULL
        WHEN close_price > old_close AND exact_obv < old_obv THEN 'BEARISH'
        WHEN close_price < old_close AND exact_obv > old_obv THEN 'BULLISH'
        ELSE 'NONE' END AS divergence
FROM (
    SELECT *, lag(close_price, 14) OVER series AS old_close,
        lag(exact_obv, 14) OVER series AS old_obv
    FROM indicator_columns
    WINDOW series AS (PARTITION BY symbol_id, interval_id ORDER BY n)
)
