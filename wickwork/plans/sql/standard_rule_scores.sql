-- uses: indicator_columns
WITH signs AS (
    SELECT *, [if(abs(p[1] - p[2]) <= 1e-9 * greatest(abs(p[1]), abs(p[2])), 0, sign(p[1] - p[2]))
            FOR p IN pairs] AS s,
        s[1] AS adx_sign, s[2] AS macd_sign, s[3] AS rsi_50_sign, s[4] AS rsi_45_sign,
        s[5] AS width_sign, s[6] AS trend_sign, s[7] AS hist_sign, s[8] AS high_sign,
        s[9] AS close_sign
    FROM (
        SELECT *, [[adx14, 20], [macd, macd_signal], [rsi14, 50], [rsi14, 45], [bb_width, 0.03],
            [ema200, lag(ema200, 3) OVER series], [macd_hist, lag(macd_hist) OVER series],
            [high_price, bb_up14], [close_price, bb_up14]] AS pairs
        FROM indicator_columns JOIN dim_interval USING (interval_id)
        WHERE interval_name = '2h'
        WINDOW series AS (PARTITION BY symbol_id ORDER BY n)
    )
)
SELECT symbol_id, open_time,
    (if(adx_sign >= 0, 1.00, 0) + if(macd_sign = 1 AND lag(macd_sign) OVER series <= 0, 1.30, 0)
        + if(rsi_50_sign = 1, 1.00, 0) + if(width_sign >= 0, 0.80, 0))::DECIMAL(18, 2) AS buy_score,
    (if(trend_sign = -1, 1.20, 0) + if(adx_sign = -1, 1.00, 0)
        + if(macd_sign = -1 AND lag(macd_sign) OVER series >= 0, 1.30, 0)
        + if(hist_sign = -1, 1.20, 0) + if(rsi_45_sign = -1, 1.00, 0)
        + if(high_sign >= 0 AND close_sign = -1, 0.90, 0))::DECIMAL(18, 2) AS sell_score,
    abs(buy_score - sell_score)::DECIMAL(18, 2) AS edge,
    greatest(buy_score, sell_score) / 6.60 AS confidence
FROM signs
WINDOW series AS (PARTITION BY symbol_id ORDER BY n)
