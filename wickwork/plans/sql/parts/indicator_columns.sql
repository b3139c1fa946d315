-- Candles with one column per indicator.
-- uses: bars, smoothed
WITH plain AS (
    SELECT bars.*, list(close_price) OVER (series ROWS 13 PRECEDING) AS closes,
        if(n >= 9, e9, NULL) AS ema9, if(n >= 20, e20, NULL) AS ema20,
        if(n >= 21, e21, NULL) AS ema21, if(n >= 50, e50, NULL) AS ema50,
        if(n >= 200, e200, NULL) AS ema200,
        if(n >= 15, if(gain + loss = 0, 50, 100 * gain / (gain + loss)), NULL) AS rsi14,
        if(n >= 26, e12 - e26, NULL) AS macd, if(n >= 34, signal, NULL) AS macd_signal,
        macd - macd_signal AS macd_hist, if(n >= 15, true_range, NULL) AS atr14,
        if(atr14 = 0, 0, 100 * plus_move / atr14) AS plus_di14,
        if(atr14 = 0, 0, 100 * minus_move / atr14) AS minus_di14, if(n >= 28, adx, NULL) AS adx14,
        sum(CASE WHEN close_price > previous_close THEN volume
            WHEN close_price < previous_close THEN -volume ELSE 0 END) OVER series AS exact_obv
    FROM bars JOIN smoothed USING (symbol_id, interval_id, n)
    WINDOW series AS (PARTITION BY symbol_id, interval_id ORDER BY n)
)
SELECT * EXCLUDE (closes), exact_obv::DOUBLE AS obv, if(n >= 14, list_avg(closes), NULL) AS sma14,
    list_stddev_pop([(c - close_price)::DOUBLE FOR c IN closes]) AS deviation,
    sma14 + 2 * deviation AS bb_up14, sma14 - 2 * deviation AS bb_down14,
    4 * deviation / nullif(sma14, 0) AS bb_width,
    min(rsi14) OVER recent AS lowest_rsi, max(rsi14) OVER recent - lowest_rsi AS rsi_range,
    if(n >= 28 AND rsi_range >= 1e-9, (rsi14 - lowest_rsi) / rsi_range, NULL) AS stoch_rsi
FROM plain
WINDOW recent AS (PARTITION BY symbol_id, interval_id ORDER BY n ROWS 13 PRECEDING)
