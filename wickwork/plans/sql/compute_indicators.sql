-- uses: indicator_columns
SELECT symbol_id, interval_id, open_time, close_time, upper(name) AS indicator, indicator_value
FROM indicator_columns UNPIVOT (indicator_value FOR name IN (
    price, sma14, ema9, ema20, ema21, ema50, ema200, rsi14, stoch_rsi, macd, macd_signal, macd_hist,
    atr14, plus_di14, minus_di14, adx14, bb_up14, bb_down14, bb_width, obv
))
