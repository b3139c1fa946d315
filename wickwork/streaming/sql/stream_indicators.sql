-- uses: indicator_columns
SELECT symbol_id, interval_id, open_time, sma14, ema9, ema20, ema21, ema50, ema200, rsi14,
    macd_hist, stoch_rsi, atr14, bb_up14, bb_down14, adx14, plus_di14, minus_di14, obv
FROM indicator_columns
