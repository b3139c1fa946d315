-- uses: signal_candles
SELECT id AS prediction_id, adx14 / 100 AS trend_strength,
    if(widths = 50 AND widest - narrowest >= 1e-12, (bb_width - narrowest) / (widest - narrowest),
        NULL)
        AS volatility,
    ((rsi14 * (1 - 1e-9) > 50)::INT
        + (macd - macd_signal > 1e-9 * greatest(abs(macd), abs(macd_signal)))::INT
        + (ema20 - ema50 > 1e-9 * greatest(abs(ema20), abs(ema50)))::INT) / 3 AS momentum_alignment
FROM fact_prediction JOIN signal_candles USING (symbol_id, interval_id, signal_time)
