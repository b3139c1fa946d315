-- uses: fed_candles, loaded_candles
SELECT * FROM (WITH fact_kline AS (SELECT * FROM loaded_candles) SELECT * FROM {predict_signals})
SEMI JOIN fed_candles USING (symbol_id, interval_id, open_time)
