-- uses: signal_candles, fired_rules
SELECT id AS prediction_id, close_price, volume, rsi14, adx14, atr14,
    count(metric_code)::INT AS fired_count,
    coalesce(string_agg(metric_code, ',' ORDER BY metric_code), '') AS fired_codes
FROM fact_prediction
LEFT JOIN signal_candles USING (symbol_id, interval_id, signal_time)
LEFT JOIN fired_rules USING (symbol_id, interval_id, signal_time)
GROUP BY ALL
