-- uses: find_signals, fired_rules, win_patterns, outcome_rules
WITH waiting AS (
    SELECT prediction_id, symbol_id, signal_time, signal_type, list(metric_code) AS basket
    FROM find_signals LEFT JOIN fired_rules USING (symbol_id, interval_id, signal_time)
    WHERE signal_type IN ('BUY', 'SELL') AND current_status = 'PENDING'
    GROUP BY ALL
), candidates AS (
    SELECT * FROM win_patterns JOIN outcome_rules ON items = to_json(codes)::VARCHAR
    WHERE len(codes) IN (2, 3)
)
SELECT prediction_id, symbol_id, signal_time, signal_type,
    count(items) OVER (PARTITION BY prediction_id) AS matched_patterns,
    items, len(codes)::INT AS pattern_size, confidence, lift
FROM waiting LEFT JOIN candidates ON list_has_all(basket, codes)
QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY confidence DESC, freq DESC, items) = 1
