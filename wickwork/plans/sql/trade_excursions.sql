SELECT id AS prediction_id, count(open_time)::INT AS candles,
    100 * (max(sign * best)::DOUBLE - sign * entry_price) / entry_price AS best_pct,
    100 * (min(sign * worst)::DOUBLE - sign * entry_price) / entry_price AS worst_pct,
    first(open_time ORDER BY sign * best DESC, open_time) AS best_at,
    first(open_time ORDER BY sign * worst, open_time) AS worst_at
FROM (
    SELECT id, entry_price, open_time, if(signal_type = 'BUY', 1, -1) AS sign,
        if(sign = 1, high_price, low_price) AS best, if(sign = 1, low_price, high_price) AS worst
    FROM fact_prediction p
    JOIN dim_interval USING (interval_id)
    LEFT JOIN fact_kline k ON k.symbol_id = p.symbol_id AND k.interval_id = p.interval_id
        AND open_time >= signal_time
        AND open_time < signal_time + to_seconds(12 * interval_seconds::BIGINT)
    WHERE signal_type IN ('BUY', 'SELL') AND entry_price > 0
)
GROUP BY id, entry_price, sign
