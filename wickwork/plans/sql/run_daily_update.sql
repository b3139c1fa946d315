-- Without prediction_id, which the job is free to choose.
-- uses: full_kline_history, fed_candles
WITH afterwards AS (
    SELECT * FROM full_kline_history UNION ALL BY NAME
    SELECT * FROM fed_candles ANTI JOIN fact_kline_history USING (symbol_id, interval_id, open_time)
)
SELECT symbol_id, interval_id, open_time,
    was.signal_type AS old_type, coalesce(was.result_status, was.status) AS old_status,
    now.signal_type AS new_type, coalesce(now.result_status, now.status) AS new_status, now.pnl_pct
FROM (WITH fact_kline AS (FROM afterwards) FROM {settled_predictions}) now
LEFT JOIN (WITH fact_kline AS (FROM full_kline_history) FROM {settled_predictions}) was
    USING (symbol_id, interval_id, open_time)
WHERE old_type IS DISTINCT FROM new_type OR old_status IS DISTINCT FROM new_status
