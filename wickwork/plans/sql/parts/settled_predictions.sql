-- The active rules' signals with their results.
-- uses: predict_signals
WITH to_settle AS (SELECT *, 12 AS horizon FROM predict_signals WHERE signal_type <> 'SIDEWAY')
SELECT p.*, result_status, pnl_pct
FROM predict_signals p LEFT JOIN {settlement} USING (symbol_id, interval_id, open_time)
