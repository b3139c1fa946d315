-- The candle that a signal at signal_time refers to.
-- uses: candle_regimes
SELECT *, close_time AS signal_time FROM candle_regimes
QUALIFY row_number() OVER (PARTITION BY symbol_id, interval_id, close_time ORDER BY n DESC) = 1
