-- uses: candle_regimes
SELECT symbol_id, interval_id, min(open_time) AS spell_start, arg_max(close_time, n) AS spell_end,
    trend, volatility, count(*) AS candles
FROM (
    SELECT *,
        n - row_number()
            OVER (PARTITION BY symbol_id, interval_id, trend, volatility ORDER BY n) AS run
    FROM candle_regimes WHERE has_regime
)
GROUP BY symbol_id, interval_id, trend, volatility, run
