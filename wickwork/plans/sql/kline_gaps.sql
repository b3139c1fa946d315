-- uses: full_kline_history
SELECT symbol_id, interval_id,
    lag(open_time) OVER (PARTITION BY symbol_id, interval_id ORDER BY open_time)
        + to_seconds(interval_seconds) AS gap_start,
    open_time AS gap_end,
    ceil((epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 / interval_seconds)::BIGINT
        AS missing_candles
FROM full_kline_history JOIN dim_interval USING (interval_id)
QUALIFY gap_start < gap_end
