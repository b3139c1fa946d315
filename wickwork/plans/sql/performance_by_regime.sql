-- uses: trades, signal_candles
SELECT interval_id, signal_type, coalesce(trend, 'UNKNOWN') AS trend,
    coalesce(volatility, 'UNKNOWN') AS volatility, count(*) AS trades,
        count(*) FILTER (won) AS wins,
    avg(won::INT) AS win_rate, avg(pnl_pct) AS expectancy
FROM trades LEFT JOIN signal_candles USING (symbol_id, interval_id, signal_time)
GROUP BY ALL
