-- uses: trades, signal_candles
WITH levels AS (
    SELECT signal_type, won, pnl_pct, unnest(['RSI14', 'ADX14', 'BB_WIDTH']) AS indicator,
        round(unnest([rsi14, adx14, bb_width]), 8) AS value
    FROM trades JOIN signal_candles USING (symbol_id, interval_id, signal_time)
)
SELECT indicator, signal_type, decile, count(*) AS trades, count(*) FILTER (won) AS wins,
    avg(won::INT) AS win_rate, avg(pnl_pct) AS expectancy
FROM (
    SELECT *, (1 + 10 * (rank() OVER (peers ORDER BY value) - 1) // count(*) OVER peers)::INT
        AS decile
    FROM levels WHERE value IS NOT NULL
    WINDOW peers AS (PARTITION BY indicator, signal_type)
)
GROUP BY ALL
