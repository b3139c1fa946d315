-- uses: trades, equity_drawdown
WITH runs AS (
    SELECT *, count(*) FILTER (pnl_pct >= 0)
        OVER (PARTITION BY symbol_id, interval_id ORDER BY trade_no) AS run
    FROM trades JOIN equity_drawdown USING (prediction_id, symbol_id, interval_id, trade_no)
)
SELECT symbol_id, interval_id, count(*) AS trades, count(*) FILTER (won) AS wins,
    avg(won::INT) AS win_rate, avg(pnl_pct) AS expectancy, 100 + sum(pnl_pct) AS final_equity,
    min(drawdown) AS worst_drawdown, max(losses) AS longest_losing_run,
    bool_and(equity > 50) AS survived
FROM (
    SELECT *, count(*) FILTER (pnl_pct < 0)
        OVER (PARTITION BY symbol_id, interval_id, run) AS losses
    FROM runs
)
GROUP BY ALL
