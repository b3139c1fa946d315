-- uses: trades
WITH curve AS (
    SELECT *, 100 + sum(pnl_pct)
        OVER (PARTITION BY symbol_id, interval_id ORDER BY trade_no) AS equity
    FROM trades
), peaks AS (
    SELECT *,
        greatest(100, max(equity) OVER (PARTITION BY symbol_id, interval_id ORDER BY trade_no))
            AS peak,
        equity / peak - 1 AS drawdown
    FROM curve
)
SELECT prediction_id, symbol_id, interval_id, trade_no, equity, peak, drawdown,
    min(drawdown) OVER (PARTITION BY symbol_id, interval_id ORDER BY trade_no) AS worst_drawdown
FROM peaks
