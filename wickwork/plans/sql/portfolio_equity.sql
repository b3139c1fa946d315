-- uses: trades
SELECT prediction_id, step AS trade_no, confirmed_at, equity,
    greatest(100, max(equity) OVER (ORDER BY step)) AS peak, equity / peak - 1 AS drawdown,
    (
        SELECT count(*) FROM trades other
        WHERE other.signal_time <= curve.confirmed_at AND other.confirmed_at > curve.confirmed_at
    ) AS open_trades
FROM (
    SELECT *, row_number() OVER sequence AS step, 100 + sum(pnl_pct) OVER sequence AS equity
    FROM trades WINDOW sequence AS (ORDER BY confirmed_at, signal_time, prediction_id)
) curve
