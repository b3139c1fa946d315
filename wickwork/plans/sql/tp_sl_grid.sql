-- uses: signal_candles
WITH to_settle AS (
    SELECT symbol_id, interval_id, signal_time, signal_type, tp_atr, sl_atr, horizon,
        price AS entry_price, if(signal_type = 'BUY', atr14, -atr14) AS step,
        price + tp_atr * step AS take_profit_price, price - sl_atr * step AS stop_loss_price
    FROM fact_prediction JOIN signal_candles USING (symbol_id, interval_id, signal_time),
        unnest([1, 2, 3]) targets(tp_atr), unnest([1, 2, 3]) stops(sl_atr),
        unnest([6, 12, 24]) horizons(horizon)
    WHERE signal_type IN ('BUY', 'SELL') AND price > 0 AND atr14 > 0
)
SELECT interval_id, tp_atr, sl_atr, horizon, count(*) AS signals,
    count(*) FILTER (result_status = 'WIN') AS wins,
    count(*) FILTER (result_status = 'LOSS') AS losses,
    count(*) FILTER (result_status = 'EXPIRED') AS expired,
    count(*) FILTER (result_status IS NULL) AS pending, avg(pnl_pct) AS mean_pnl_pct
FROM {settlement} GROUP BY ALL
