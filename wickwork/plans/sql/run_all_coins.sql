-- uses: loaded_candles
SELECT symbol_id, interval_id, signal_type, count(*) AS signals,
    count(*) FILTER (result_status = 'WIN') AS wins,
    count(*) FILTER (result_status = 'LOSS') AS losses,
    count(*) FILTER (result_status = 'EXPIRED') AS expired,
    count(*) FILTER (result_status IS NULL AND signal_type <> 'SIDEWAY') AS pending,
    avg(pnl_pct) AS mean_pnl_pct
FROM (WITH fact_kline AS (SELECT * FROM loaded_candles) SELECT * FROM {settled_predictions})
GROUP BY ALL
