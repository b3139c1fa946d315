-- uses: trades
SELECT prediction_id, symbol_id, interval_id, trade_no,
    if(trade_no >= 20, avg(pnl_pct) OVER recent, NULL) AS rolling_expectancy,
    if(trade_no >= 20, avg(won::INT) OVER recent, NULL) AS rolling_win_rate
FROM trades
WINDOW recent AS (PARTITION BY symbol_id, interval_id ORDER BY trade_no ROWS 19 PRECEDING)
