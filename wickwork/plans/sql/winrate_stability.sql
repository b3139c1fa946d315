-- uses: rolling_performance
SELECT symbol_id, interval_id, count(*) AS windows, avg(rolling_win_rate) AS mean_rate,
    min(rolling_win_rate) AS min_rate, max(rolling_win_rate) AS max_rate,
    stddev_samp(rolling_win_rate) AS stddev_rate
FROM rolling_performance WHERE trade_no >= 20 GROUP BY ALL
