-- uses: trades, aggregate_news_sentiment
SELECT interval_id, signal_type,
    CASE WHEN backing IS NULL THEN 'NO_NEWS' WHEN backing >= 0.05 THEN 'WITH'
        WHEN backing <= -0.05 THEN 'AGAINST' ELSE 'NEUTRAL' END AS stance,
    count(*) AS trades, count(*) FILTER (won) AS wins, avg(won::INT) AS win_rate,
    avg(pnl_pct) AS expectancy
FROM (
    SELECT trades.*, if(signal_type = 'BUY', 1, -1) * round(sentiment_weighted, 9) AS backing
    FROM trades
    LEFT JOIN aggregate_news_sentiment w ON w.symbol_id = trades.symbol_id
        AND window_end <= signal_time AND signal_time < window_end + INTERVAL 2 HOUR
)
GROUP BY ALL
