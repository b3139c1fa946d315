-- uses: fold_trades
SELECT symbol_id, test_start, count(*) FILTER (NOT is_test) AS train_trades,
    avg(won::INT) FILTER (NOT is_test) AS train_win_rate,
    avg(pnl_pct) FILTER (NOT is_test) AS train_expectancy,
    count(*) FILTER (is_test) AS test_trades, avg(won::INT) FILTER (is_test) AS test_win_rate,
    avg(pnl_pct) FILTER (is_test) AS test_expectancy
FROM fold_trades GROUP BY ALL HAVING test_trades > 0
