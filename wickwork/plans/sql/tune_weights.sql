-- uses: trades, fold_trades, fired_rules
WITH kept AS (
    SELECT prediction_id, candidate::INT AS candidate
    FROM trades JOIN fired_rules USING (symbol_id, interval_id, signal_time),
        (SELECT unnest(range(coalesce(max(len(trial_weights)), 0) + 1)) AS candidate
            FROM dim_metric)
    GROUP BY prediction_id, candidate
    HAVING sum(if(side = signal_type, 1, -1) * coalesce(trial_weights[candidate],
        metric_weight)) >= 2
), contenders AS (
    SELECT test_start, candidate, count(*) FILTER (NOT is_test) AS train_trades,
        avg(pnl_pct) FILTER (NOT is_test) AS train_expectancy,
        count(*) FILTER (is_test) AS test_trades, avg(pnl_pct) FILTER (is_test) AS test_expectancy
    FROM fold_trades JOIN kept USING (prediction_id)
    WHERE test_start IN (SELECT test_start FROM fold_trades WHERE is_test)
    GROUP BY test_start, candidate
    QUALIFY train_expectancy >= max(train_expectancy) OVER (PARTITION BY test_start) - 1e-9
)
SELECT * FROM contenders QUALIFY candidate = min(candidate) OVER (PARTITION BY test_start)
