-- uses: evaluate_metrics
WITH weighted AS (
    SELECT v.symbol_id, v.interval_id, open_time, side, category, metric_weight,
        if(metric_value = 1, metric_weight, 0) AS score,
        CASE side WHEN 'BUY' THEN score WHEN 'SELL' THEN -score END AS signed
    FROM evaluate_metrics v JOIN dim_metric USING (metric_id)
), sums AS (
    SELECT symbol_id, interval_id, open_time,
        sum(score) FILTER (side = 'BUY') AS buy_score,
        sum(score) FILTER (side = 'SELL') AS sell_score,
        sum(signed) FILTER (category = 'trend') AS trend_score,
        sum(signed) FILTER (category = 'momentum') AS momentum_score,
        sum(signed) FILTER (category = 'volume') AS volume_score,
        sum(signed) FILTER (category = 'volatility') AS volatility_score,
        greatest(sum(metric_weight) FILTER (side = 'BUY' AND metric_weight > 0),
            sum(metric_weight) FILTER (side = 'SELL' AND metric_weight > 0)) AS max_score
    FROM fact_kline LEFT JOIN weighted USING (symbol_id, interval_id, open_time)
    GROUP BY ALL
)
SELECT *, abs(buy_score - sell_score)::DECIMAL(18, 2) AS edge,
    greatest(buy_score, sell_score) AS best_score,
    (trend_score + momentum_score + volume_score + volatility_score)::DECIMAL(18, 2)
        AS market_score,
    CASE WHEN market_score >= 1 THEN 'BULLISH' WHEN market_score <= -1 THEN 'BEARISH'
        ELSE 'SIDEWAY' END AS market_bias
FROM (
    SELECT symbol_id, interval_id, open_time, coalesce(COLUMNS('_score$'), 0)::DECIMAL(18, 2)
    FROM sums
)
