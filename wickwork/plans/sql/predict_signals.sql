-- uses: candle_scores, indicator_columns, volatility_squeezes
SELECT symbol_id, interval_id, open_time, close_time AS signal_time,
    CASE sign WHEN 1 THEN 'BUY' WHEN -1 THEN 'SELL' ELSE 'SIDEWAY' END AS signal_type, guard,
    if(guard IS NULL, price, NULL) AS entry_price, price + sign * 2 * atr14 AS take_profit_price,
    price - sign * atr14 AS stop_loss_price, market_score, market_bias,
    if(guard IS NULL, 'PENDING', 'EXPIRED') AS status
FROM (
    SELECT *,
        CASE WHEN atr14 IS NULL OR adx14 IS NULL OR atr14 = 0 OR price <= 0 OR squeeze
            THEN 'no_trade'
            WHEN buy_score >= 2 AND sell_score >= 2 THEN 'conflict'
            WHEN edge < 1 THEN 'weak_edge'
            WHEN max_score = 0 OR best_score NOT BETWEEN 0.30 * max_score AND 0.95 * max_score
                THEN 'confidence_band' END AS guard,
        CASE WHEN guard IS NULL THEN if(buy_score > sell_score, 1, -1) END AS sign
    FROM candle_scores
    JOIN indicator_columns USING (symbol_id, interval_id, open_time)
    JOIN volatility_squeezes USING (symbol_id, interval_id, open_time)
)
