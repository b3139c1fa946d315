-- uses: blend_sentiment_scores, predict_signals, indicator_columns
WITH guarded AS (
    SELECT symbol_id, interval_id, open_time, signal_time, sentiment, b.market_score, price, atr14,
        p.signal_type AS technical_type,
        CASE WHEN p.guard = 'no_trade' THEN 'no_trade'
            WHEN least(buy_score, sell_score) >= 2 - 1e-9 THEN 'conflict'
            WHEN edge < 1 - 1e-9 THEN 'weak_edge'
            WHEN confidence NOT BETWEEN 0.30 - 1e-9 AND 0.95 + 1e-9 THEN 'confidence_band'
        END AS objection,
        CASE WHEN objection IS NULL THEN if(buy_score > sell_score, 1, -1) END AS side
    FROM blend_sentiment_scores b
    JOIN predict_signals p USING (symbol_id, interval_id, open_time)
    JOIN indicator_columns USING (symbol_id, interval_id, open_time)
), issued AS (
    SELECT symbol_id, interval_id, open_time, signal_time, sentiment, market_score, technical_type,
        CASE side WHEN 1 THEN 'BUY' WHEN -1 THEN 'SELL' ELSE 'SIDEWAY' END AS signal_type,
        objection AS guard, price * abs(side) AS entry_price,
        price + side * 2 * atr14 AS take_profit_price, price - side * atr14 AS stop_loss_price
    FROM guarded
), to_settle AS (SELECT *, 12 AS horizon FROM issued WHERE signal_type <> 'SIDEWAY')
SELECT i.* EXCLUDE (signal_time),
    coalesce(result_status, if(i.guard IS NULL, 'PENDING', 'EXPIRED')) AS status,
    pnl_pct, confirmed_at
FROM issued i LEFT JOIN {settlement} USING (symbol_id, interval_id, open_time)
