-- uses: candle_scores
SELECT symbol_id, interval_id, open_time, buy_score, sell_score, edge,
    trend_score, momentum_score, volume_score, volatility_score, market_score,
    best_score / nullif(max_score, 0) AS confidence,
    market_score / nullif(max_score, 0) AS market_confidence, market_bias
FROM candle_scores
