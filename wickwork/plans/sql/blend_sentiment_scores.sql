-- uses: candle_scores, candles_with_sentiment
SELECT symbol_id, interval_id, open_time, sentiment, buy AS buy_score, sell AS sell_score,
    market_score + sentiment AS market_score, abs(buy - sell) AS edge,
    greatest(buy, sell) / (max_score + 1) AS confidence
FROM (
    SELECT *, coalesce(sentiment_weighted, 0) AS sentiment,
        buy_score + greatest(sentiment, 0) AS buy, sell_score + greatest(-sentiment, 0) AS sell
    FROM candle_scores JOIN candles_with_sentiment USING (symbol_id, interval_id, open_time)
)
