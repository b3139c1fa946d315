-- uses: aggregate_news_sentiment
SELECT * FROM aggregate_news_sentiment
