-- uses: weight_news_sentiment
WITH prices AS (
    SELECT news_id, symbol_id, sentiment_label, hours_after,
        arg_max(close_price, open_time) AS price
    FROM (
        SELECT *, event_time + to_hours(hours_after) AS asked_at
        FROM (SELECT *, unnest([0, 2, 6, 24]) AS hours_after FROM weight_news_sentiment)
    )
    JOIN fact_kline USING (symbol_id)
    JOIN dim_interval USING (interval_id)
    WHERE interval_name = '1h' AND close_price > 0
        AND close_time <= asked_at AND close_time > asked_at - INTERVAL 3 HOUR
    GROUP BY ALL
), moves AS (
    SELECT coalesce(nullif(lower(trim(tag_name, ' ')), ''), 'untagged') AS tag,
        later.sentiment_label, later.hours_after, 100 * (later.price / start.price - 1) AS move
    FROM prices start JOIN prices later USING (news_id, symbol_id) JOIN news_fact ON id = news_id
    WHERE start.hours_after = 0 AND later.hours_after > 0
)
SELECT tag, sentiment_label, hours_after, count(*) AS moves, avg(move) AS mean_move_pct,
    avg(abs(move)) AS mean_abs_move_pct, avg((move > 0)::INT) AS up_share
FROM moves GROUP BY ALL
