-- uses: baskets
SELECT signal_type, metric_code, trades_with, total - trades_with AS trades_without,
    wins_with / trades_with AS win_rate_with,
    (wins - wins_with) / nullif(trades_without, 0) AS win_rate_without,
    (win_rate_with - win_rate_without)
        / nullif(sqrt(p * (1 - p) * (1 / trades_with + 1 / nullif(trades_without, 0))), 0)
            AS z_score,
    coalesce(abs(z_score) >= 1.96, false) AS significant
FROM (
    SELECT signal_type, metric_code, count(*) AS trades_with, count(*) FILTER (won) AS wins_with
    FROM (SELECT *, unnest(basket) AS metric_code FROM baskets) GROUP BY ALL
)
JOIN (
    SELECT signal_type, count(*) AS total, count(*) FILTER (won) AS wins, avg(won::INT) AS p
    FROM baskets GROUP BY ALL
) USING (signal_type)
