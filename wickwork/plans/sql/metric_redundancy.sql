-- uses: fired_rules
WITH counts AS (
    SELECT metric_code, count(*) AS fired,
        (SELECT count(DISTINCT (symbol_id, interval_id, calculating_at)) FROM fact_metric_value)
            AS n
    FROM fired_rules GROUP BY metric_code
), meetings AS (
    SELECT a.metric_code AS one, b.metric_code AS other, count(*) AS together
    FROM fired_rules a JOIN fired_rules b USING (symbol_id, interval_id, signal_time) GROUP BY ALL
)
SELECT a.metric_code AS code_a, b.metric_code AS code_b, a.fired AS fired_a, b.fired AS fired_b,
    coalesce(together, 0) AS fired_both, fired_both / (fired_a + fired_b - fired_both) AS jaccard,
    (a.n * fired_both - fired_a * fired_b)
        / nullif(sqrt(fired_a::DOUBLE * fired_b * (a.n - fired_a) * (a.n - fired_b)), 0) AS phi
FROM counts a
JOIN counts b ON a.metric_code < b.metric_code
LEFT JOIN meetings ON one = a.metric_code AND other = b.metric_code
