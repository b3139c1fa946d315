-- uses: trades, fired_rules
SELECT trades.*,
    coalesce(list(metric_code ORDER BY metric_code) FILTER (metric_code IS NOT NULL), []) AS basket
FROM trades LEFT JOIN fired_rules USING (symbol_id, interval_id, signal_time)
GROUP BY ALL
