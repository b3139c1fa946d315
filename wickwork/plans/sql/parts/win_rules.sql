-- uses: win_patterns
SELECT to_json(a.codes)::VARCHAR AS antecedent, to_json(c.codes)::VARCHAR AS consequent,
    p.freq / a.freq AS confidence, (p.freq * p.total) / (a.freq * c.freq) AS lift,
    p.freq / p.total AS support, len(a.codes) AS size, 10 * p.freq >= 7 * a.freq AS is_sure
FROM (SELECT *, unnest(codes) AS member FROM win_patterns) p
JOIN win_patterns a ON a.codes = [code FOR code IN p.codes IF code <> p.member]
JOIN win_patterns c ON c.codes = [p.member]
WHERE 10 * p.freq >= 6 * a.freq
