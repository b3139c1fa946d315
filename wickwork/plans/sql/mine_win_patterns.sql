-- uses: win_patterns
SELECT to_json(codes)::VARCHAR AS items, freq, len(codes)::INT AS pattern_size FROM win_patterns
