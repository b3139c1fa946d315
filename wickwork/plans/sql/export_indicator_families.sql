-- uses: compute_indicators
SELECT symbol_id, indicator,
    CASE WHEN indicator LIKE '_MA%' THEN 'moving_average'
        WHEN indicator LIKE '%RSI%' OR indicator LIKE 'MACD%' THEN 'momentum'
        WHEN indicator = 'ATR14' OR indicator LIKE 'BB%' THEN 'volatility'
        WHEN indicator = 'OBV' THEN 'volume' ELSE 'trend_strength' END AS family,
    count(*) FILTER (abs(indicator_value) < 1e10) AS exported,
    count(*) FILTER (abs(indicator_value) < 5e-9) AS zeros,
    count(*) FILTER (abs(indicator_value) >= 1e10) AS overflowed
FROM compute_indicators WHERE indicator <> 'PRICE' GROUP BY ALL
