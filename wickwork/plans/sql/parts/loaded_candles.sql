-- uses: fed_candles
SELECT *, false AS is_new FROM fact_kline
UNION ALL BY NAME
SELECT *, true AS is_new FROM fed_candles
