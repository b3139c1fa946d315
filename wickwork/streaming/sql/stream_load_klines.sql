-- uses: fed_candles
SELECT * FROM fed_candles
