-- uses: indicator_columns
SELECT symbol_id, interval_id, open_time, close_time, open_price, high_price, low_price,
    close_price, volume, atr14, bb_up14, bb_down14, bb_width
FROM indicator_columns
