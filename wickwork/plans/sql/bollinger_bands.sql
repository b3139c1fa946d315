-- uses: indicator_columns
SELECT symbol_id, interval_id, open_time, bb_up14, bb_down14, bb_width FROM indicator_columns
