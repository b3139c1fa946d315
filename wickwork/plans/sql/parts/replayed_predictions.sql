-- uses: settled_predictions
SELECT *, row_number() OVER () AS id, signal_time AS created_at FROM settled_predictions
