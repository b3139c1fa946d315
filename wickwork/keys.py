"""Key columns and column groups shared by all tables and operators."""

# A series is one trading pair at one timeframe.
SERIES_KEY = ["symbol_id", "interval_id"]
CANDLE_KEY = [*SERIES_KEY, "open_time"]
SIGNAL_TIME_KEY = [*SERIES_KEY, "signal_time"]

PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]
OHLCV_COLUMNS = [*PRICE_COLUMNS, "volume"]
PRICE_LEVEL_COLUMNS = ["entry_price", "take_profit_price", "stop_loss_price"]
