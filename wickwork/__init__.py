"""Generate and backtest trading signals from market candles and news with Apache Spark."""

__version__ = "0.2.0"
