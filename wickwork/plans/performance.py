"""Reports on stored signals and trade performance.

A trade is a BUY or SELL signal whose result has a PnL and a timestamp. Trades are ordered by
confirmation time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, avg, col, count, size

from wickwork.operators import bootstrap, performance, trades
from wickwork.operators.indicators import join_features_at_signals
from wickwork.plans.common import (
    pair_scope,
    read_baskets,
    read_signals,
    read_trades,
    with_names,
)
from wickwork.sources import tables
from wickwork.sources.spans import period
from wickwork.sources.warehouse import Warehouse


def find_signals(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pairs: Sequence[str] | None = None,
    types: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Return signals with their current status and result, applying any given filters."""
    store = Warehouse(spark, source, warehouse)
    pair_filter = pair_scope(store, pairs)
    period_filter = period("signal_time", start, end)
    predictions_df = store.read(
        tables.PREDICTIONS, lambda df: pair_filter(period_filter(df))
    )
    signals_df = trades.with_current_status(predictions_df, store.read(tables.RESULTS))
    for column, allowed_values in {
        "signal_type": types,
        "current_status": statuses,
    }.items():
        if allowed_values is not None:
            signals_df = signals_df.filter(col(column).isin(list(allowed_values)))
    return signals_df.drop("status", "result_status")


def signal_stats(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count signals by pair, type and current status."""
    store = Warehouse(spark, source, warehouse)
    counts_df = (
        trades.with_current_status(
            store.read(tables.PREDICTIONS), store.read(tables.RESULTS)
        )
        .groupBy("symbol_id", "signal_type", "current_status")
        .agg(
            count("*").alias("signals"),
            avg("market_score").alias("mean_market_score"),
            F.min("signal_time").alias("first_signal"),
            F.max("signal_time").alias("last_signal"),
        )
    )
    share = col("signals") / F.sum("signals").over(Window.partitionBy("symbol_id"))
    return with_names(store, counts_df).select(
        "symbol_id",
        "signal_type",
        "current_status",
        "symbol_name",
        "signals",
        share.alias("share"),
        "mean_market_score",
        "first_signal",
        "last_signal",
    )


def signal_context(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return each signal with its candle, main indicators and fired rules at signal time."""
    store = Warehouse(spark, source, warehouse)
    candle_columns = ["close_price", "volume"]
    indicator_columns = ["rsi14", "adx14", "atr14"]
    signals_df = join_features_at_signals(
        read_signals(store),
        store.read(tables.CANDLES),
        indicator_columns,
        keep=candle_columns,
    )
    signals_with_rules_df = read_baskets(store).of(signals_df)
    return signals_with_rules_df.select(
        "prediction_id",
        *candle_columns,
        *indicator_columns,
        size("basket").alias("fired_count"),
        array_join("basket", ",").alias("fired_codes"),
    )


def closed_trades(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return closed trades with symbol and interval names, holding time and R-multiple."""
    store = Warehouse(spark, source, warehouse)
    return with_names(store, trades.with_risk_metrics(read_trades(store))).select(
        "prediction_id",
        "symbol_name",
        "interval_name",
        "signal_type",
        "result_status",
        "pnl_pct",
        "held_seconds",
        "r_multiple",
        "reward_to_risk",
    )


def equity_drawdown(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute equity and drawdown after each trade, per series."""
    return performance.compute_equity_curves(
        read_trades(Warehouse(spark, source, warehouse))
    )


def portfolio_equity(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute one equity curve across all pairs, with the open trade count at each step."""
    return performance.compute_portfolio_curve(
        read_trades(Warehouse(spark, source, warehouse))
    )


def rolling_performance(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute expectancy and win rate over a rolling 20-trade window, per series."""
    return performance.compute_rolling_metrics(
        read_trades(Warehouse(spark, source, warehouse))
    )


def winrate_stability(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Measure the variability of each series' rolling win rate, a sign of regime dependence."""
    return performance.compute_win_rate_stability(
        rolling_performance(spark, source, warehouse)
    )


def edge_degradation(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Find runs of at least five consecutive declines in a series' rolling expectancy."""
    return performance.find_expectancy_declines(
        read_trades(Warehouse(spark, source, warehouse))
    )


def survivability(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Report each series' long-run results and whether it always retained over half its equity."""
    return performance.compute_survivability(
        read_trades(Warehouse(spark, source, warehouse))
    )


def rolling_validation(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Run walk-forward validation per pair, with ten-day training and five-day test windows."""
    return performance.evaluate_walk_forward(
        read_trades(Warehouse(spark, source, warehouse))
    )


def expectancy_bootstrap(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Bootstrap a 95% confidence interval for expectancy, per timeframe and side."""
    trades_df = read_trades(Warehouse(spark, source, warehouse))
    return bootstrap.compute_expectancy_intervals(
        trades_df, ["interval_id", "signal_type"]
    )
