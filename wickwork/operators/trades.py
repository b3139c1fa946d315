"""Join signals with their results to build trades and compute trade metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, try_divide, when

from wickwork.functions.columns import all_present
from wickwork.functions.times import timestamp_literal, seconds_between
from wickwork.keys import PRICE_LEVEL_COLUMNS, SIGNAL_TIME_KEY
from wickwork.strategy import BUY, PENDING, SELL, WIN


def is_buy_or_sell() -> Column:
    return col("signal_type").isin(BUY, SELL)


def has_won() -> Column:
    return col("result_status") == WIN


def direction() -> Column:
    """Return 1 for a long (BUY) signal, otherwise -1."""
    return when(col("signal_type") == BUY, 1).otherwise(-1)


def gain_pct(price: Column) -> Column:
    """Return the signal's PnL at ``price`` as a percentage of its entry price."""
    entry = col("entry_price")
    pnl = when(col("signal_type") == BUY, price - entry).otherwise(entry - price)
    return try_divide(100 * pnl, entry)


def can_be_settled() -> Column:
    return (
        is_buy_or_sell() & all_present(PRICE_LEVEL_COLUMNS) & (col("entry_price") > 0)
    )


def as_signals(predictions: DataFrame) -> DataFrame:
    """Rename ``id`` to ``prediction_id`` and drop ``created_at`` for joining with results."""
    return predictions.withColumnRenamed("id", "prediction_id").drop("created_at")


def with_results(
    predictions: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    return as_signals(predictions).join(
        results.drop("id", "created_at"), "prediction_id", how
    )


def with_current_status(predictions: DataFrame, results: DataFrame) -> DataFrame:
    """Join results and add ``current_status``: the result's status if set, else the signal's."""
    status = coalesce("result_status", "status")
    return with_results(predictions, results).withColumn("current_status", status)


def get_signals_awaiting_result(
    predictions: DataFrame, results: DataFrame
) -> DataFrame:
    return with_results(
        predictions.filter(col("status") == PENDING), results, "left_anti"
    )


def get_open_signals(predictions: DataFrame, results: DataFrame) -> DataFrame:
    """Return pending signals that have no result yet and are eligible for settlement."""
    signals = get_signals_awaiting_result(predictions, results).filter(can_be_settled())
    return signals.select(
        "prediction_id", *SIGNAL_TIME_KEY, "signal_type", *PRICE_LEVEL_COLUMNS
    )


def get_closed_trades(predictions: DataFrame, results: DataFrame) -> DataFrame:
    """Return BUY and SELL signals with a PnL and confirmation time, adding a ``won`` flag."""
    settled = results.filter(all_present(["pnl_pct", "confirmed_at"]))
    trades = with_results(predictions.filter(is_buy_or_sell()), settled, "inner")
    return trades.withColumn("won", has_won())


def with_risk_metrics(trades: DataFrame) -> DataFrame:
    """Add holding time, R-multiple and reward-to-risk ratio; risk is the entry-to-stop distance."""
    entry = col("entry_price")
    risk = F.abs(entry - col("stop_loss_price"))
    return trades.withColumns(
        {
            "held_seconds": seconds_between("signal_time", "confirmed_at").cast("long"),
            "r_multiple": try_divide(direction() * (col("exit_price") - entry), risk),
            "reward_to_risk": try_divide(F.abs(col("take_profit_price") - entry), risk),
        }
    )


def holdout_period(cutoff: str) -> Column:
    """Return ``test`` if signalled on/after ``cutoff``, ``train`` if closed earlier, else null."""
    is_test = col("signal_time") >= timestamp_literal(cutoff)
    return when(is_test, "test").when(
        col("confirmed_at") < timestamp_literal(cutoff), "train"
    )


def summary() -> list[Column]:
    """Return aggregate expressions for trade count, wins, win rate and expectancy."""
    return [
        count("*").alias("trades"),
        count_if("won").alias("wins"),
        avg(col("won").cast("int")).alias("win_rate"),
        avg("pnl_pct").alias("expectancy"),
    ]
