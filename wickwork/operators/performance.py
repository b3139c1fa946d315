"""Performance metrics for a sequence of closed trades.

Equity assumes a fixed stake per trade rather than compounding, because trades overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    stddev_samp,
    struct,
    when,
)

from wickwork.functions.columns import is_true
from wickwork.functions.times import DAY, bucket_start, add_seconds
from wickwork.keys import SERIES_KEY
from wickwork.operators.blocks import (
    POSITION,
    Blocks,
    RunningAggregate,
    running_max,
    running_min,
    running_sum,
    split_series,
)
from wickwork.operators.trades import summary
from wickwork.sources.folders import materialize

STARTING_EQUITY = 100.0
ROLLING_TRADES = 20
TRADE_ORDER = ["confirmed_at", "signal_time", "prediction_id"]


def compute_equity_curves(trades: DataFrame) -> DataFrame:
    """Compute each series' running equity, peak, drawdown and maximum drawdown at every trade."""
    blocks = _with_equity(_split_trade_series(trades))
    blocks = blocks.with_running(worst_drawdown=running_min("drawdown"))
    return blocks.result().select(
        "prediction_id",
        *SERIES_KEY,
        _trade_no(),
        "equity",
        "peak",
        "drawdown",
        "worst_drawdown",
    )


def compute_portfolio_curve(trades: DataFrame) -> DataFrame:
    """Compute a single equity curve over all trades, with the open trade count at each step.

    The net change in open trades at each timestamp sorts just before the trades confirmed at that
    timestamp, so one ordered pass computes both equity and the count.
    """
    open_event = struct(
        col("signal_time").alias("confirmed_at"), lit(1).alias("opened")
    )
    close_event = struct("confirmed_at", lit(-1).alias("opened"))
    open_trade_deltas = (
        trades.filter(col("signal_time") < col("confirmed_at"))
        .select(inline(array(open_event, close_event)))
        .groupBy("confirmed_at")
        .agg(F.sum("opened").alias("opened"))
        .withColumn("is_trade", lit(0))
    )
    events = (
        trades.select(*TRADE_ORDER, "pnl_pct", lit(1).alias("is_trade"))
        .unionByName(open_trade_deltas, allowMissingColumns=True)
        .withColumn("portfolio", lit(1))
    )
    order_by = ["confirmed_at", "is_trade", "signal_time", "prediction_id"]
    blocks = _with_equity(
        split_series(materialize(events), ["portfolio"], order_by),
        trade_no=running_sum("is_trade"),
        open_trades=running_sum(coalesce("opened", lit(0))),
    )
    columns = ["trade_no", "confirmed_at", "equity", "peak", "drawdown", "open_trades"]
    return (
        blocks.result().filter(col("is_trade") == 1).select("prediction_id", *columns)
    )


def compute_rolling_metrics(
    trades: DataFrame, window: int = ROLLING_TRADES
) -> DataFrame:
    """Compute rolling expectancy and win rate over the last ``window`` trades of each series."""
    blocks = _with_rolling_metrics(
        _split_trade_series(trades, lookback=window - 1), window
    )
    return blocks.result().select(
        "prediction_id",
        *SERIES_KEY,
        _trade_no(),
        "rolling_expectancy",
        "rolling_win_rate",
    )


def compute_win_rate_stability(rolling_metrics: DataFrame) -> DataFrame:
    """Summarize win rate variability per series from the output of ``compute_rolling_metrics``."""
    win_rate = col("rolling_win_rate")
    return (
        rolling_metrics.filter(win_rate.isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("windows"),
            avg(win_rate).alias("mean_rate"),
            F.min(win_rate).alias("min_rate"),
            F.max(win_rate).alias("max_rate"),
            stddev_samp(win_rate).alias("stddev_rate"),
        )
    )


def find_expectancy_declines(
    trades: DataFrame, window: int = ROLLING_TRADES, min_declines: int = 5
) -> DataFrame:
    """Find runs of at least ``min_declines`` consecutive declines in rolling expectancy.

    Expectancy declines when the trade entering the window has a lower PnL than the one leaving it.
    Comparing those two trades directly avoids floating-point error in the averages.
    """
    blocks = _with_rolling_metrics(_split_trade_series(trades, lookback=window), window)
    blocks = blocks.with_columns(
        fell=is_true(col("pnl_pct") < blocks.lag("pnl_pct", window)),
        previous_expectancy=blocks.lag("rolling_expectancy"),
    ).with_running(run_after=running_max(when(~col("fell"), col(POSITION))))

    is_flagged = col(POSITION) - col("run_after") == min_declines
    runs = (
        blocks.result()
        .filter("fell")
        .groupBy(*SERIES_KEY, "run_after")
        .agg(
            min_by("prediction_id", POSITION).alias("first_prediction_id"),
            max_by("prediction_id", POSITION).alias("last_prediction_id"),
            count("*").alias("falls"),
            F.max(when(is_flagged, col("confirmed_at"))).alias("flagged_at"),
            min_by("previous_expectancy", POSITION).alias("expectancy_before"),
            max_by("rolling_expectancy", POSITION).alias("expectancy_after"),
        )
    )
    return runs.filter(col("falls") >= min_declines).select(
        "first_prediction_id",
        "last_prediction_id",
        *SERIES_KEY,
        "falls",
        "flagged_at",
        "expectancy_before",
        "expectancy_after",
    )


def compute_survivability(trades: DataFrame, ruin_threshold: float = 50.0) -> DataFrame:
    """Summarize each series' performance and whether equity stayed above ``ruin_threshold``."""
    last_non_loss = running_max(when(col("pnl_pct") >= 0, col(POSITION)).otherwise(0))
    blocks = _with_equity(_split_trade_series(trades), last_non_loss=last_non_loss)
    return (
        blocks.result()
        .groupBy(*SERIES_KEY)
        .agg(
            *summary(),
            max_by("equity", POSITION).alias("final_equity"),
            F.min("drawdown").alias("worst_drawdown"),
            F.max(col(POSITION) - col("last_non_loss")).alias("longest_losing_run"),
            (F.min("equity") > ruin_threshold).alias("survived"),
        )
    )


def with_folds(
    trades: DataFrame, test_days: int = 5, training_periods: int = 2
) -> DataFrame:
    """Explode trades into one row per walk-forward fold, adding ``test_start`` and ``is_test``.

    A trade is in the test set of the period containing its signal. It is in the training set of
    each of the next ``training_periods`` folds that starts after its result was confirmed.
    """
    period_seconds = test_days * DAY
    periods_ahead = col("periods_ahead")
    test_start = add_seconds(
        bucket_start("signal_time", period_seconds), periods_ahead * period_seconds
    )
    return (
        trades.withColumn(
            "periods_ahead", explode(lit(list(range(training_periods + 1))))
        )
        .withColumns({"test_start": test_start, "is_test": periods_ahead == 0})
        .filter(col("is_test") | (col("confirmed_at") < col("test_start")))
        .drop("periods_ahead")
    )


def evaluate_walk_forward(trades: DataFrame) -> DataFrame:
    """Compute training and test metrics for each pair and walk-forward fold."""

    def build_metrics(split: str, in_split: Column) -> list[Column]:
        return [
            count_if(in_split).alias(f"{split}_trades"),
            avg(when(in_split, col("won").cast("int"))).alias(f"{split}_win_rate"),
            avg(when(in_split, col("pnl_pct"))).alias(f"{split}_expectancy"),
        ]

    return (
        with_folds(trades)
        .groupBy("symbol_id", "test_start")
        .agg(
            *build_metrics("train", ~col("is_test")),
            *build_metrics("test", col("is_test")),
        )
        .filter(col("test_trades") > 0)
    )


def _split_trade_series(trades: DataFrame, lookback: int = 0) -> Blocks:
    projected = materialize(trades.select(*SERIES_KEY, *TRADE_ORDER, "pnl_pct", "won"))
    return split_series(projected, SERIES_KEY, TRADE_ORDER, lookback)


def _with_equity(blocks: Blocks, **extra_aggregates: RunningAggregate) -> Blocks:
    """Add equity, peak and drawdown, computing ``extra_aggregates`` in the same pass as profit."""
    return (
        blocks.with_running(profit=running_sum("pnl_pct"), **extra_aggregates)
        .with_columns(equity=STARTING_EQUITY + col("profit"))
        .with_running(peak=running_max(greatest("equity", lit(STARTING_EQUITY))))
        .with_columns(drawdown=col("equity") / col("peak") - 1)
    )


def _with_rolling_metrics(blocks: Blocks, window: int) -> Blocks:
    frame = blocks.window.rowsBetween(1 - window, 0)
    is_full_window = col(POSITION) >= window
    return blocks.with_columns(
        rolling_expectancy=when(is_full_window, avg("pnl_pct").over(frame)),
        rolling_win_rate=when(is_full_window, avg(col("won").cast("int")).over(frame)),
    )


def _trade_no() -> Column:
    return col(POSITION).alias("trade_no")
