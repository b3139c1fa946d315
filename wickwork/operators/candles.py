"""Candle operations that need no indicators: tier merging, resampling, gaps and price structure."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from wickwork.functions.columns import amount_at_least, any_of, is_true
from wickwork.functions.times import bucket_start, add_seconds, seconds_between
from wickwork.keys import OHLCV_COLUMNS, CANDLE_KEY, PRICE_COLUMNS, SERIES_KEY
from wickwork.operators.blocks import POSITION, Blocks, split_series
from wickwork.operators.rows import broadcast_if_small, can_broadcast, join_lookup
from wickwork.sources.folders import ZSTD_OPTIONS, materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_VALUE_COLUMNS = ["close_time", *OHLCV_COLUMNS]


def split_candle_series(candles: DataFrame, *columns: str, lookback: int) -> Blocks:
    return split_series(
        candles.select(*CANDLE_KEY, *columns), SERIES_KEY, ["open_time"], lookback
    )


def has_invalid_prices() -> Column:
    """Return true if the low is not positive, or the open or close is outside [low, high]."""
    low = col("low_price")
    high = col("high_price")
    return (
        (low <= 0)
        | (low > least("open_price", "close_price"))
        | (high < greatest("open_price", "close_price"))
    )


def merge_tiers(
    current: DataFrame, history: DataFrame, reused: bool = False
) -> DataFrame:
    """Union both tiers, keeping the current row when a candle exists in both.

    If the result will be ``reused``, overlapping keys are computed once rather than on every scan.
    """
    history = history.select(current.columns)
    if not reused:
        return current.unionByName(history.join(current, CANDLE_KEY, "left_anti"))
    overlapping_keys = find_overlapping_keys(current, history)
    if can_broadcast(overlapping_keys):
        return current.unionByName(
            history.join(broadcast(overlapping_keys), CANDLE_KEY, "left_anti")
        )
    return current.unionByName(
        materialize(
            history.join(overlapping_keys, CANDLE_KEY, "left_anti"), **ZSTD_OPTIONS
        )
    )


def find_overlapping_keys(current: DataFrame, history: DataFrame) -> DataFrame:
    """Materialize the keys in both tiers, skipping candles newer than their series' history."""
    history_ends = history.groupBy(*SERIES_KEY).agg(
        F.max("open_time").alias("history_end")
    )
    keys = join_lookup(
        current.select(CANDLE_KEY),
        materialize(history_ends, **ZSTD_OPTIONS),
        SERIES_KEY,
        "open_time",
    )
    candidates = keys.filter(col("open_time") <= col("history_end")).select(CANDLE_KEY)
    candidates = broadcast_if_small(materialize(candidates, **ZSTD_OPTIONS))
    return materialize(
        history.select(CANDLE_KEY).join(candidates, CANDLE_KEY, "left_semi"),
        **ZSTD_OPTIONS,
    )


def compare_tiers(current: DataFrame, history: DataFrame) -> DataFrame:
    """Return the rows of ``merge_tiers`` with their source ``tier`` and a mismatch flag."""
    aliased_history = history.select(
        *CANDLE_KEY, *(col(name).alias(f"old_{name}") for name in _VALUE_COLUMNS)
    )
    tier = (
        when(isnull("old_close_time"), "current")
        .when(isnull("close_time"), "history")
        .otherwise("both")
    )
    return current.join(aliased_history, CANDLE_KEY, "full").select(
        *CANDLE_KEY,
        *(coalesce(name, f"old_{name}").alias(name) for name in _VALUE_COLUMNS),
        tier.alias("tier"),
        is_true(
            any_of(col(name) != col(f"old_{name}") for name in _VALUE_COLUMNS)
        ).alias("differs"),
    )


def reconcile_messages(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Summarize the feed messages per candle and compare the latest with the stored candle."""
    ohlcv = struct(*OHLCV_COLUMNS)
    feed_summary = messages.groupBy(*CANDLE_KEY).agg(
        count("*").alias("messages"),
        F.max("msg_id").alias("last_msg_id"),
        min_by(ohlcv, "msg_id").alias("first"),
        max_by(ohlcv, "msg_id").alias("last"),
    )
    state = (
        when(isnull("close_time"), "missing")
        .when(
            any_of(col(name) != col("last")[name] for name in PRICE_COLUMNS),
            "price_differs",
        )
        .when(col("volume") != col("last.volume"), "volume_differs")
        .otherwise("equal")
    )
    corrected = (col("first") != col("last")).alias("corrected")
    joined = feed_summary.join(stored, CANDLE_KEY, "left")
    return joined.select(
        *CANDLE_KEY, "messages", "last_msg_id", corrected, state.alias("state")
    )


def plan_resampling_steps(
    intervals: DataFrame, tick: str = "1s", base: str = "15m"
) -> DataFrame:
    """Map source to target intervals: ``tick`` to ``base``, ``base`` to its larger multiples."""
    is_base = col("interval_name") == base
    targets = intervals.select(
        when(is_base, tick).otherwise(base).alias("interval_name"),
        col("interval_id").alias("target_id"),
        col("interval_name").alias("target_name"),
        col("interval_seconds").alias("target_seconds"),
    )
    target = col("target_seconds")
    source = col("interval_seconds")
    is_larger_multiple = (target > source) & (target % source == 0)
    return targets.join(intervals, "interval_name").filter(
        ~is_base | is_larger_multiple
    )


def resample(candles: DataFrame, steps: DataFrame) -> DataFrame:
    """Aggregate candles to the target intervals from ``plan_resampling_steps``.

    A resampled candle is ``complete`` if none of its source candles is missing.
    """
    target = col("target_seconds")
    buckets = (
        candles.join(steps, "interval_id")
        .groupBy(
            "symbol_id",
            "target_id",
            "target_seconds",
            "interval_seconds",
            bucket_start("open_time", target).alias("start"),
        )
        .agg(
            min_by("open_price", "open_time").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "open_time").alias("close_price"),
            F.sum("volume").alias("volume"),
            count("*").alias("source_candles"),
        )
    )
    return buckets.select(
        "symbol_id",
        col("target_id").alias("interval_id"),
        col("start").alias("open_time"),
        add_seconds("start", target).alias("close_time"),
        *OHLCV_COLUMNS,
        "source_candles",
        (col("source_candles") * col("interval_seconds") == target).alias("complete"),
    )


def reconcile(
    resampled: DataFrame,
    stored: DataFrame,
    volume_tolerance: Fraction = Fraction(5, 1000),
) -> DataFrame:
    """Count the resampled candles per series that are missing or different in ``stored``."""
    aliased_stored = stored.select(
        *CANDLE_KEY, *(col(name).alias(f"stored_{name}") for name in OHLCV_COLUMNS)
    )
    price_differs = any_of(col(name) != col(f"stored_{name}") for name in PRICE_COLUMNS)

    # A negative volume swaps the lower and upper bounds, so check both factors for each bound.
    volume = col("volume")
    stored_volume = col("stored_volume")
    factors = (1 - volume_tolerance, 1 + volume_tolerance)
    meets_lower_bound = any_of(
        amount_at_least(stored_volume, factor, volume) for factor in factors
    )
    meets_upper_bound = any_of(
        amount_at_least(volume, 1 / factor, stored_volume) for factor in factors
    )
    volume_differs = (volume != stored_volume) & ~(
        meets_lower_bound & meets_upper_bound
    )

    compared = resampled.join(aliased_stored, CANDLE_KEY, "left").select(
        *CANDLE_KEY,
        stored_volume.isNull().alias("is_missing"),
        price_differs.alias("price_differs"),
        volume_differs.alias("volume_differs"),
    )
    differs = col("price_differs") | col("volume_differs")
    return compared.groupBy(*SERIES_KEY).agg(
        count("*").alias("built"),
        count_if("is_missing").alias("missing"),
        count_if("price_differs").alias("price_mismatches"),
        count_if("volume_differs").alias("volume_mismatches"),
        F.min(when(differs, col("open_time"))).alias("first_mismatch"),
    )


def find_gaps(candles: DataFrame, intervals: DataFrame) -> DataFrame:
    """Find gaps between consecutive candles. The input may contain duplicates."""
    blocks = split_candle_series(candles, lookback=1)
    duration = col("interval_seconds")
    gap_start = add_seconds("previous", duration)
    return (
        blocks.with_columns(previous=blocks.lag("open_time"))
        .result()
        .join(intervals, "interval_id")
        .filter(gap_start < col("open_time"))
        .select(
            *SERIES_KEY,
            gap_start.alias("gap_start"),
            col("open_time").alias("gap_end"),
            ceil(seconds_between(gap_start, "open_time") / duration).alias(
                "missing_candles"
            ),
        )
    )


def compute_structure(candles: DataFrame) -> DataFrame:
    """Compute each candle's exact body, range and wicks, and its close-to-close return."""
    blocks = split_candle_series(candles, *PRICE_COLUMNS, lookback=1)
    open_, high, low, close = (col(name) for name in PRICE_COLUMNS)
    previous_close = col("previous_close")
    change = try_divide(
        (close - previous_close).cast("double"), previous_close.cast("double")
    )
    return (
        blocks.with_columns(previous_close=blocks.lag(close))
        .result()
        .select(
            *CANDLE_KEY,
            (close - open_).alias("body"),
            (high - low).alias("price_range"),
            (high - greatest(open_, close)).alias("upper_wick"),
            (least(open_, close) - low).alias("lower_wick"),
            (100 * change).alias("return_pct"),
        )
    )


def find_breakouts(
    candles: DataFrame, period: int = 20, volume_factor: Fraction = Fraction(3, 2)
) -> DataFrame:
    """Find closes outside the previous ``period`` candles' range, ``confirmed`` by high volume."""
    input_columns = ["high_price", "low_price", "close_price", "volume"]
    blocks = split_candle_series(candles, *input_columns, lookback=period)
    lookback_window = blocks.window.rowsBetween(-period, -1)
    windowed = blocks.with_columns(
        ceiling=F.max("high_price").over(lookback_window),
        floor=F.min("low_price").over(lookback_window),
        traded=F.sum("volume").over(lookback_window),
    ).result()

    is_up = col("close_price") > col("ceiling")
    is_down = col("close_price") < col("floor")
    volume = col("volume")
    window_volume = col("traded")
    return windowed.filter((col(POSITION) > period) & (is_up | is_down)).select(
        *CANDLE_KEY,
        when(is_up, "UP").otherwise("DOWN").alias("direction"),
        when(is_up, col("ceiling")).otherwise(col("floor")).alias("broken_level"),
        try_divide(volume.cast("double") * period, window_volume.cast("double")).alias(
            "volume_ratio"
        ),
        amount_at_least(volume, volume_factor / period, window_volume).alias(
            "confirmed"
        ),
    )


def compute_move_quantiles(candles: DataFrame, accuracy: int = 4_000) -> DataFrame:
    """Compute percentiles of body and range per timeframe, as a percentage of the open.

    The estimates come from mergeable sketches and have a rank error of at most ``1 / accuracy``.
    """
    open_, high, low, close = (col(name) for name in PRICE_COLUMNS)
    probabilities = [percentile / 100 for percentile in PERCENTILES]

    def estimate_percentiles(move: Column) -> Column:
        move_pct = 100 * move.cast("double") / open_.cast("double")
        values = percentile_approx(move_pct, probabilities, accuracy)
        return map_from_arrays(lit(list(PERCENTILES)), values)

    return (
        candles.filter(open_ > 0)
        .groupBy("interval_id")
        .agg(
            count("*").alias("candles"),
            estimate_percentiles(close - open_).alias("body"),
            estimate_percentiles(high - low).alias("range"),
        )
        .unpivot(["interval_id", "candles"], ["body", "range"], "measure", "estimates")
        .select("*", explode("estimates").alias("percentile", "estimate"))
        .select("interval_id", "measure", "percentile", "candles", "estimate")
    )
