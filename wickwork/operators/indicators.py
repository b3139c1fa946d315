"""The indicator catalogue, and the market conditions derived from the indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, when

from wickwork.functions.columns import above, add_amounts, below, is_true
from wickwork.keys import CANDLE_KEY, SERIES_KEY, SIGNAL_TIME_KEY
from wickwork.operators.blocks import POSITION, RunningAggregate, running_max
from wickwork.operators.candles import split_candle_series
from wickwork.operators.features import (
    Derivation,
    Feature,
    LookbackFeature,
    compute_features,
    compute_feature_blocks,
)
from wickwork.operators.rows import first_per_key

# The stored indicators by family. Their column names are the same names in lowercase.
FAMILIES = {
    "moving_average": ("SMA14", "EMA9", "EMA20", "EMA21", "EMA50", "EMA200"),
    "momentum": ("RSI14", "STOCH_RSI", "MACD", "MACD_SIGNAL", "MACD_HIST"),
    "volatility": ("ATR14", "BB_UP14", "BB_DOWN14", "BB_WIDTH"),
    "trend_strength": ("ADX14", "PLUS_DI14", "MINUS_DI14"),
    "volume": ("OBV",),
    "price": ("PRICE",),
}
FAMILY_BY_INDICATOR = {
    name: family for family, names in FAMILIES.items() for name in names
}
NAMES = tuple(FAMILY_BY_INDICATOR)

SQUEEZE_PERIOD = 20
PRIOR_MIN_BB_WIDTH = LookbackFeature("bb_width", SQUEEZE_PERIOD, "min")


def to_long(
    wide: DataFrame, names: Sequence[str] = NAMES, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per candle and indicator, dropping null values."""
    id_columns = [*CANDLE_KEY, "close_time", *keep]
    value_columns = [col(name.lower()).alias(name) for name in names]
    long = wide.unpivot(id_columns, value_columns, "indicator", "indicator_value")
    return long.filter(isnotnull("indicator_value"))


def to_wide(long: DataFrame, names: Sequence[str] = NAMES) -> DataFrame:
    """Pivot stored indicator rows to one column per indicator."""
    indicator = col("indicator")
    value = col("indicator_value")
    # Unlike ``pivot``, conditional aggregation combines a candle's rows before the shuffle.
    columns = (
        F.max(when(indicator == name, value)).alias(name.lower()) for name in names
    )
    close_time = F.max("close_time").alias("close_time")
    return (
        long.filter(indicator.isin(*names))
        .groupBy(*CANDLE_KEY)
        .agg(close_time, *columns)
    )


def _build_indicator_rows(wide: DataFrame, *passed_on: str) -> DataFrame:
    """Unpivot, populating passthrough columns only on the price row, which every candle has."""
    is_price = col("indicator") == "PRICE"
    long = to_long(wide, keep=passed_on)
    return long.withColumns({name: when(is_price, col(name)) for name in passed_on})


INDICATOR_ROWS = Derivation(
    [name.lower() for name in NAMES],
    ["close_time"],
    _build_indicator_rows,
    held_as={"price": "indicator_value"},
)


def join_features_at_signals(
    signals: DataFrame,
    candles: DataFrame,
    features: Sequence[Feature],
    keep: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Join each signal to the features of the latest-opening candle that closed at signal time."""
    signal_candles = (
        compute_features(candles, features, ["close_time", *keep])
        .withColumnRenamed("close_time", "signal_time")
        .join(signals, SIGNAL_TIME_KEY, "left_semi")
    )
    latest_candles = first_per_key(signal_candles, SIGNAL_TIME_KEY, desc("open_time"))
    return signals.join(
        latest_candles.drop("open_time", POSITION), SIGNAL_TIME_KEY, how
    )


def is_squeezed() -> Column:
    """Return true if the band width is below its prior minimum. Requires ``PRIOR_MIN_BB_WIDTH``."""
    return is_true(below("bb_width", PRIOR_MIN_BB_WIDTH.name))


def detect_squeezes(candles: DataFrame) -> DataFrame:
    """Flag Bollinger Band squeezes and expansions, and count the candles since the last squeeze."""
    prior_mean_width = LookbackFeature("bb_width", SQUEEZE_PERIOD, "mean")
    blocks = compute_feature_blocks(
        candles, ["bb_width", PRIOR_MIN_BB_WIDTH, prior_mean_width]
    ).narrowed(
        POSITION,
        is_squeezed().alias("squeeze"),
        is_true(above("bb_width", prior_mean_width.name)).alias("expanding"),
    )
    blocks = blocks.with_running(
        latest=running_max(when(col("squeeze"), col(POSITION)))
    )
    candles_since_squeeze = col(POSITION) - col("latest")
    return blocks.result().select(
        *CANDLE_KEY,
        "squeeze",
        "expanding",
        candles_since_squeeze.alias("candles_since_squeeze"),
    )


def detect_volume_divergence(candles: DataFrame, period: int = 14) -> DataFrame:
    """Compute exact on-balance volume and detect divergence from the price over ``period``."""
    blocks = split_candle_series(candles, "close_price", "volume", lookback=period)
    close = col("close_price")
    previous_close = blocks.lag("close_price")
    volume = col("volume")
    blocks = blocks.with_columns(
        flow=when(close > previous_close, volume)
        .when(close < previous_close, -volume)
        .otherwise(0),
        rise=close - blocks.lag(close, period),
    )
    price_change = col("rise")
    obv_change = F.sum("flow").over(blocks.window.rowsBetween(1 - period, 0))
    blocks = blocks.with_columns(inflow=obv_change).with_running(
        obv=RunningAggregate(F.sum, add_amounts, "flow")
    )
    divergence = (
        when((price_change > 0) & (col("inflow") < 0), "BEARISH")
        .when((price_change < 0) & (col("inflow") > 0), "BULLISH")
        .when(price_change.isNotNull(), "NONE")
    )
    return blocks.result().select(*CANDLE_KEY, "obv", divergence.alias("divergence"))


def fit_trend_lines(candles: DataFrame, num_stddevs: float = 2) -> DataFrame:
    """Fit a rolling linear regression to the close and flag overbought or oversold candles."""
    residual = col("excess")
    threshold = num_stddevs * col("sigma")
    zone = when(residual > threshold, "OVERBOUGHT").when(
        -residual > threshold, "OVERSOLD"
    )
    return (
        compute_features(candles, ["price", "slope", "excess", "sigma", "r2"])
        .filter(isnotnull("slope"))
        .select(
            *SERIES_KEY,
            "open_time",
            "slope",
            (col("price") - residual).alias("fitted"),
            "sigma",
            "r2",
            zone.otherwise("NEUTRAL").alias("zone"),
        )
    )
