"""Threshold-based market regime classification, and signal and trade analysis by regime."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from wickwork.functions.columns import above, all_present, at_least, below, is_true
from wickwork.keys import SERIES_KEY
from wickwork.operators.blocks import running_max, running_sum, split_series
from wickwork.operators.features import LookbackFeature, compute_feature_blocks
from wickwork.operators.indicators import join_features_at_signals
from wickwork.operators.trades import summary
from wickwork.sources.folders import materialize

TRENDING_ADX_THRESHOLD = 20
WIDE_BANDS_THRESHOLD = 0.03
RADAR_PERIOD = 50
FLAT_WIDTH_RANGE = 1e-12

REGIME_FEATURES = ("adx14", "plus_di14", "minus_di14", "bb_width")
LEVEL_INDICATORS = ("RSI14", "ADX14", "BB_WIDTH")


def regime(adx: str, plus_di: str, minus_di: str, bb_width: str) -> Column:
    """Return a ``trend``/``volatility`` struct, or null if ADX or band width is null."""
    trend = (
        when(below(adx, TRENDING_ADX_THRESHOLD), "RANGE")
        .when(above(plus_di, minus_di), "UP")
        .otherwise("DOWN")
    )
    volatility = when(at_least(bb_width, WIDE_BANDS_THRESHOLD), "HIGH").otherwise("LOW")
    regime_struct = struct(trend.alias("trend"), volatility.alias("volatility"))
    return when(all_present([adx, bb_width]), regime_struct)


def find_regime_runs(candles: DataFrame) -> DataFrame:
    """Find runs of consecutive candles in the same regime. A time gap does not end a run."""
    lagged_features = [LookbackFeature(name, 1) for name in REGIME_FEATURES]
    current = regime(*REGIME_FEATURES)
    previous = regime(*map(str, lagged_features))
    blocks = compute_feature_blocks(
        candles, [*REGIME_FEATURES, *lagged_features], keep=["close_time"]
    ).narrowed(
        "close_time",
        current.alias("regime"),
        (~is_true(current == previous)).alias("is_start"),
    )
    run_start = running_max(when(col("is_start"), col("open_time")))
    return (
        blocks.with_running(spell_start=run_start)
        .result()
        .filter(isnotnull("regime"))
        .groupBy(*SERIES_KEY, "spell_start", "regime.trend", "regime.volatility")
        .agg(
            max_by("close_time", "open_time").alias("spell_end"),
            count("*").alias("candles"),
        )
        .select(
            *SERIES_KEY, "spell_start", "spell_end", "trend", "volatility", "candles"
        )
    )


def compute_radar_scores(signals: DataFrame, candles: DataFrame) -> DataFrame:
    """Score trend strength, volatility and momentum alignment from 0 to 1 at each signal."""
    prior_min, prior_max = (
        LookbackFeature("bb_width", RADAR_PERIOD - 1, stat) for stat in ("min", "max")
    )
    width = col("bb_width")
    min_width = least(width, prior_min.name)
    max_width = greatest(width, prior_max.name)
    has_range = isnotnull(prior_min.name) & (max_width - min_width >= FLAT_WIDTH_RANGE)
    bullish_conditions = [
        above("rsi14", 50),
        above("macd", "macd_signal"),
        above("ema20", "ema50"),
    ]
    alignment = sum(cond.cast("int") for cond in bullish_conditions) / len(
        bullish_conditions
    )

    features = ["adx14", "rsi14", "macd", "macd_signal", "ema20", "ema50", "bb_width"]
    return join_features_at_signals(
        signals, candles, [*features, prior_min, prior_max], how="inner"
    ).select(
        "prediction_id",
        (col("adx14") / 100).alias("trend_strength"),
        when(has_range, (width - min_width) / (max_width - min_width)).alias(
            "volatility"
        ),
        alignment.alias("momentum_alignment"),
    )


def performance_by_regime(trades: DataFrame, candles: DataFrame) -> DataFrame:
    """Aggregate trade performance by the market regime at signal time."""
    labels = [
        coalesce(col("regime")[name], lit("UNKNOWN")).alias(name)
        for name in ("trend", "volatility")
    ]
    return (
        join_features_at_signals(trades, candles, REGIME_FEATURES)
        .withColumn("regime", regime(*REGIME_FEATURES))
        .groupBy("interval_id", "signal_type", *labels)
        .agg(*summary())
    )


def performance_by_decile(trades: DataFrame, candles: DataFrame) -> DataFrame:
    """Aggregate trade performance by exact indicator decile at signal time; ties share a decile."""
    group_keys = ["indicator", "signal_type"]
    rounded_values = [F.round(name.lower(), 8).alias(name) for name in LEVEL_INDICATORS]
    stats_by_value = materialize(
        join_features_at_signals(
            trades, candles, [name.lower() for name in LEVEL_INDICATORS], how="inner"
        )
        .unpivot(
            ["signal_type", "won", "pnl_pct"], rounded_values, "indicator", "value"
        )
        .filter(isnotnull("value"))
        .groupBy(*group_keys, "value")
        .agg(
            count("*").alias("trades"),
            count_if("won").alias("wins"),
            F.sum("pnl_pct").alias("profit"),
        )
    )
    ranked = split_series(stats_by_value, group_keys, ["value"]).with_running(
        so_far=running_sum("trades")
    )
    totals = stats_by_value.groupBy(*group_keys).agg(F.sum("trades").alias("total"))
    decile = expr("CAST(1 + 10 * (so_far - trades) DIV total AS INT)")
    return (
        ranked.result()
        .join(broadcast(totals), group_keys)
        .groupBy(*group_keys, decile.alias("decile"))
        .agg(
            F.sum("trades").alias("trades"),
            F.sum("wins").alias("wins"),
            (F.sum("wins") / F.sum("trades")).alias("win_rate"),
            (F.sum("profit") / F.sum("trades")).alias("expectancy"),
        )
    )
