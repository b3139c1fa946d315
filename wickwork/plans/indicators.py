"""Technical indicator jobs: per-family reports and the stored indicator table.

Periods are counted in existing candles from the start of each series; gaps are not filled. Values
are null during an indicator's warm-up period.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    desc,
    expr,
    lit,
    signum,
    sort_array,
    transform,
)

from wickwork.functions.columns import is_true
from wickwork.keys import OHLCV_COLUMNS, CANDLE_KEY, SERIES_KEY
from wickwork.operators import indicators, sentiment
from wickwork.operators.blocks import estimate_task_count
from wickwork.operators.features import compute_features
from wickwork.operators.rows import join_lookup, top_per_key, union_all
from wickwork.operators.rules import load_rules
from wickwork.plans import derived, ingest, layers, signals
from wickwork.plans.common import with_names
from wickwork.sources import tables
from wickwork.sources.folders import materialize, scratch_scope, session_settings
from wickwork.sources.literal import create_literal_df
from wickwork.sources.tiers import CandleSet
from wickwork.sources.warehouse import Warehouse

EXPORT_PRECISION, EXPORT_SCALE = 18, 8


def moving_averages(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the simple and exponential moving averages of the close price."""
    names = [name.lower() for name in indicators.FAMILIES["moving_average"]]
    return _build_indicator_report(Warehouse(spark, source, warehouse), *names)


def rsi_and_stoch_rsi(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the relative strength index (RSI) and the stochastic RSI."""
    return _build_indicator_report(
        Warehouse(spark, source, warehouse), "rsi14", "stoch_rsi"
    )


def macd_lines(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the MACD line, signal line and histogram."""
    return _build_indicator_report(
        Warehouse(spark, source, warehouse), "macd", "macd_signal", "macd_hist"
    )


def atr_and_adx(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the average true range (ATR), +DI, -DI and the average directional index (ADX)."""
    return _build_indicator_report(
        Warehouse(spark, source, warehouse), "atr14", "plus_di14", "minus_di14", "adx14"
    )


def bollinger_bands(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute Bollinger Bands (14 periods, 2 standard deviations) and their width relative to the mean."""
    return _build_indicator_report(
        Warehouse(spark, source, warehouse), "bb_up14", "bb_down14", "bb_width"
    )


def obv_divergence(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute on-balance volume (OBV) and flag price-volume divergences."""
    return indicators.detect_volume_divergence(
        Warehouse(spark, source, warehouse).read(tables.CANDLES)
    )


def volatility_squeezes(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Flag band squeezes and expansions for each candle, and report the age of the last squeeze."""
    return indicators.detect_squeezes(
        Warehouse(spark, source, warehouse).read(tables.CANDLES)
    )


def price_regression(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Fit a trend line to the last 50 closes and flag overbought and oversold candles."""
    return indicators.fit_trend_lines(
        Warehouse(spark, source, warehouse).read(tables.CANDLES)
    )


def market_snapshot(
    spark: SparkSession, source: str, warehouse: str | None = None, newest: int = 3
) -> DataFrame:
    """Return the latest candles per series with symbol and interval names and the main indicators."""
    store = Warehouse(spark, source, warehouse)
    indicator_columns = ["ema20", "ema200", "rsi14", "atr14", "adx14"]
    features = compute_features(
        store.read(tables.CANDLES), indicator_columns, keep=["close_price"]
    )
    latest = top_per_key(features, SERIES_KEY, [desc("open_time")], newest, "recency")
    return with_names(store, latest).select(
        *SERIES_KEY,
        "recency",
        "symbol_name",
        "interval_name",
        "open_time",
        "close_price",
        *indicator_columns,
    )


def compute_indicators(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Store all indicators for every candle in long format and return the table."""
    store = Warehouse(spark, source, warehouse)
    derived.update(CandleSet(store), [indicator_product(store)])
    return store.read(tables.INDICATORS)


def build_feature_table(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write the feature table: each candle's indicators, fired rules and sentiment as of its close.

    Existing input tables are read without being refreshed. Only missing tables are computed first.
    """
    store = Warehouse(spark, source, warehouse)
    candles = CandleSet(store)
    products = [indicator_product(store), signals.rule_value_product(candles)]
    derived.update(
        candles, [product for product in products if product.table.is_blank()]
    )

    names = [name.upper() for name in tables.MAIN_INDICATORS]
    wide_df = indicators.to_wide(store.read(tables.INDICATORS), names).drop(
        "close_time"
    )
    # Join sentiment while the rows are narrow, so the indicators are shuffled only once.
    df = store.read(tables.CANDLES)
    windows = layers.get_or_create_windows_table(store).read()
    with session_settings(spark, _small_task_settings(df)):
        df = sentiment.with_sentiment(df, windows, "close_time")
        df = df.join(_collect_fired_codes(store), CANDLE_KEY, "left").join(
            wide_df, CANDLE_KEY, "left"
        )
        store.table(tables.FEATURES).overwrite(
            df.fillna({"fired_codes": ""}), regroup=False
        )
    return store.read(tables.FEATURES)


def candles_with_indicators(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    family: str = "volatility",
) -> DataFrame:
    """Return each candle's OHLCV values with one indicator family, for charting."""
    candles = Warehouse(spark, source, warehouse).read(tables.CANDLES)
    names = [name.lower() for name in indicators.FAMILIES[family]]
    candle_columns = ["close_time", *OHLCV_COLUMNS]
    return compute_features(candles, names, candle_columns).select(
        *CANDLE_KEY, *candle_columns, *names
    )


def refresh_indicators(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the feed and update the indicator table; return the values affected by ingested candles.

    Each series is affected from its earliest ingested candle onward. ``is_new`` flags ingested candles.
    """
    store = Warehouse(spark, source, warehouse).kept()
    candles = CandleSet(store)
    product = indicator_product(store)
    derived.update(candles, [product])
    # Affected values are written after the candle is ingested, so earlier loads need not be scanned.
    if not candles.current.live_loads():
        product.table.set_note("unfed", version=product.table.version)
    ingest.load_feed_incrementally(store)
    derived.update(candles, [product])
    values = product.table.current_since(product.table.note("unfed").get("version"))
    return _find_affected_values(
        values, candles.current.added(), candles.current.original()
    )


def export_indicator_families(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Export the indicators as fixed-point decimals, partitioned by family; return export counts.

    Values that overflow the type, as on-balance volume can, are quarantined rather than clipped.
    """
    store = Warehouse(spark, source, warehouse)
    export_table = store.table(tables.INDICATOR_EXPORT)
    overflow_table = store.table(tables.INDICATOR_OVERFLOW)
    families = {
        family: names
        for family, names in indicators.FAMILIES.items()
        if family != "price"
    }
    columns = [name.lower() for names in families.values() for name in names]

    def unpivot_by_family(wide_df: DataFrame) -> DataFrame:
        return union_all(
            indicators.to_long(wide_df, names).withColumn("family", lit(family))
            for family, names in families.items()
        )

    value = col("indicator_value")
    with scratch_scope():
        wide_df = materialize(
            compute_features(store.read(tables.CANDLES), columns, ["close_time"])
        )
        overflow_table.overwrite(unpivot_by_family(wide_df).filter(_overflows(value)))
        valid_df = unpivot_by_family(wide_df).filter(~_overflows(value))
        export_table.overwrite(
            valid_df.withColumn("indicator_value", _to_fixed_point(value))
        )

    group_keys = ["symbol_id", "indicator"]
    is_zero = col("is_zero")
    family_map = create_map(
        *map(lit, chain.from_iterable(indicators.FAMILY_BY_INDICATOR.items()))
    )
    exported = export_table.read().select(*group_keys, (value == 0).alias("is_zero"))
    return (
        exported.unionByName(
            overflow_table.read().select(group_keys), allowMissingColumns=True
        )
        .groupBy(*group_keys)
        .agg(
            family_map[col("indicator")].alias("family"),
            count(is_zero).alias("exported"),
            count_if(is_zero).alias("zeros"),
            count_if(is_zero.isNull()).alias("overflowed"),
        )
    )


def indicator_product(store: Warehouse) -> derived.Product:
    return derived.Product(store.table(tables.INDICATORS), indicators.INDICATOR_ROWS)


def _small_task_settings(candles: DataFrame) -> dict[str, str]:
    """Return Spark settings that keep partitions small enough to aggregate in memory."""
    spark = candles.sparkSession
    partitions_key = "spark.sql.shuffle.partitions"
    num_partitions = max(
        int(spark.conf.get(partitions_key)), estimate_task_count(spark, candles.count())
    )
    # A stored rule value takes less than a byte, so even a small file holds millions of rows.
    return {
        partitions_key: str(num_partitions),
        "spark.sql.files.maxPartitionBytes": "8m",
    }


def _collect_fired_codes(store: Warehouse) -> DataFrame:
    """Aggregate the codes of the fired rules per candle, shuffling integer ranks instead of strings."""
    rules = load_rules(store.read(tables.RULES))
    ranks = [(rule.metric_id, rank) for rank, rule in enumerate(rules)]
    ranks = create_literal_df(store.spark, ranks, "metric_id bigint, rank smallint")
    codes = lit([rule.metric_code for rule in rules]).cast("array<string>")
    fired_codes = transform(sort_array(collect_list("rank")), lambda rank: codes[rank])
    return (
        store.read(tables.METRIC_VALUES)
        .filter(col("metric_value") == 1)
        .join(broadcast(ranks), "metric_id")
        .groupBy(*CANDLE_KEY)
        .agg(array_join(fired_codes, ",").alias("fired_codes"))
    )


def _build_indicator_report(store: Warehouse, *names: str) -> DataFrame:
    return compute_features(store.read(tables.CANDLES), names).select(
        *CANDLE_KEY, *names
    )


def _find_affected_values(
    values: DataFrame, new_candles: DataFrame, existing_candles: DataFrame
) -> DataFrame:
    # Most new candles come after the end of their series. Only the few that backfill a gap need a
    # lookup by key, which avoids shuffling the indicator rows.
    max_open_times = existing_candles.groupBy(*SERIES_KEY).agg(
        F.max("open_time").alias("stored_until")
    )
    changes = materialize(
        derived.first_changes(new_candles).join(max_open_times, SERIES_KEY, "left")
    )
    in_existing_range = is_true(col("open_time") <= col("stored_until"))
    backfills = join_lookup(new_candles, changes, SERIES_KEY, "open_time").filter(
        in_existing_range
    )
    backfills = materialize(backfills.select(*CANDLE_KEY, lit(True).alias("fills_gap")))
    return (
        join_lookup(values, changes, SERIES_KEY, "open_time")
        .filter(derived.is_affected())
        .join(backfills, CANDLE_KEY, "left")
        .withColumn("is_new", coalesce("fills_gap", ~in_existing_range))
        .select(*CANDLE_KEY, "indicator", "indicator_value", "is_new")
    )


def _overflows(value: Column) -> Column:
    return F.abs(value) >= 10.0 ** (EXPORT_PRECISION - EXPORT_SCALE)


def _to_fixed_point(value: Column) -> Column:
    """Round half away from zero using integers; casting a double to decimal goes through a string."""
    scale_factor = 10**EXPORT_SCALE
    integer_part = value.cast("long")
    unscaled_value = integer_part * scale_factor + (
        (value - integer_part) * scale_factor + signum(value) / 2
    ).cast("long")
    return unscaled_value.cast(f"decimal({EXPORT_PRECISION},0)") * expr(
        f"1E-{EXPORT_SCALE}BD"
    )
