"""Jobs that build the sentiment layers (article, coin, weighted, window) and report on them.

Each layer is a separate table, so a window can be traced to its articles and recomputed when
weights change. Reports read these tables when they exist in the warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickwork.functions.times import timestamp_literal
from wickwork.keys import CANDLE_KEY
from wickwork.operators import sentiment
from wickwork.plans import layers
from wickwork.plans.common import interval_scope, read_articles, read_trades
from wickwork.sources import tables
from wickwork.sources.literal import create_literal_df
from wickwork.sources.spans import Scope
from wickwork.sources.warehouse import Warehouse


def map_news_coins(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Store and return the mapping from articles to the coins mentioned in their titles."""
    store = Warehouse(spark, source, warehouse)
    layers.update_coins(store)
    return store.read(tables.ARTICLE_COINS)


def weight_news_sentiment(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Store each article's sentiment per coin, weighted by source, relevance and topic."""
    store = Warehouse(spark, source, warehouse)
    layers.update_sentiment(store)
    return store.read(tables.WEIGHTED_SENTIMENT).drop("tag")


def aggregate_news_sentiment(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Update all sentiment layers and return one score per coin and two-hour window."""
    store = Warehouse(spark, source, warehouse)
    layers.update_sentiment(store)
    return store.read(tables.SENTIMENT_WINDOWS)


def reweight_topics(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    weights: dict[str, float],
    since: str,
) -> DataFrame:
    """Apply new topic weights to articles published at or after ``since`` and return all windows.

    The weights are persisted, also apply to articles loaded later, and override the dictionary and
    any earlier reweighting of that period. ``reweighted`` counts the affected articles per window.
    """
    store = Warehouse(spark, source, warehouse).kept()
    layers.update_sentiment(store)
    weights = {tag.strip(" ").lower(): float(weight) for tag, weight in weights.items()}
    weights_df = create_literal_df(
        spark, list(weights.items()), "tag string, tag_weight double"
    )

    def build_reweight_filter(time_column: str) -> Scope:
        return lambda df: df.filter(
            col("tag").isin(*weights) & (col(time_column) >= timestamp_literal(since))
        )

    weights_df = weights_df.withColumn("since", timestamp_literal(since))
    store.table(tables.TOPIC_WEIGHTS).reconcile(
        weights_df, build_reweight_filter("since")
    )
    layers.update_sentiment(store)
    reweighted_df = store.read(
        tables.WEIGHTED_SENTIMENT, build_reweight_filter("event_time")
    )
    return sentiment.with_count(
        store.read(tables.SENTIMENT_WINDOWS), reweighted_df, "reweighted"
    )


def apply_dictionary_edits(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    symbols: DataFrame | None = None,
    terms: DataFrame | None = None,
) -> DataFrame:
    """Propagate alias and term edits to all layers and return each window's old and new values.

    ``symbols`` and ``terms`` are rows to upsert into the warehouse's dictionaries. Omit them if
    the dictionaries were edited in the source folder.
    """
    store = Warehouse(spark, source, warehouse).kept()
    windows_table = layers.get_or_create_windows_table(store)

    def read_snapshot(prefix: str) -> DataFrame:
        metric_exprs = (
            f"news_count AS {prefix}_count",
            f"sentiment_weighted AS {prefix}_sentiment",
        )
        return windows_table.read().selectExpr(*sentiment.WINDOW_KEY, *metric_exprs)

    before_df = read_snapshot("old")
    for spec, edits_df in ((tables.SYMBOLS, symbols), (tables.TERMS, terms)):
        if edits_df is not None:
            store.table(spec).upsert(edits_df)
    layers.update_sentiment(store)
    comparison_df = before_df.join(read_snapshot("new"), sentiment.WINDOW_KEY, "full")
    return comparison_df.fillna(0, ["old_count", "new_count"])


def trace_sentiment(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Trace each stored sentiment window back to its source articles."""
    store = Warehouse(spark, source, warehouse)
    windows_df = layers.get_or_create_windows_table(store).read()
    return sentiment.trace(
        windows_df, store.read(tables.WEIGHTED_SENTIMENT), read_articles(store)
    )


def candles_with_sentiment(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Join each candle to the latest completed sentiment window as of its close time."""
    store = Warehouse(spark, source, warehouse)
    candles_df = store.read(tables.CANDLES)
    windows_df = layers.get_sentiment_windows(store)
    return sentiment.with_sentiment(candles_df, windows_df, "close_time").select(
        *CANDLE_KEY, "window_end", "news_count", "sentiment_weighted"
    )


def sentiment_vs_returns(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    interval: str = "2h",
    leads: Sequence[int] = (1, 3, 6, 12),
) -> DataFrame:
    """Correlate each coin's sentiment with its forward returns, ``leads`` candles ahead."""
    store = Warehouse(spark, source, warehouse)
    candles_df = store.read(tables.CANDLES, interval_scope(store, [interval]))
    return sentiment.return_correlations(
        candles_df, layers.get_sentiment_windows(store), leads
    )


def news_price_reaction(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    hours: Sequence[int] = (2, 6, 24),
) -> DataFrame:
    """Measure the change in hourly close prices after news, by topic and tone."""
    store = Warehouse(spark, source, warehouse)
    candles_df = store.read(tables.CANDLES, interval_scope(store, ["1h"]))
    return sentiment.price_reactions(
        layers.get_weighted_sentiment(store), candles_df, hours
    )


def performance_by_sentiment(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute trade performance by whether news sentiment was aligned, opposed or absent."""
    store = Warehouse(spark, source, warehouse)
    return sentiment.performance_by_stance(
        read_trades(store), layers.get_sentiment_windows(store)
    )
