"""Streaming job that maintains windowed sentiment aggregates per coin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wickwork.operators import news
from wickwork.operators.rows import first_per_key
from wickwork.plans import layers
from wickwork.sources import tables
from wickwork.sources.folders import materialize
from wickwork.sources.warehouse import Warehouse
from wickwork.streaming.runtime import (
    DEFAULT_NUM_BATCHES,
    Replay,
    create_foreach_batch_writer,
)


def update_sentiment(articles: DataFrame, store: Warehouse) -> DataStreamWriter:
    """Compute weighted sentiment for incoming articles and upsert their windows, however late.

    Windows are recomputed from the weighted table rather than incremented, to avoid double counting.
    """
    mentions_table = store.table(tables.ARTICLE_COINS)
    weighted_table = store.table(tables.WEIGHTED_SENTIMENT)

    def process_batch(batch_df: DataFrame) -> None:
        articles_df = batch_df.withColumnRenamed("id", "news_id")
        mentions_df = materialize(
            news.map_coins(articles_df, store.read(tables.SYMBOLS))
        )
        weighted_df = materialize(
            first_per_key(
                layers.weigh(store, articles_df, mentions_df), weighted_table.spec.key
            )
        )
        mentions_table.append_new(mentions_df, materialized=True)
        weighted_table.append_new(weighted_df, materialized=True)
        layers.recompute_windows(store, weighted_df)

    return create_foreach_batch_writer(
        articles, store, "update_sentiment", process_batch
    )


def stream_news_sentiment(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the articles in crawl order and return the updated sentiment windows."""
    store = Warehouse(spark, source, warehouse)
    Replay(store, update_sentiment, tables.ARTICLES, "id").run(batches)
    return store.read(tables.SENTIMENT_WINDOWS)
