"""Streaming jobs that ingest, monitor, snapshot, resample and reconcile the raw candle feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, window
from pyspark.sql.streaming import DataStreamWriter

from wickwork.functions.times import HOUR, bucket_start, add_seconds
from wickwork.keys import OHLCV_COLUMNS, CANDLE_KEY, SERIES_KEY
from wickwork.operators import candles
from wickwork.plans import ingest
from wickwork.plans.common import interval_scope
from wickwork.sources import feed, tables
from wickwork.sources.folders import materialize
from wickwork.sources.spans import Spans
from wickwork.sources.warehouse import Warehouse
from wickwork.streaming.runtime import (
    DEFAULT_NUM_BATCHES,
    Replay,
    create_foreach_batch_writer,
)


def load_candles(messages: DataFrame, store: Warehouse) -> DataStreamWriter:
    """Append closed candles to the candle table and quarantine invalid messages."""
    return create_foreach_batch_writer(
        messages,
        store,
        "load_candles",
        lambda batch_df: ingest.load_feed(store, batch_df),
    )


def count_verdicts(
    messages: DataFrame, store: Warehouse, delay: str = "1 day"
) -> DataStreamWriter:
    """Maintain distinct message counts per hour and verdict, for feed quality alerts.

    Uses the broker timestamp rather than candle time so that a watermark can bound the state.
    ``delay`` is how long after its first delivery a message may still arrive.
    """
    watermarked_df = messages.withWatermark("received_at", delay)
    deduplicated_df = watermarked_df.dropDuplicates(["msg_id", "received_at"])
    counts_df = (
        ingest.decode(store, deduplicated_df)
        .groupBy(window("received_at", "1 hour"), "verdict")
        .agg(count("*").alias("messages"))
        .withColumn("hour_start", col("window.start"))
    )
    upsert = store.table(tables.FEED_VERDICTS).upsert
    return create_foreach_batch_writer(
        counts_df, store, "count_verdicts", upsert
    ).outputMode("update")


def track_newest_candles(messages: DataFrame, store: Warehouse) -> DataStreamWriter:
    """Upsert the latest candle per series, preferring a closed version over an in-progress one."""
    order_cols = ["open_time", "closed", "msg_id"]
    latest_df = (
        ingest.decode(store, messages)
        .filter(~feed.is_rejected())
        .groupBy(*SERIES_KEY)
        .agg(F.max(struct(*order_cols, *OHLCV_COLUMNS)).alias("newest"))
        .select(*SERIES_KEY, "newest.*")
    )
    upsert = store.table(tables.LATEST_CANDLES).upsert
    return create_foreach_batch_writer(
        latest_df, store, "track_newest_candles", upsert
    ).outputMode("update")


def resample_candles(
    messages: DataFrame,
    store: Warehouse,
    interval: str = "15m",
    target_seconds: int = 2 * HOUR,
) -> DataStreamWriter:
    """Append each resampled candle once, in the micro-batch that completes its time bucket."""
    staging_table = store.table(tables.RESAMPLE_PARTS)
    resampled_table = store.table(tables.RESAMPLED_CANDLES)
    interval_filter = interval_scope(store, [interval])
    interval_mapping_df = store.read(tables.INTERVALS, interval_filter).withColumns(
        {"target_id": lit(None).cast("long"), "target_seconds": lit(target_seconds)}
    )
    join_keys = ["symbol_id", "bucket"]

    def with_bucket(df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", bucket_start("open_time", target_seconds))

    def process_batch(batch_df: DataFrame) -> None:
        accepted_df = materialize(
            with_bucket(feed.accepted(interval_filter(ingest.decode(store, batch_df))))
        )
        staging_table.append_new(accepted_df, materialized=True, first_by="msg_id")
        spans = Spans(accepted_df, "bucket", add_seconds("bucket", target_seconds))
        affected_df = with_bucket(staging_table.read(spans.of("open_time"))).join(
            accepted_df, join_keys, "left_semi"
        )
        resampled_table.append_new(
            candles.resample(affected_df, interval_mapping_df).filter("complete")
        )

    return create_foreach_batch_writer(
        messages, store, "resample_candles", process_batch
    )


def check_candles(messages: DataFrame, store: Warehouse) -> DataStreamWriter:
    """Maintain a report of whether each feed candle is stored and matches its latest message.

    Report rows are recomputed from a deduplicated message table to avoid double counting.
    """
    message_table = store.table(tables.REPLAYED_MESSAGES)
    report_table = store.table(tables.FEED_RECONCILIATION)

    def process_batch(batch_df: DataFrame) -> None:
        accepted_df = materialize(
            feed.accepted(ingest.decode(store, batch_df)).select(
                *message_table.spec.types
            )
        )
        message_table.append_new(accepted_df, materialized=True, first_by="msg_id")
        range_filter = Spans(accepted_df, "open_time").of("open_time")

        def filter_to_batch_keys(df: DataFrame) -> DataFrame:
            return range_filter(df).join(accepted_df, CANDLE_KEY, "left_semi")

        tier_dfs = (
            store.read(spec, filter_to_batch_keys)
            for spec in (tables.CANDLES, tables.CANDLE_HISTORY)
        )
        report_table.upsert(
            candles.reconcile_messages(
                message_table.read(filter_to_batch_keys), candles.merge_tiers(*tier_dfs)
            )
        )

    return create_foreach_batch_writer(messages, store, "check_candles", process_batch)


def reconcile_feed_replay(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    from_msg_id: int = -(2**63),
    to_msg_id: int = 2**63 - 1,
    batch_messages: int | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay a feed range against both candle tiers and return the full reconciliation report.

    Each micro-batch has at most ``batch_messages`` distinct messages. No candle table is modified.
    """
    store = Warehouse(spark, source, warehouse)
    in_range = col("msg_id").between(from_msg_id, to_msg_id)
    replay = Replay(
        store, check_candles, tables.FEED, "msg_id", lambda df: df.filter(in_range)
    )
    replay.run(batches, batch_messages)
    return store.read(tables.FEED_RECONCILIATION)


def stream_load_klines(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the stored feed into the candle table and return the added candles."""
    store = Warehouse(spark, source, warehouse)
    Replay(store, load_candles, tables.FEED, "msg_id").run(batches)
    return (
        store.table(tables.CANDLES)
        .added()
        .select(*CANDLE_KEY, "close_time", *OHLCV_COLUMNS)
    )


def stream_feed_verdicts(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the stored feed in arrival order and return hourly message counts per verdict."""
    store = Warehouse(spark, source, warehouse)
    Replay(store, count_verdicts, tables.FEED, "received_at").run(batches)
    return store.read(tables.FEED_VERDICTS)


def stream_live_candles(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the stored feed to update and return the table of latest candles per series."""
    store = Warehouse(spark, source, warehouse)
    Replay(store, track_newest_candles, tables.FEED, "msg_id").run(batches)
    return store.read(tables.LATEST_CANDLES)


def stream_resample_klines(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the stored feed and return two-hour candles that have all eight 15-minute inputs."""
    store = Warehouse(spark, source, warehouse)
    Replay(store, resample_candles, tables.FEED, "msg_id").run(batches)
    return store.read(tables.RESAMPLED_CANDLES)
