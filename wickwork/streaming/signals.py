"""Streaming jobs that keep indicators, signals and results up to date as candles arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from wickwork.operators import settlement, trades
from wickwork.operators.features import Derivation
from wickwork.plans import derived, ingest
from wickwork.plans.signals import signal_product
from wickwork.sources import tables
from wickwork.sources.folders import materialize
from wickwork.sources.spans import Spans
from wickwork.sources.tiers import CandleSet
from wickwork.sources.warehouse import Warehouse
from wickwork.strategy import DEFAULT_STRATEGY, Strategy
from wickwork.streaming.runtime import (
    DEFAULT_NUM_BATCHES,
    Replay,
    create_foreach_batch_writer,
)


def update_indicators(candles: DataFrame, store: Warehouse) -> DataStreamWriter:
    """Write each candle's indicators and recompute those invalidated by late-arriving candles."""
    streamed_candles = CandleSet(store, tables.STREAMED_CANDLES)
    live_table = store.table(tables.LIVE_INDICATORS)
    product = derived.Product(
        live_table, Derivation(tables.MAIN_INDICATORS, [], live_table.conform)
    )

    def process_batch(batch_df: DataFrame) -> None:
        streamed_candles.current.append_new(batch_df, first_by="kline_id")
        derived.update(streamed_candles, [product])

    return create_foreach_batch_writer(
        candles, store, "update_indicators", process_batch
    )


def issue_signals(
    messages: DataFrame, store: Warehouse, strategy: Strategy = DEFAULT_STRATEGY
) -> DataStreamWriter:
    """Ingest the feed and generate a signal per feed candle, continuing from the stored history."""
    product = signal_product(store, strategy)
    # Feed candle IDs continue from the highest source ID, and each signal reuses its candle's ID.
    max_source_id = (
        store.table(tables.CANDLES).original().agg(F.max("kline_id")).first()[0] or 0
    )
    is_from_feed = col("kline_id") > max_source_id
    live_product = replace(
        product, table=store.table(tables.LIVE_SIGNALS), only=is_from_feed
    )

    def process_batch(batch_df: DataFrame) -> None:
        ingest.load_feed(store, batch_df)
        derived.update(CandleSet(store), [live_product])

    return create_foreach_batch_writer(messages, store, "issue_signals", process_batch)


def settle_signals(
    candles: DataFrame, store: Warehouse, horizon: int = DEFAULT_STRATEGY.horizon
) -> DataStreamWriter:
    """Append each open signal's result in the batch that settles it. Candles must arrive in order.

    Unsettled signals are kept in a state table, with the latest close within their horizon. Newly
    added signals are first evaluated against the stored candles that precede the batch.
    """
    predictions_table = store.table(tables.PREDICTIONS)
    state_table = store.table(tables.OPEN_SIGNALS)
    results_table = store.table(tables.RESULTS)
    intervals_df = store.read(tables.INTERVALS)

    def process_batch(batch_df: DataFrame) -> None:
        signals_df = state_table.read()
        current_version = predictions_table.version
        if (
            processed_version := state_table.note("admitted").get("version")
        ) != current_version:
            if (new_signals_df := predictions_table.since(processed_version)) is None:
                signals_df = state_table.original()
                new_signals_df = predictions_table.as_loaded()
            new_signals_df = trades.get_open_signals(
                new_signals_df, results_table.read()
            )
            new_signals_df = new_signals_df.join(
                signals_df, "prediction_id", "left_anti"
            )
            new_signals_df = materialize(
                new_signals_df.withColumn("last_price", col("entry_price"))
            )
            (backfill_end_micros,) = batch_df.agg(
                F.min(unix_micros("open_time")) - 1
            ).first()
            backfill_spans = Spans(
                new_signals_df,
                "signal_time",
                timestamp_micros(lit(backfill_end_micros or 0)),
            )
            signals_df = signals_df.unionByName(new_signals_df)
            batch_df = batch_df.unionByName(
                store.read(tables.CANDLES, backfill_spans.of("open_time"))
            )

        settlement_df = materialize(
            settlement.settle(signals_df, batch_df, intervals_df, horizon)
        )
        results_table.append_new(
            settlement.results_of(settlement_df), materialized=True
        )
        state_table.overwrite(settlement_df.filter(isnull("result_status")))
        state_table.set_note("admitted", version=current_version)

    return create_foreach_batch_writer(candles, store, "settle_signals", process_batch)


def stream_indicators(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the candles in load order into the live indicator table and return that table."""
    store = Warehouse(spark, source, warehouse).kept()
    Replay(store, update_indicators, tables.CANDLES, "kline_id").run(num_batches)
    return store.read(tables.LIVE_INDICATORS)


def stream_predict_signals(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the stored feed and return the signals generated for its candles."""
    store = Warehouse(spark, source, warehouse).kept()
    Replay(store, issue_signals, tables.FEED, "msg_id").run(num_batches)
    return store.read(tables.LIVE_SIGNALS).drop("id", "created_at")


def stream_settle_signals(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the candles in event-time order to settle open signals and return the added results."""
    store = Warehouse(spark, source, warehouse)
    Replay(store, settle_signals, tables.CANDLES, "open_time").run(num_batches)
    return store.table(tables.RESULTS).added().select(settlement.RESULT_COLUMNS)
