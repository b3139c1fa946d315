"""Ingest the raw candle feed into the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from wickwork.functions.text import normalize_tag
from wickwork.functions.times import HOUR, bucket_start, seconds_between
from wickwork.keys import OHLCV_COLUMNS, CANDLE_KEY
from wickwork.operators.candles import find_overlapping_keys
from wickwork.operators.indicators import FAMILY_BY_INDICATOR
from wickwork.operators.rows import broadcast_if_small, first_per_key, union_all
from wickwork.plans.common import pair_scope
from wickwork.sources import feed, tables
from wickwork.sources.folders import ZSTD_OPTIONS, materialize, scratch_scope
from wickwork.sources.literal import create_literal_df
from wickwork.sources.spans import Scope, Spans
from wickwork.sources.tiers import CandleSet
from wickwork.sources.warehouse import Warehouse, everything

DIMENSIONS = {
    "symbol": tables.SYMBOLS,
    "interval": tables.INTERVALS,
    "metric": tables.RULES,
    "indicator_type": tables.INDICATOR_TYPES,
    "tag": tables.TAGS,
}


def validate_kline_feed(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Validate every feed message and quarantine those that cannot be loaded."""
    store = Warehouse(spark, source, warehouse)
    messages = decode(store, store.read(tables.FEED)).select(
        *tables.FEED_QUARANTINE.types
    )
    messages = materialize(first_per_key(messages, ["msg_id"]))
    store.table(tables.FEED_QUARANTINE).append_new(messages.filter(feed.is_rejected()))
    return messages.select("msg_id", "verdict", "symbol")


def load_klines(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    from_msg_id: int | None = None,
    pairs: Sequence[str] | None = None,
) -> DataFrame:
    """Load the feed's closed candles and quarantine invalid messages; return the added candles.

    Existing candles are never overwritten, so replaying the feed from any message is idempotent.
    """
    store = Warehouse(spark, source, warehouse)
    raw_df = store.read(tables.FEED)
    if from_msg_id is not None:
        raw_df = raw_df.filter(col("msg_id") >= from_msg_id)
    load_feed(store, raw_df, pair_scope(store, pairs))
    return (
        store.table(tables.CANDLES)
        .added()
        .select("kline_id", *CANDLE_KEY, "close_time", *OHLCV_COLUMNS)
    )


def feed_health(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Report hourly deliveries and rejects, with approximate distinct candles and lag percentiles."""
    store = Warehouse(spark, source, warehouse)
    is_accepted = col("verdict") == feed.OK
    candle_sketch = hll_sketch_agg(
        when(is_accepted, xxhash64(*CANDLE_KEY)), lgConfigK=14
    )
    lag = when(is_accepted, seconds_between("close_time", "received_at"))
    lag_percentiles = percentile_approx(lag, [0.5, 0.99], accuracy=2_000)
    return (
        decode(store, store.read(tables.FEED))
        .groupBy(bucket_start("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("deliveries"),
            count_if(is_accepted).alias("accepted"),
            count_if(feed.is_rejected()).alias("rejected"),
            hll_sketch_estimate(candle_sketch).alias("distinct_candles"),
            lag_percentiles[0].alias("lag_p50"),
            lag_percentiles[1].alias("lag_p99"),
        )
    )


def seed_dimensions(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Seed the five dimension tables, adding new pairs and news tags; return all their members.

    ``stored_id`` is a member's id in the source folder, or null if the warehouse added it.
    """
    store = Warehouse(spark, source, warehouse)
    for spec in DIMENSIONS.values():
        if spec.is_input and not store.loads(spec):
            store.table(spec).overwrite(store.read(spec))

    new_pairs = (
        decode(store, store.read(tables.FEED))
        .filter(col("verdict") == feed.UNKNOWN_SYMBOL)
        .filter(length("symbol").between(1, tables.SYMBOL_NAME_LENGTH))
        .select(col("symbol").alias("symbol_name"))
        .distinct()
        .withColumn("aliases", lit(None).cast(tables.SYMBOLS.types["aliases"]))
    )
    indicator_types = create_literal_df(
        spark, list(FAMILY_BY_INDICATOR.items()), "type_name string, family string"
    )
    tags = store.read(tables.ARTICLES).select(
        normalize_tag("tag_name").alias("tag_name")
    )
    store.table(tables.SYMBOLS).append_new(new_pairs)
    store.table(tables.INDICATOR_TYPES).append_new(indicator_types)
    store.table(tables.TAGS).append_new(tags.distinct().dropna())

    def read_members(dimension: str, spec: tables.TableSpec) -> DataFrame:
        name = col(spec.key[0]).alias("name")
        member_id = col(spec.surrogate)
        source_members = (
            store.table(spec).original().select(name, member_id.alias("stored_id"))
        )
        return (
            store.read(spec)
            .select(name, member_id.alias("member_id"))
            .join(source_members, "name", "left")
            .select(lit(dimension).alias("dimension"), "name", "stored_id", "member_id")
        )

    return union_all(
        read_members(dimension, spec) for dimension, spec in DIMENSIONS.items()
    )


def decode(store: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Decode raw messages using the warehouse's symbol and interval dimensions."""
    return feed.decode(raw_df, store.read(tables.SYMBOLS), store.read(tables.INTERVALS))


def load_feed_incrementally(
    store: Warehouse, pairs: Sequence[str] | None = None
) -> None:
    """Load the messages added to the feed table since the last load that covered all pairs.

    A change to a source file, pair or interval can alter the outcome for old messages, so it
    triggers a full reload of the feed.
    """
    feed_table = store.table(tables.FEED)
    dependency_versions = [
        store.table(spec).version for spec in (tables.SYMBOLS, tables.INTERVALS)
    ]
    for tier in (tables.CANDLES, tables.CANDLE_HISTORY):
        dependency_versions.append(store.table(tier).source_file.stamp())
    checkpoint = feed_table.note("loaded")
    current_version = feed_table.version
    loaded_version = (
        checkpoint["version"]
        if checkpoint.get("basis") == dependency_versions
        else None
    )
    if loaded_version == current_version:
        return
    new_messages = feed_table.since(loaded_version)
    load_feed(
        store,
        feed_table.read() if new_messages is None else new_messages,
        pair_scope(store, pairs),
    )
    if pairs is None:
        feed_table.set_note(
            "loaded", version=current_version, basis=dependency_versions
        )


def load_feed(store: Warehouse, raw_df: DataFrame, scope: Scope = everything) -> None:
    """Quarantine invalid messages and append candles that are not already stored or archived.

    Only the first message for each candle is kept; later duplicates and corrections are ignored.
    """
    candles = CandleSet(store)
    with scratch_scope():
        messages = materialize(
            decode(store, raw_df).filter(col("verdict") != feed.UNCLOSED),
            **ZSTD_OPTIONS,
        )
        rejected, accepted = messages.filter(feed.is_rejected()), scope(
            feed.accepted(messages)
        )
        store.table(tables.FEED_QUARANTINE).append_new(
            rejected, materialized=True, first_by="msg_id"
        )
        if candles.has_archive:
            archived = candles.archived(Spans(accepted, "open_time").near("open_time"))
            archived_keys = broadcast_if_small(
                find_overlapping_keys(accepted, archived)
            )
            accepted = accepted.join(archived_keys, CANDLE_KEY, "left_anti")
        candles.current.append_new(accepted, materialized=True, first_by="msg_id")
