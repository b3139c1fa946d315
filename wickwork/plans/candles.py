"""Jobs that read, validate and archive stored candles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from wickwork.keys import OHLCV_COLUMNS, CANDLE_KEY
from wickwork.operators import candles
from wickwork.operators.rows import broadcast_if_small, union_all
from wickwork.plans.common import interval_scope, pair_scope, with_names
from wickwork.sources import tables
from wickwork.sources.spans import Spans, period
from wickwork.sources.warehouse import Warehouse

TIERS = {"current": tables.CANDLES, "history": tables.CANDLE_HISTORY}

# Default pair count and time range for ``slice_series`` when neither pairs nor times are given.
WATCH_LIST_SIZE = 3
WATCH_PERIOD = ("2024-07-01", "2024-08-30")
# Archive cutoff for trial runs. A persistent warehouse requires an explicit cutoff.
DEFAULT_ARCHIVE_CUTOFF = "2024-08-15"


def full_kline_history(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Combine current and archived candles, reporting each one's tier and any tier mismatch."""
    store = Warehouse(spark, source, warehouse)
    return candles.compare_tiers(
        store.read(tables.CANDLES), store.read(tables.CANDLE_HISTORY)
    )


def slice_series(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pairs: Sequence[str] | None = None,
    intervals: Sequence[str] = ("1h", "2h"),
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Read chart candles in ``[start, end)`` from both tiers; defaults to the most active pairs."""
    store = Warehouse(spark, source, warehouse)
    if pairs is None and start is None and end is None:
        start, end = WATCH_PERIOD
    filter_pairs = pair_scope(
        store, _get_most_active_pairs(store) if pairs is None else pairs
    )
    filter_intervals = interval_scope(store, intervals)

    def apply_filters(df: DataFrame) -> DataFrame:
        return filter_pairs(filter_intervals(period("open_time", start, end)(df)))

    merged = candles.merge_tiers(
        *(store.read(spec, apply_filters) for spec in TIERS.values())
    )
    return with_names(store, merged).select(
        "symbol_name", "interval_name", "open_time", *OHLCV_COLUMNS
    )


def resample_klines(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Resample one-second candles to 15 minutes, and 15-minute candles to coarser timeframes."""
    return _resample_stored_candles(Warehouse(spark, source, warehouse))


def reconcile_timeframes(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count stored candles per series that are missing or differ from the resampled candles."""
    store = Warehouse(spark, source, warehouse)
    return candles.reconcile(
        _resample_stored_candles(store).filter("complete"), store.read(tables.CANDLES)
    )


def kline_gaps(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Find gaps that neither tier covers and that require a replay or backfill."""
    store = Warehouse(spark, source, warehouse)
    all_candles = union_all(
        store.read(spec).select(*tables.CANDLES.types) for spec in TIERS.values()
    )
    return candles.find_gaps(all_candles, store.read(tables.INTERVALS))


def candle_structure(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute each candle's body, range, wicks and return."""
    return candles.compute_structure(
        Warehouse(spark, source, warehouse).read(tables.CANDLES)
    )


def volume_breakouts(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Find closes outside the prior 20-candle range; breakouts unconfirmed by volume are false."""
    return candles.find_breakouts(
        Warehouse(spark, source, warehouse).read(tables.CANDLES)
    )


def return_quantiles(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute candle body and range quantiles per timeframe to calibrate thresholds and stops."""
    return candles.compute_move_quantiles(
        Warehouse(spark, source, warehouse).read(tables.CANDLES)
    )


def archive_klines(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    cutoff: str | None = None,
) -> DataFrame:
    """Move candles that opened before ``cutoff`` to the history table and return both tiers."""
    store = Warehouse(spark, source, warehouse)
    archive(store, resolve_archive_cutoff(cutoff, warehouse))
    return union_all(
        store.read(spec).select(
            lit(tier).alias("tier"), *CANDLE_KEY, "close_time", *OHLCV_COLUMNS
        )
        for tier, spec in TIERS.items()
    )


def resolve_archive_cutoff(cutoff: str | None, warehouse: str | None) -> str:
    if warehouse and not cutoff:
        raise ValueError("archiving in a warehouse needs a cutoff")
    return cutoff or DEFAULT_ARCHIVE_CUTOFF


def archive(store: Warehouse, cutoff: str) -> None:
    """Move candles that opened before ``cutoff`` to history without rewriting the current table.

    Only the moved candles are read and written. History is written first, so an interrupted run
    leaves the candles in both tiers. Readers tolerate this, and a rerun completes the move.
    """
    current = store.table(tables.CANDLES)
    old_candles = current.read(period("open_time", None, cutoff))
    spans = Spans(old_candles, "open_time")
    if not spans.count:
        return
    history = store.table(tables.CANDLE_HISTORY)
    existing_keys = broadcast_if_small(
        candles.find_overlapping_keys(
            old_candles, history.read(spans.near("open_time"))
        )
    )

    def filter_to_existing_keys(df: DataFrame) -> DataFrame:
        return spans.near("open_time")(df).join(existing_keys, CANDLE_KEY, "left_semi")

    to_archive = old_candles.withColumn("was_current", lit(True))
    if not existing_keys.isEmpty():
        history.reconcile(filter_to_existing_keys(to_archive), filter_to_existing_keys)
        to_archive = to_archive.join(existing_keys, CANDLE_KEY, "left_anti")
    if not to_archive.isEmpty():
        history.append(to_archive, regroup=False)
    current.trim(cutoff)


def _resample_stored_candles(store: Warehouse) -> DataFrame:
    steps = candles.plan_resampling_steps(store.read(tables.INTERVALS))
    return candles.resample(store.read(tables.CANDLES), steps)


def _get_most_active_pairs(store: Warehouse) -> list[str]:
    counts = store.read(tables.CANDLES).groupBy("symbol_id").count()
    counts_with_names = counts.join(store.read(tables.SYMBOLS), "symbol_id")
    ranked_pairs = counts_with_names.orderBy(desc("count"), "symbol_name").select(
        "symbol_name"
    )
    return [name for (name,) in ranked_pairs.take(WATCH_LIST_SIZE)]
