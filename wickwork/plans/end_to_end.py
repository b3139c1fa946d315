"""End-to-end pipelines from raw input to output tables, each exposed as one schedulable job.

Every stage detects the data missing from its target table, so a job can be interrupted at any
point and safely rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wickwork.keys import CANDLE_KEY, PRICE_LEVEL_COLUMNS, SERIES_KEY, SIGNAL_TIME_KEY
from wickwork.operators import scoring, sentiment, settlement, trades
from wickwork.operators.rows import join_lookup, union_all
from wickwork.operators.rules import load_active_rules
from wickwork.plans import derived, indicators, ingest, layers, news, signals
from wickwork.plans.candles import archive, resolve_archive_cutoff
from wickwork.plans.common import pair_scope
from wickwork.sources import tables
from wickwork.sources.folders import ZSTD_OPTIONS, materialize
from wickwork.sources.spans import Scope, Spans
from wickwork.sources.tiers import CandleSet
from wickwork.sources.warehouse import Table, Warehouse, everything
from wickwork.strategy import DEFAULT_STRATEGY, Strategy


def run_all_coins(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pairs: Sequence[str] | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Update candles, indicators, rule values, signals and results; return a summary per series.

    ``pairs`` limits the run to the given pairs. A signal reuses its candle's id, and a result
    reuses its signal's id.
    """
    store = Warehouse(spark, source, warehouse)
    ingest.load_feed_incrementally(store, pairs)
    _update_derived_tables(CandleSet(store), strategy, pairs)
    scope = pair_scope(store, pairs)
    signals_df = _read_signals_with_status(
        store.table(tables.SIGNALS), store.table(tables.SIGNAL_RESULTS), scope
    )
    return signals_df.groupBy(*SERIES_KEY, "signal_type").agg(*settlement.tally())


def run_daily_update(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    cutoff: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Archive up to ``cutoff``, load the feed and update all tables; return the changed signals.

    A signal counts as changed if it is new or its type or status differs. Each series is computed
    from its oldest candle in either storage tier.
    """
    cutoff = resolve_archive_cutoff(cutoff, warehouse)
    store = Warehouse(spark, source, warehouse)
    candles = CandleSet.adopt_history(store)
    signals_table = store.table(tables.SIGNALS)
    results_table = store.table(tables.SIGNAL_RESULTS)
    # An interrupted update leaves a checkpoint of the table versions it started from.
    start_versions = signals_table.note("update").get("versions")
    # Both snapshots are joined to their results by id, so reusing that join key avoids a shuffle.
    # Candle ids are stable unless the source was replaced before an interrupted run resumed.
    join_keys = CANDLE_KEY if start_versions else ["prediction_id"]
    if not start_versions:
        _update_derived_tables(candles, strategy)
        start_versions = [signals_table.version, results_table.version]
        signals_table.set_note("update", versions=start_versions)

    archive(store, cutoff)
    ingest.load_feed_incrementally(store)
    _update_derived_tables(candles, strategy)
    signals_table.set_note("update")

    changes = signals_table.since(start_versions[0]), results_table.since(
        start_versions[1]
    )
    affected_scope = _signal_range_scope(
        union_all(df.select(SIGNAL_TIME_KEY) for df in changes)
    )
    previous = _read_signals_with_status(
        signals_table.as_of(start_versions[0]),
        results_table.as_of(start_versions[1]),
        affected_scope,
    )
    previous = previous.selectExpr(
        *join_keys, "signal_type AS old_type", "current_status AS old_status"
    )
    return (
        _read_signals_with_status(signals_table, results_table, affected_scope)
        .withColumnsRenamed({"signal_type": "new_type", "current_status": "new_status"})
        .join(previous, join_keys, "left")
        .filter("NOT (old_type <=> new_type AND old_status <=> new_status)")
        .select(
            *CANDLE_KEY,
            "prediction_id",
            "old_type",
            "old_status",
            "new_type",
            "new_status",
            "pnl_pct",
        )
    )


def run_all_news(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the crawled pages and update all sentiment layers; return the sentiment windows.

    ``new_articles`` counts the articles in each window that are not in the source's article table.
    """
    store = Warehouse(spark, source, warehouse)
    news.load_pages(store)
    layers.update_sentiment(store)
    new_ids = store.table(tables.ARTICLES).added().select(col("id").alias("news_id"))
    new_sentiment = store.read(tables.WEIGHTED_SENTIMENT).join(
        new_ids, "news_id", "left_semi"
    )
    return sentiment.with_count(
        store.read(tables.SENTIMENT_WINDOWS), new_sentiment, "new_articles"
    )


def run_news_signals(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
    news_weight: float = 1.0,
) -> DataFrame:
    """Generate, settle and return signals that combine the rules with the stored sentiment.

    ``technical_type`` is the signal type that the rules alone would have produced.
    """
    store = Warehouse(spark, source, warehouse)
    windows_table = layers.get_or_create_windows_table(store)
    rules = load_active_rules(store.read(tables.RULES))
    signal_product = derived.Product(
        store.table(tables.NEWS_SIGNALS),
        scoring.news_signal_rows(rules, windows_table.read(), strategy, news_weight),
        {
            "settings": repr((rules, strategy, news_weight)),
            "news": windows_table.version,
        },
    )
    candles = CandleSet(store)
    results_table = store.table(tables.NEWS_SIGNAL_RESULTS)
    derived.update(candles, [signal_product])
    derived.update_results(candles, signal_product, results_table, strategy.horizon)
    signal_columns = [
        "sentiment",
        "market_score",
        "technical_type",
        "signal_type",
        "guard",
        *PRICE_LEVEL_COLUMNS,
    ]
    return _read_signals_with_status(signal_product.table, results_table).selectExpr(
        *CANDLE_KEY,
        *signal_columns,
        "current_status AS status",
        "pnl_pct",
        "confirmed_at",
    )


def _update_derived_tables(
    candles: CandleSet, strategy: Strategy, pairs: Sequence[str] | None = None
) -> None:
    store = candles.store
    signal_product = signals.signal_product(store, strategy)
    products = [
        indicators.indicator_product(store),
        signals.rule_value_product(candles),
        signal_product,
    ]
    derived.update(candles, products, pairs)
    results_table = store.table(tables.SIGNAL_RESULTS)
    derived.update_results(
        candles, signal_product, results_table, strategy.horizon, pairs
    )


def _signal_range_scope(signal_times: DataFrame) -> Scope:
    """Return a filter for the rows between each series' earliest and latest ``signal_times``."""
    signal_time = col("signal_time")
    bounds = signal_times.groupBy(*SERIES_KEY).agg(
        F.min(signal_time).alias("since"), F.max(signal_time).alias("until")
    )
    bounds = materialize(bounds, **ZSTD_OPTIONS)
    spans = Spans(bounds, "since", "until")

    def filter_to_range(df: DataFrame) -> DataFrame:
        df = join_lookup(
            spans.near("signal_time")(df), bounds, SERIES_KEY, "signal_time"
        )
        return df.filter(signal_time.between(col("since"), col("until"))).drop(
            "since", "until"
        )

    return filter_to_range


def _read_signals_with_status(
    signals_table: Table, results_table: Table, scope: Scope = everything
) -> DataFrame:
    outcomes = results_table.read(scope).select(settlement.RESULT_COLUMNS)
    return trades.with_current_status(signals_table.read(scope), outcomes)
