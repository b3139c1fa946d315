"""Shared warehouse readers and filters used by multiple jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickwork.operators import trades
from wickwork.operators.baskets import LoggedBaskets
from wickwork.operators.rules import load_rules
from wickwork.sources import tables
from wickwork.sources.spans import Scope
from wickwork.sources.warehouse import Warehouse, everything

# Default train/test split: models and patterns are fitted before this time and evaluated after it.
HOLDOUT_START = "2024-08-15"


def pair_scope(store: Warehouse, pairs: Sequence[str] | None) -> Scope:
    """Return a filter for the given trading pairs, or one that keeps all rows if ``pairs`` is None."""
    return (
        everything
        if pairs is None
        else _scope(store.read(tables.SYMBOLS), "symbol", pairs)
    )


def interval_scope(store: Warehouse, intervals: Sequence[str]) -> Scope:
    return _scope(store.read(tables.INTERVALS), "interval", intervals)


def with_names(store: Warehouse, df: DataFrame) -> DataFrame:
    """Add ``symbol_name`` and ``interval_name`` for the id columns in ``df``; null if unmatched."""
    for spec in (tables.SYMBOLS, tables.INTERVALS):
        if spec.surrogate in df.columns:
            lookup = store.read(spec).select(spec.surrogate, *spec.key)
            df = df.join(lookup, spec.surrogate, "left")
    return df


def read_signals(store: Warehouse) -> DataFrame:
    return trades.as_signals(store.read(tables.PREDICTIONS))


def read_open_signals(store: Warehouse) -> DataFrame:
    """Return open signals based on their initial status; only a stored result closes a signal."""
    predictions = store.table(tables.PREDICTIONS).as_loaded()
    return trades.get_open_signals(predictions, store.read(tables.RESULTS))


def read_trades(store: Warehouse) -> DataFrame:
    return trades.get_closed_trades(
        store.read(tables.PREDICTIONS), store.read(tables.RESULTS)
    )


def read_baskets(store: Warehouse) -> LoggedBaskets:
    rules = load_rules(store.read(tables.RULES))
    return LoggedBaskets(store.read(tables.LOGGED_METRIC_VALUES), rules)


def read_articles(store: Warehouse) -> DataFrame:
    return store.read(tables.ARTICLES).withColumnRenamed("id", "news_id")


def _scope(dimension: DataFrame, prefix: str, names: Sequence[str]) -> Scope:
    """Resolve ``names`` to a filter on literal ids, which, unlike a join, is pushed down to the scan."""
    members = dimension.filter(col(f"{prefix}_name").isin(list(names)))
    ids = [member_id for (member_id,) in members.select(f"{prefix}_id").collect()]
    return lambda df: df.filter(col(f"{prefix}_id").isin(ids))
