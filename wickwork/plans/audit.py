"""Data quality checks for relational constraints that Parquet cannot enforce."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from wickwork.functions.columns import all_present, any_of, is_true
from wickwork.keys import CANDLE_KEY, PRICE_LEVEL_COLUMNS
from wickwork.operators.candles import has_invalid_prices
from wickwork.operators.indicators import NAMES
from wickwork.operators.rows import join_lookup, union_all
from wickwork.operators.trades import is_buy_or_sell
from wickwork.plans import derived, layers
from wickwork.plans.common import read_articles, read_signals, with_names
from wickwork.plans.indicators import indicator_product
from wickwork.sources import tables
from wickwork.sources.folders import materialize
from wickwork.sources.literal import create_literal_df
from wickwork.sources.tiers import CandleSet
from wickwork.sources.warehouse import Table, Warehouse
from wickwork.strategy import (
    BEARISH,
    BULLISH,
    BUY,
    EXPIRED,
    LOSS,
    PENDING,
    SELL,
    SIDEWAY,
    WIN,
)


class ChildTable(NamedTuple):
    """A table and its foreign key columns."""

    spec: tables.TableSpec
    columns: tuple[str, ...]


CHILD_TABLES = {
    "indicator": ChildTable(
        tables.INDICATORS, ("symbol_id", "interval_id", "indicator")
    ),
    "metric_value": ChildTable(
        tables.LOGGED_METRIC_VALUES, ("symbol_id", "interval_id", "metric_id")
    ),
    "mapping": ChildTable(tables.ARTICLE_COINS, ("symbol_id", "news_id")),
    "weighted": ChildTable(tables.WEIGHTED_SENTIMENT, ("symbol_id", "news_id")),
    "aggregated": ChildTable(tables.SENTIMENT_WINDOWS, ("symbol_id",)),
}

# Default cleanup to dry-run: maps each foreign key column to a delete predicate on its parent table.
EXAMPLE_CLEAN_UP = {
    "symbol_id": "last_open_time IS NULL OR last_open_time < TIMESTAMP '2024-08-15 00:00:00Z'",
    "interval_id": "interval_name = '30m'",
    "metric_id": "metric_weight < 0",
    "news_id": "created_date < TIMESTAMP '2024-08-01 00:00:00Z'",
    "indicator": "indicator = 'EMA21'",
}


def check_constraints(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return a report of foreign key, label, price, length and uniqueness violations."""
    store = Warehouse(spark, source, warehouse)
    checks = (
        _check_candles,
        _check_tier_overlap,
        _check_predictions,
        _check_results,
        _check_pages,
    )
    report = store.table(tables.VIOLATIONS)
    report.overwrite(union_all(check(store) for check in checks))
    return report.read()


def check_keys(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count total rows, null business keys and duplicate business keys per table.

    Duplicates are expected only in the two raw logs: the feed and the crawled pages.
    """
    store = Warehouse(spark, source, warehouse)
    all_tables = map(store.table, tables.ALL_TABLES.values())
    return union_all(
        _count_key_violations(table) for table in all_tables if not table.is_blank()
    )


def check_foreign_keys(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    clean_up: dict[str, str] = EXAMPLE_CLEAN_UP,
) -> DataFrame:
    """Count orphaned rows, and rows a cleanup would orphan, per foreign key of the derived tables.

    ``clean_up`` holds SQL predicates on the parent tables; pairs also expose the ``last_open_time``
    of their current candles. Nothing is deleted. Existing orphans are written to ``orphan_rows``.
    """
    store = Warehouse(spark, source, warehouse)
    if store.table(tables.INDICATORS).is_blank():
        derived.update(CandleSet(store), [indicator_product(store)])
    layers.get_or_create_windows_table(store)

    # Pre-aggregate by key value so that a parent with many child rows does not skew the join.
    group_keys = ["table_name", "column_name"]
    join_keys = ["column_name", "value"]
    foreign_keys = union_all(
        _read_foreign_keys(store, name, child) for name, child in CHILD_TABLES.items()
    )
    key_counts = foreign_keys.groupBy("table_name", *join_keys).count()
    key_counts = materialize(
        key_counts.join(_read_parent_keys(store, clean_up), join_keys, "left")
    )
    unmatched_keys = materialize(key_counts.filter(isnull("is_doomed")))
    if not unmatched_keys.isEmpty():
        orphans = join_lookup(
            foreign_keys,
            unmatched_keys,
            ["table_name", *join_keys],
            "row_key",
            "left_semi",
        )
    else:
        orphans = foreign_keys.limit(0)
    store.table(tables.ORPHANS).overwrite(orphans)

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    declared_keys = [
        (name, column)
        for name, child in CHILD_TABLES.items()
        for column in child.columns
    ]
    declared_keys = create_literal_df(
        spark, declared_keys, "table_name string, column_name string"
    )
    return (
        key_counts.unionByName(declared_keys, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            count_rows_where(lit(True)).alias("checked"),
            count_rows_where(isnull("is_doomed")).alias("orphans"),
            count_rows_where(col("is_doomed")).alias("at_risk"),
            count_if("is_doomed").alias("parents_in_use"),
        )
    )


def _read_foreign_keys(
    store: Warehouse, table_name: str, child: ChildTable
) -> DataFrame:
    """Unpivot a child table into one row per record and foreign key column."""
    row_key = to_json(struct(*child.spec.key), {"timeZone": "UTC"})
    return union_all(
        store.read(child.spec).select(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            row_key.alias("row_key"),
            col(column).cast("string").alias("value"),
        )
        for column in child.columns
    )


def _read_parent_keys(store: Warehouse, clean_up: dict[str, str]) -> DataFrame:
    """Return all parent key values, flagging those that the cleanup would delete."""
    last_open_time = F.max("open_time").alias("last_open_time")
    activity = store.read(tables.CANDLES).groupBy("symbol_id").agg(last_open_time)
    parents = {
        "symbol_id": store.read(tables.SYMBOLS).join(activity, "symbol_id", "left"),
        "interval_id": store.read(tables.INTERVALS),
        "metric_id": store.read(tables.RULES),
        "news_id": read_articles(store),
        "indicator": create_literal_df(
            store.spark, [(name,) for name in NAMES], "indicator string"
        ),
    }
    if unknown_columns := clean_up.keys() - parents.keys():
        raise ValueError(f"no table is referred to by {sorted(unknown_columns)}")
    return union_all(
        parent.select(
            lit(column).alias("column_name"),
            col(column).cast("string").alias("value"),
            is_true(expr(clean_up.get(column, "false"))).alias("is_doomed"),
        )
        for column, parent in parents.items()
    )


def _check_candles(store: Warehouse) -> DataFrame:
    checks = {
        **_unknown_reference_checks(),
        "bad_prices": has_invalid_prices() | (col("volume") < 0),
    }
    return union_all(
        _find_violations(spec, with_names(store, store.read(spec)), **checks)
        for spec in (tables.CANDLES, tables.CANDLE_HISTORY)
    )


def _check_tier_overlap(store: Warehouse) -> DataFrame:
    history = store.read(tables.CANDLE_HISTORY)
    current = store.read(tables.CANDLES)
    duplicates = history.join(current, CANDLE_KEY, "left_semi")
    return _find_violations(tables.CANDLE_HISTORY, duplicates, in_both_tiers=lit(True))


def _check_predictions(store: Warehouse) -> DataFrame:
    has_valid_labels = (
        col("signal_type").isin(BUY, SELL, SIDEWAY)
        & col("market_bias").isin(BULLISH, BEARISH, SIDEWAY)
        & col("status").isin(PENDING, WIN, LOSS, EXPIRED)
    )
    return _find_violations(
        tables.PREDICTIONS,
        with_names(store, store.read(tables.PREDICTIONS)),
        **_unknown_reference_checks(),
        bad_label=~has_valid_labels,
        missing_price=is_buy_or_sell() & ~all_present(PRICE_LEVEL_COLUMNS),
    )


def _check_results(store: Warehouse) -> DataFrame:
    signals = read_signals(store).select("prediction_id", "signal_time")
    return _find_violations(
        tables.RESULTS,
        store.read(tables.RESULTS).join(signals, "prediction_id", "left"),
        orphan=isnull("signal_time"),
        bad_label=~col("result_status").isin(WIN, LOSS, EXPIRED),
        before_signal=col("confirmed_at") < col("signal_time"),
    )


def _check_pages(store: Warehouse) -> DataFrame:
    pages = store.read(tables.PAGES)
    # Join on page_id rather than url to avoid skew from frequently fetched URLs.
    first_fetches = pages.groupBy("url").agg(F.min("page_id").alias("page_id"))
    fetches = pages.select("page_id").distinct().join(first_fetches, "page_id", "left")
    is_too_long = length("url") > tables.ARTICLE_TEXT_LENGTH
    length_violations = _find_violations(
        tables.PAGES, pages, long_url=is_too_long
    ).distinct()
    return length_violations.unionByName(
        _find_violations(tables.PAGES, fetches, repeated_url=isnull("url"))
    )


def _count_key_violations(table: Table) -> DataFrame:
    key = table.spec.natural_key or table.spec.key
    key_counts = table.read().groupBy(*key).count()

    def count_rows_where(condition: Column, rows: Column) -> Column:
        return coalesce(F.sum(when(condition, rows)), lit(0))

    count, has_key = col("count"), all_present(key)
    return key_counts.agg(
        lit(table.spec.name).alias("table_name"),
        count_rows_where(lit(True), count).alias("row_count"),
        count_rows_where(~has_key, count).alias("null_keys"),
        count_rows_where(has_key, count - 1).alias("repeated_keys"),
    )


def _unknown_reference_checks() -> dict[str, Column]:
    return {
        f"unknown_{name}": isnull(f"{name}_name") for name in ("symbol", "interval")
    }


def _find_violations(
    spec: tables.TableSpec, rows: DataFrame, **checks: Column
) -> DataFrame:
    """Return one row per record and violated rule, using the table's first column as ``row_id``."""
    violated_rules = array(
        *(when(is_violated, rule) for rule, is_violated in checks.items())
    )
    return (
        rows.filter(any_of(checks.values()))
        .select(
            lit(spec.name).alias("table_name"),
            col(next(iter(spec.types))).alias("row_id"),
            explode(violated_rules).alias("rule"),
        )
        .filter(isnotnull("rule"))
    )
