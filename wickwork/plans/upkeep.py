"""Warehouse maintenance: initialization, table imports and compaction."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from wickwork.functions.times import utc_month
from wickwork.operators.rows import union_all, with_surrogate_ids
from wickwork.operators.rules import STANDARD_RULES
from wickwork.plans import ingest
from wickwork.sources import database, tables
from wickwork.sources.literal import create_literal_df
from wickwork.sources.warehouse import Table, Warehouse

# Seed data for a new installation: pairs, and timeframes with their durations in seconds.
SEED_PAIRS = (
    "BTCUSDT ETHUSDT BNBUSDT PEPEUSDT XRPUSDT SOLUSDT DOGEUSDT LINKUSDT".split()
)
SEED_INTERVALS = {
    "15m": 900,
    "30m": 1800,
    "1h": 3600,
    "2h": 7200,
    "4h": 14400,
    "1d": 86400,
}

LARGE_FACT_TABLES = (
    tables.CANDLES,
    tables.CANDLE_HISTORY,
    tables.LOGGED_METRIC_VALUES,
    tables.PREDICTIONS,
)


def create_source(spark: SparkSession, source: str) -> DataFrame:
    """Create any input tables missing from ``source`` and return the rules table.

    Pairs, timeframes and rules are seeded with defaults. All other tables start empty.
    """
    store = Warehouse(spark, source)
    seeds = {
        tables.SYMBOLS.name: [{"symbol_name": name} for name in SEED_PAIRS],
        tables.INTERVALS.name: [
            {"interval_name": name, "interval_seconds": seconds}
            for name, seconds in SEED_INTERVALS.items()
        ],
        tables.RULES.name: [
            asdict(rule) | {"metric_name": rule.metric_code, "window_unit": "HOUR"}
            for rule in STANDARD_RULES
        ],
    }
    for spec in tables.INPUT_TABLES:
        folder = store.table(spec).source_file
        if not folder.exists():
            seed_records = enumerate(seeds.get(spec.name, []), start=1)
            keyed_records = (
                record | {spec.surrogate: row_id} for row_id, record in seed_records
            )
            rows = [tuple(map(record.get, spec.types)) for record in keyed_records]
            folder.write(create_literal_df(spark, rows, spec.schema))
    return store.read(tables.RULES)


def adopt_active_record(spark: SparkSession, source: str, warehouse: str) -> DataFrame:
    """Promote the active rules' output to the tables that reports read, and return the signals.

    The original data remains in the source folder.
    """
    store = Warehouse(spark, source, warehouse)
    if store.table(tables.SIGNAL_RESULTS).is_blank():
        raise ValueError(
            "there is nothing to adopt before run_all_coins has finished once"
        )
    log_spec = tables.LOGGED_METRIC_VALUES
    fired_df = store.read(tables.METRIC_VALUES)
    fired_df = fired_df.filter(col("metric_value") > 0)
    store.table(log_spec).overwrite(
        with_surrogate_ids(
            fired_df, "id", log_spec.key, after=0, most_rows=fired_df.count()
        )
    )
    store.table(tables.RESULTS).overwrite(store.read(tables.SIGNAL_RESULTS))
    store.table(tables.PREDICTIONS).overwrite(store.read(tables.SIGNALS))
    return store.read(tables.PREDICTIONS)


def import_table(
    spark: SparkSession,
    source: str,
    warehouse: str,
    url: str,
    table: str,
    view: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Append a table's missing rows from a relational database and return all rows added so far.

    Reads the table of the same name at the JDBC ``url``, or a ``view`` with the same columns as
    the warehouse table.
    """
    target = Warehouse(spark, source, warehouse).table(tables.ALL_TABLES[table])
    id_column = target.spec.surrogate or ("id" if "id" in target.spec.types else None)
    target.append_new(
        database.read_table(spark, url, view or table, properties or {}, id_column)
    )
    return target.added()


def lay_out_fact_tables(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Partition the large fact tables by timeframe and month, then load the feed.

    Later loads and lookups can prune partitions regardless of the source file layout. Within a
    partition, rows are clustered by pair and sorted by time. Returns one summary row per partition.
    """
    store = Warehouse(spark, source, warehouse)
    fact_tables = [store.table(spec) for spec in LARGE_FACT_TABLES]
    for table in filter(Table.reads_source, fact_tables):
        table.compact()
    ingest.load_feed_incrementally(store)
    return union_all(map(_summarize_partitions, fact_tables))


def compact_tables(spark: SparkSession, source: str, warehouse: str) -> DataFrame:
    """Compact each table's loads into one and return the obsolete folders.

    Do not run alongside other writers. The folders are not deleted, as readers may still use them.
    """
    store = Warehouse(spark, source, warehouse)
    obsolete_folders = []
    for table in map(
        store.table, [*tables.ALL_TABLES.values(), *tables.AUXILIARY_TABLES]
    ):
        if len(table.live_loads()) > 1:
            table.compact()
        live_paths = {load.folder.path for load in table.live_loads()}
        paths = (folder.path for folder in store.loads(table.spec))
        obsolete_folders += [
            (table.spec.name, path) for path in paths if path not in live_paths
        ]
    return create_literal_df(
        spark, obsolete_folders, "table_name string, folder string"
    )


def _summarize_partitions(table: Table) -> DataFrame:
    time_column = table.spec.dated_by
    partition_key = ["interval_id", "slice_month"]
    added_rows = (
        table.added() if table.spec == tables.CANDLES else table.read().limit(0)
    )
    stored_rows, added_rows = (
        df.groupBy("interval_id", utc_month(time_column).alias("slice_month"))
        for df in (table.read(), added_rows)
    )
    stats_df = stored_rows.agg(
        count("*").alias("row_count"),
        count_distinct("symbol_id").alias("pairs"),
        F.min(time_column).alias("first_time"),
        F.max(time_column).alias("last_time"),
    )
    return stats_df.join(added_rows.count(), partition_key, "left").select(
        lit(table.spec.name).alias("table_name"),
        *partition_key,
        "row_count",
        zeroifnull("count").alias("added"),
        "pairs",
        "first_time",
        "last_time",
    )
