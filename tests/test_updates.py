"""Test that a persistent warehouse stays correct across runs and is updated incrementally."""

from __future__ import annotations

import random
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit
from tests.support import (
    START,
    assert_same_rows,
    make_candle,
    column,
    failing_write,
    make_feed_message,
    run_reference_query,
    write_source,
)
from wickwork.operators import features
from wickwork.plans import candles, end_to_end, indicators, ingest, upkeep
from wickwork.sources import feed, tables
from wickwork.sources.literal import create_literal_df
from wickwork.sources.warehouse import Warehouse


def ingest_slots(store, *slots):
    rows = [
        (slot, None, make_feed_message(slot, 51)["payload"], START) for slot in slots
    ]
    ingest.load_feed(store, create_literal_df(store.spark, rows, tables.FEED.schema))


def patch_with_row_counter(module, name, row_counts):
    """Patch a function to append the row count of its first argument to ``row_counts``."""
    original = getattr(module, name)

    def wrapper(df, *args):
        row_counts.append(df.count())
        return original(df, *args)

    return patch.object(module, name, wrapper)


def corrupt_data_files(directory):
    """Corrupt the Parquet files under ``directory`` so that any job that reads one fails."""
    files = list(Path(directory).rglob("*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"spoiled")


def test_feed_is_reprocessed_only_when_old_messages_may_be_loadable(
    spark, tmp_path, warehouse
):
    messages = [make_feed_message(0, symbol=symbol) for symbol in ("AAA", "BBB", "CCC")]
    store = Warehouse(
        spark, write_source(tmp_path / "source", kline_feed=messages), warehouse
    )

    def run_incremental_load(pairs=None):
        decoded_counts = []
        with patch_with_row_counter(feed, "decode", decoded_counts):
            ingest.load_feed_incrementally(store, pairs)
        return sum(decoded_counts), column(store.read(tables.CANDLES), "symbol_id")

    assert run_incremental_load(["AAA"]) == (3, [1])
    with failing_write("fact_kline"):
        run_incremental_load()
    assert run_incremental_load() == (3, [1, 2])
    assert run_incremental_load() == (0, [1, 2])

    new_message_df = create_literal_df(
        spark, [(9, None, make_feed_message(1)["payload"], START)], tables.FEED.schema
    )
    store.table(tables.FEED).append(new_message_df)
    assert run_incremental_load() == (1, [1, 1, 2])

    store.table(tables.SYMBOLS).append(
        create_literal_df(spark, [(3, "CCC", [])], tables.SYMBOLS.schema)
    )
    assert run_incremental_load() == (4, [1, 1, 2, 3])

    write_source(
        tmp_path / "source", kline_feed=[*messages, make_feed_message(1, symbol="BBB")]
    )
    assert run_incremental_load() == (5, [1, 1, 2, 2, 3])


def test_load_and_archive_read_only_affected_month_partitions(
    spark, tmp_path, warehouse
):
    june, july, august = -1000, -100, 100
    existing_candles = [make_candle(slot, 50) for slot in (june, july, august)]
    source = write_source(
        tmp_path / "source",
        fact_kline=existing_candles,
        kline_feed=[make_feed_message(august + 1)],
    )
    store = Warehouse(spark, source, warehouse)
    assert column(
        upkeep.lay_out_fact_tables(spark, source, warehouse), "added", "slice_month"
    ) == [0, 0, 1]

    corrupt_data_files(next(Path(warehouse, "fact_kline").glob("*/*/month=2024-07-01")))
    ingest_slots(store, june, june + 1, august + 2)
    files = sorted(Path(warehouse, "fact_kline").rglob("*.parquet"))
    candles.archive_klines(spark, source, warehouse, cutoff="2024-06-30")
    assert sorted(Path(warehouse, "fact_kline").rglob("*.parquet")) == files
    assert column(store.read(tables.CANDLE_HISTORY), "close_price", "open_time") == [
        50,
        51,
    ]


def test_daily_update_reports_all_changes_after_failed_write(
    spark, awkward_source, warehouse
):
    def run_update():
        return end_to_end.run_daily_update(
            spark, awkward_source, warehouse, cutoff="2024-08-15"
        )

    with pytest.raises(ValueError, match="needs a cutoff"):
        end_to_end.run_daily_update(spark, awkward_source, warehouse)
    with failing_write("active_prediction", occurrence=3):
        run_update()
    assert_same_rows(
        run_update().drop("prediction_id"),
        run_reference_query(awkward_source, "run_daily_update"),
    )
    assert run_update().isEmpty()
    ids = column(Warehouse(spark, awkward_source, warehouse).read(tables.SIGNALS), "id")
    assert len(set(ids)) == len(ids)


def test_feature_table_reflects_upserted_indicator_value(spark, tmp_path, warehouse):
    source = write_source(
        tmp_path / "source",
        fact_kline=[make_candle(0, 50), make_candle(1, 51, volume=3)],
    )
    assert column(indicators.build_feature_table(spark, source, warehouse), "obv") == [
        0,
        3,
    ]
    table = Warehouse(spark, source, warehouse).table(tables.INDICATORS)
    table.upsert(
        table.read().filter("indicator_value = 3").withColumn("indicator_value", lit(7))
    )
    assert column(indicators.build_feature_table(spark, source, warehouse), "obv") == [
        0,
        7,
    ]
