"""Tests for the writes, shuffles and scans that determine job cost on large tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    make_candle,
    column,
    make_feed_message,
    rule,
    create_session,
    write_source,
)
from wickwork.jobs import get_all_jobs
from wickwork.operators.candles import merge_tiers
from wickwork.operators.rows import can_broadcast
from wickwork.sources import tables
from wickwork.sources.folders import Folder, materialize
from wickwork.sources.spans import Spans
from wickwork.sources.warehouse import Warehouse


@pytest.fixture
def source(tmp_path):
    return write_source(
        tmp_path / "source",
        fact_kline=[
            make_candle(offset, 50 + offset) for offset in range(20) if offset != 18
        ],
        fact_kline_history=[make_candle(-1, 7), make_candle(0, 8)],
        kline_feed=[make_feed_message(18, 68)],
        dim_metric=[rule(code, threshold_start=50) for code in ("b", "C")],
    )


@pytest.fixture
def writes(monkeypatch):
    """Record each DataFrame passed to ``Folder.write``, keyed by output path."""
    dfs_by_path, original_write = {}, Folder.write

    def record_write(folder, df, *args, **kwargs):
        dfs_by_path[Path(folder.path)] = df
        original_write(folder, df, *args, **kwargs)

    monkeypatch.setattr(Folder, "write", record_write)
    return dfs_by_path


@pytest.fixture
def outgrown(spark):
    """Create a session in which every lookup table exceeds the auto-broadcast threshold."""
    return create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"})


def find_tables_with_column(writes, column_name):
    return [
        path.parent.name for path, df in writes.items() if column_name in df.columns
    ]


def test_pipeline_writes_indicators_only_to_target_table(
    spark, source, warehouse, writes
):
    get_all_jobs()["run_all_coins"](spark, source, warehouse)
    assert find_tables_with_column(writes, "indicator_value") == ["fact_indicator"]
    assert find_tables_with_column(writes, "rsi14") == []
    indicators_df = Warehouse(spark, source, warehouse).read(tables.INDICATORS)
    assert indicators_df.columns == list(tables.INDICATORS.types)


def test_merge_tiers_does_not_materialize_candles(spark, source, writes):
    store = Warehouse(spark, source)
    merged_df = merge_tiers(
        store.read(tables.CANDLES), store.read(tables.CANDLE_HISTORY), reused=True
    )
    assert column(merged_df, "close_price", "open_time") == [7, *range(50, 68), 69]
    assert find_tables_with_column(writes, "close_price") == []


def test_feature_table_shuffles_indicators_once(spark, source, writes, capsys):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    features_df = get_all_jobs()["build_feature_table"](session, source)
    assert column(features_df, "fired_codes", "open_time") == [""] * 14 + ["C,b"] * 5
    (written_df,) = (df for df in writes.values() if "fired_codes" in df.columns)
    written_df.explain("formatted")
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node
    ]
    column_counts = [
        int(node.partition("Input [")[2].partition("]")[0]) for node in shuffles
    ]
    assert sum(count > len(tables.MAIN_INDICATORS) for count in column_counts) == 1


def test_sparse_timestamps_use_single_range_predicate(spark, tmp_path, capsys):
    monthly_candles = [
        make_candle(31 * month, month, interval="1d") for month in range(40)
    ]
    candles_df = Warehouse(
        spark, write_source(tmp_path, fact_kline=monthly_candles)
    ).read(tables.CANDLES)
    spans = Spans(candles_df.filter(col("close_price").between(3, 36)), "open_time")
    filtered_df = spans.near("open_time")(candles_df)
    assert column(filtered_df, "close_price") == list(range(3, 37))
    filtered_df.explain("formatted")
    assert " OR " not in capsys.readouterr().out


def test_incremental_refresh_does_not_rescan_initial_load(spark, source, warehouse):
    get_all_jobs()["compute_indicators"](spark, source, warehouse)
    (first_load,) = Path(warehouse, "fact_indicator").glob("load=*")
    refreshed_df = get_all_jobs()["refresh_indicators"](spark, source, warehouse)
    assert not any(
        f"fact_indicator/{first_load.name}" in file
        for file in refreshed_df.inputFiles()
    )
    prices = refreshed_df.filter(col("indicator") == "PRICE").toArrow()
    assert column(prices, "indicator_value", "open_time") == [68, 69]
    assert column(prices, "is_new", "open_time") == [True, False]


def test_rescore_writes_rule_results_without_materializing_indicators(
    spark, source, warehouse, writes
):
    store = Warehouse(spark, source, warehouse)
    disabled_rule_df = (
        store.read(tables.RULES)
        .filter("metric_id = 1")
        .withColumn("is_active", lit(False))
    )
    get_all_jobs()["rescore"](spark, source, warehouse, changed_rules=disabled_rule_df)
    assert find_tables_with_column(writes, "rsi14") == []
    assert (
        column(store.read(tables.METRIC_VALUES).filter("metric_value = 1"), "metric_id")
        == [2] * 5
    )


def test_streaming_writes_indicators_only_to_target_table(spark, source, writes):
    live_df = get_all_jobs()["stream_indicators"](spark, source, batches=1)
    assert find_tables_with_column(writes, "rsi14") == ["live_indicator"]
    assert column(live_df, "obv", "open_time") == list(range(19))


def test_modified_table_is_read_without_shuffle(outgrown, source, capsys):
    table = Warehouse(outgrown, source).table(tables.CANDLES)
    close = col("close_price")
    table.rewind(table.original().filter(close == 54))
    table.delete(table.original().filter(close == 51))
    table.upsert(
        table.original().filter(close.isin(52, 60)).withColumn("close_price", close * 2)
    )
    table.read().explain("formatted")
    assert ") Exchange" not in capsys.readouterr().out
    assert column(table.read(), "close_price", "open_time") == [50, 104, 53, 120]


def test_broadcast_above_threshold_requires_low_row_count_and_narrow_schema(
    spark, outgrown
):
    assert can_broadcast(materialize(outgrown.range(500_000)))
    assert not can_broadcast(materialize(outgrown.range(500_001)))
    assert not can_broadcast(outgrown.range(5).selectExpr("string(id) AS text"))
    assert not can_broadcast(
        outgrown.range(5).selectExpr(*(f"id AS c{n}" for n in range(7)))
    )
    no_broadcast_session = create_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    assert not can_broadcast(no_broadcast_session.range(5))


@pytest.mark.parametrize(
    ("name", "value", "passes", "scores"),
    [
        ("is_active", False, 1, [1, 1, 1, 1, 1]),
        ("metric_weight", 3, 1, [1, 1, 1, 4, 4]),
        ("threshold_start", 64, 2, [1, 2, 2, 2, 2]),
    ],
)
def test_rescore_reevaluates_candles_only_when_rule_condition_changes(
    spark, tmp_path, warehouse, writes, name, value, passes, scores
):
    source = write_source(
        tmp_path / "source",
        fact_kline=[make_candle(offset, 50 + offset) for offset in range(19)],
        dim_metric=[
            rule("high", "PRICE", threshold_start=66),
            rule("low", "PRICE", threshold_start=63),
        ],
    )
    store = Warehouse(spark, source, warehouse)
    changed_rule_df = (
        store.read(tables.RULES).filter("metric_id = 1").withColumn(name, lit(value))
    )
    get_all_jobs()["rescore"](spark, source, warehouse, changed_rules=changed_rule_df)
    summary_paths = [path for path, df in writes.items() if "is_tradable" in df.columns]
    assert [path.exists() for path in summary_paths] == [False] * passes
    assert (
        column(store.read(tables.SIGNALS), "market_score", "open_time")
        == [0] * 14 + scores
    )
