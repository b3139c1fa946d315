"""Test that restarted and incremental runs produce the same results as a single clean run."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.compute as pc
import pytest

from tests import awkward
from tests.support import (
    START,
    assert_same_rows,
    failing_write,
    create_session,
    run_concurrently,
    run_reference_query,
    write_source,
)
from wickwork.jobs import get_all_jobs
from wickwork.operators import features
from wickwork.operators.indicators import INDICATOR_ROWS
from wickwork.plans import candles, end_to_end
from wickwork.sources import tables
from wickwork.sources.warehouse import Warehouse

MIDWAY = START.replace(day=9)


def test_pipeline_recovers_after_filtered_run_and_failed_write(
    spark, awkward_source, warehouse
):
    expected = run_reference_query(awkward_source, "run_all_coins")
    subset_df = end_to_end.run_all_coins(
        spark, awkward_source, warehouse, pairs=["BBB", "unlisted"]
    )
    assert_same_rows(subset_df, expected.filter(pc.field("symbol_id") == 2))

    with failing_write("active_metric_value"):
        end_to_end.run_all_coins(spark, awkward_source, warehouse)
    assert_same_rows(
        end_to_end.run_all_coins(spark, awkward_source, warehouse), expected
    )

    store = Warehouse(spark, awkward_source, warehouse)
    for spec in (
        tables.CANDLES,
        tables.INDICATORS,
        tables.METRIC_VALUES,
        tables.SIGNAL_RESULTS,
    ):
        assert store.read(spec).groupBy(*spec.key).count().filter("count > 1").isEmpty()


@pytest.fixture(scope="module")
def stream_restarts(request, spark, awkward_source, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")

    def check_restart(name: str, table: str, occurrence: int) -> None:
        session = create_session(spark, {})
        job_dir = base_dir / name
        warehouse = str(job_dir / "warehouse")
        job = get_all_jobs()[name]
        table_rows = awkward.build_edge_case_tables()
        if name in ("stream_indicators", "stream_settle_signals"):
            table_rows["fact_kline"] = [
                row for row in table_rows["fact_kline"] if row["open_time"] < MIDWAY
            ]
        table_rows["news_fact"] = table_rows["news_fact"][:150]
        cutoff_column, cutoff = (
            ("received_at", MIDWAY)
            if name == "stream_feed_verdicts"
            else ("msg_id", 40)
        )
        table_rows["kline_feed"] = [
            row for row in table_rows["kline_feed"] if row[cutoff_column] < cutoff
        ]
        with failing_write(table, occurrence, warehouse):
            job(
                session,
                write_source(job_dir / "earlier", **table_rows),
                warehouse,
                batches=2,
            )
        resumed_df = job(session, awkward_source, warehouse, batches=1)
        assert_same_rows(resumed_df, run_reference_query(awkward_source, name))

    yield from run_concurrently(request, check_restart)


@pytest.mark.parametrize(
    ("name", "table", "occurrence"),
    [
        ("stream_load_klines", "fact_kline", 2),
        ("stream_feed_verdicts", "kline_feed_verdicts", 2),
        ("reconcile_feed_replay", "kline_feed_reconciliation", 2),
        ("stream_live_candles", "live_kline", 2),
        ("stream_resample_klines", "resampled_kline", 1),
        ("stream_indicators", "live_indicator", 2),
        ("stream_predict_signals", "live_prediction", 2),
        ("stream_settle_signals", "fact_prediction_result", 2),
        ("stream_news_sentiment", "news_sentiment_agg_fact", 2),
    ],
)
def test_stream_resumes_after_batch_failure_and_processes_new_data(
    request, stream_restarts, name, table, occurrence
):
    stream_restarts[request.node.name].result()


def test_adjacent_feed_ranges_match_full_replay_with_bounded_batches(
    spark, awkward_source, warehouse
):
    job = get_all_jobs()["reconcile_feed_replay"]
    job(spark, awkward_source, warehouse, from_msg_id=30, batch_messages=30, batches=1)
    report_df = job(spark, awkward_source, warehouse, to_msg_id=29, batches=1)
    assert_same_rows(
        report_df, run_reference_query(awkward_source, "reconcile_feed_replay")
    )
    batch_paths = Path(warehouse).glob("_replays/*/inbox/cut-*")
    batch_sizes = [
        spark.read.parquet(str(path)).select("msg_id").distinct().count()
        for path in batch_paths
    ]
    assert len(batch_sizes) == 3 and max(batch_sizes) <= 30
