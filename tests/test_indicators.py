from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, isnotnull

from tests import awkward
from tests.support import (
    HOUR,
    START,
    assert_same_rows,
    make_candle,
    collect_records,
    write_source,
)
from wickwork.operators import indicators
from wickwork.operators.features import STATE, compute_features, resume_features
from wickwork.plans import indicators as jobs
from wickwork.sources import tables
from wickwork.sources.warehouse import Warehouse

COLUMNS = [name.lower() for name in indicators.NAMES]


def create_candles_df(spark, source_dir, candles):
    return Warehouse(spark, write_source(source_dir, fact_kline=candles)).read(
        tables.CANDLES
    )


def compute_indicator_rows(spark, source_dir, candles):
    return collect_records(
        compute_features(create_candles_df(spark, source_dir, candles), COLUMNS),
        "open_time",
    )


def test_indicators_are_null_until_warmup_completes(spark, tmp_path):
    rows = compute_indicator_rows(
        spark,
        tmp_path,
        awkward.generate_random_walk(random.Random(1), range(201), "50", "0.1"),
    )
    first_valid_positions = {
        name: min(row["position"] for row in rows if row[name] is not None)
        for name in COLUMNS
    }
    assert first_valid_positions == {
        **dict.fromkeys(["price", "obv"], 1),
        **dict.fromkeys(["sma14", "bb_up14", "bb_down14", "bb_width"], 14),
        **dict.fromkeys(["rsi14", "atr14", "plus_di14", "minus_di14"], 15),
        **dict.fromkeys(["stoch_rsi", "adx14"], 28),
        **{f"ema{period}": period for period in (9, 20, 21, 50, 200)},
        **{"macd": 26, "macd_signal": 34, "macd_hist": 34},
    }


def test_uptrend_then_drop_matches_hand_computed_values(spark, tmp_path):
    closes = [*range(1, 16), 8]
    candles = [
        make_candle(offset, close, close + 1, close - 1, 10)
        for offset, close in enumerate(closes)
    ]
    *_, peak_row, drop_row = compute_indicator_rows(spark, tmp_path, candles)

    expected_at_peak = {
        "sma14": 8.5,
        "ema9": 11,
        "rsi14": 100,
        "atr14": 2,
        "plus_di14": 50,
        "obv": 140,
    }
    expected_after_drop = {
        "ema9": 11 + 0.2 * (8 - 11),
        "rsi14": 100 * 13 / (13 + 7),
        "atr14": (13 * 2 + 8) / 14,
        "plus_di14": 100 * 13 / 34,
        "minus_di14": 100 * 7 / 34,
        "obv": 130,
    }
    assert {name: peak_row[name] for name in expected_at_peak} == pytest.approx(
        expected_at_peak
    )
    assert {name: drop_row[name] for name in expected_after_drop} == pytest.approx(
        expected_after_drop
    )


def test_constant_prices_produce_exact_zeros_across_blocks(small_blocks, tmp_path):
    last_row = compute_indicator_rows(
        small_blocks, tmp_path, [make_candle(offset, "0.1") for offset in range(210)]
    )[-1]
    assert {
        last_row[name]
        for name in ("macd", "macd_hist", "atr14", "adx14", "bb_width", "obv")
    } == {0}
    assert {last_row[name] for name in ("sma14", "ema200", "bb_up14")} == {0.1}
    assert (last_row["rsi14"], last_row["stoch_rsi"]) == (50, None)


def test_rsi_state_propagates_across_many_blocks(small_blocks, tmp_path):
    candles = [
        make_candle(offset, close)
        for offset, close in enumerate([10, 13, *[12] * 2_000])
    ]
    features_df = compute_features(
        create_candles_df(small_blocks, tmp_path, candles), ["rsi14"]
    )
    assert collect_records(features_df, "open_time")[-1]["rsi14"] == pytest.approx(75)


def test_preserves_tick_precision_at_max_price(spark, tmp_path):
    base_price = Decimal("9999999999")
    tick = Decimal("1e-10")
    candles = [
        make_candle(offset, base_price + tick * (offset % 2)) for offset in range(15)
    ]
    last_row = compute_indicator_rows(spark, tmp_path, candles)[-1]
    assert last_row["bb_width"] == pytest.approx(2e-10 / 9999999999, rel=1e-12, abs=0)
    assert last_row["atr14"] == pytest.approx(1e-10, rel=1e-12, abs=0)
    assert last_row["rsi14"] == pytest.approx(50)


@pytest.mark.parametrize("step", ["0", "0.0000000001", "-12345678.1234567891"])
def test_regression_fits_linear_prices_exactly(spark, tmp_path, step):
    candles = [
        make_candle(offset, Decimal("987654321.3") + offset * Decimal(step))
        for offset in range(50)
    ]
    (row,) = collect_records(
        jobs.price_regression(spark, write_source(tmp_path, fact_kline=candles))
    )
    assert (row["sigma"], row["zone"], row["r2"]) == (
        0,
        "NEUTRAL",
        None if step == "0" else 1,
    )
    assert row["slope"] == pytest.approx(float(step), rel=1e-12, abs=0)


def test_features_have_no_lookahead_bias(spark, awkward_source):
    candles_df = Warehouse(spark, awkward_source).read(tables.CANDLES)
    is_before_cutoff = col("open_time") < START + 250 * HOUR
    assert_same_rows(
        compute_features(candles_df.filter(is_before_cutoff), COLUMNS),
        compute_features(candles_df, COLUMNS).filter(is_before_cutoff),
    )


def test_resuming_from_savepoint_matches_full_recompute(small_blocks, tmp_path):
    candles = awkward.generate_random_walk(random.Random(2), range(400), "50", "0.1")
    candles_df = create_candles_df(small_blocks, tmp_path, candles)
    empty_savepoints_df = Warehouse(small_blocks, tmp_path).read(tables.SAVEPOINTS)
    full_df = resume_features(candles_df, empty_savepoints_df, COLUMNS)
    savepoint_df = full_df.filter(isnotnull(STATE) & (col("position") == 128))

    remaining_df = candles_df.filter(col("open_time") >= candles[127]["open_time"])
    resumed_df = resume_features(remaining_df, savepoint_df, COLUMNS)
    assert_same_rows(
        *(df.filter("position > 141").drop(STATE) for df in (resumed_df, full_df))
    )


def test_unpivot_and_pivot_round_trip(spark, awkward_source):
    candles_df = Warehouse(spark, awkward_source).read(tables.CANDLES)
    wide_df = compute_features(candles_df, COLUMNS, keep=["close_time"]).drop(
        "position"
    )
    assert_same_rows(indicators.to_wide(indicators.to_long(wide_df)), wide_df)


def test_export_rounds_half_away_from_zero_and_quarantines_overflow(
    spark, tmp_path, warehouse
):
    closes_and_volumes = [
        (5, 0),
        (4, "0.000000005"),
        (5, "0.000000009"),
        (6, "1.234567891"),
        (7, 10**10),
    ]
    candles = [
        make_candle(offset, close, volume=volume)
        for offset, (close, volume) in enumerate(closes_and_volumes)
    ]
    source = write_source(tmp_path / "source", fact_kline=candles)
    for _ in range(2):
        (counts,) = collect_records(
            jobs.export_indicator_families(spark, source, warehouse)
        )
    assert (counts["exported"], counts["zeros"], counts["overflowed"]) == (4, 2, 1)

    (partition_dir,) = (tmp_path / "warehouse").glob(
        "indicator_export/load=*2-*/family=volume"
    )
    exported_values = [
        row["indicator_value"]
        for row in collect_records(spark.read.parquet(str(partition_dir)), "open_time")
    ]
    assert exported_values == [
        Decimal(text) for text in ("0", "-0.00000001", "0", "1.23456790")
    ]
