"""Test reports against hand-calculated results on small synthetic tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import (
    HOUR,
    HOURLY_INTERVAL_ID,
    START,
    make_article,
    make_candle,
    column,
    collect_records,
    result,
    rule,
    signal,
    write_source,
)
from wickwork.functions.columns import ratio_sort_key
from wickwork.plans import (
    audit,
    performance,
    regimes,
    sentiment,
)
from wickwork.sources import tables
from wickwork.sources.literal import create_literal_df
from wickwork.sources.warehouse import Warehouse

# Five-day folds start a day before START and 96 hours after it.
SECOND_FOLD_START = START + 96 * HOUR
ALPHA = [{"symbol_name": "AAA", "aliases": [{"token": "alpha", "relevance": 1.0}]}]


def values(df, *sort_columns):
    def round_float(value):
        return round(value, 9) if isinstance(value, float) else value

    return [
        tuple(map(round_float, row.values()))
        for row in collect_records(df, *sort_columns)
    ]


def make_metric_value(hour, metric_id, value="1", symbol_id=1):
    candle_key = {
        "symbol_id": symbol_id,
        "interval_id": HOURLY_INTERVAL_ID,
        "calculating_at": START + hour * HOUR,
    }
    return candle_key | {"metric_id": metric_id, "metric_value": Decimal(value)}


@pytest.fixture(scope="module")
def four_trades(tmp_path_factory):
    """Write trades with rule baskets {a}, {b}, {a, b} and {a}, plus three pending signals."""
    return write_source(
        tmp_path_factory.mktemp("trades"),
        dim_metric=[
            rule("a", weight="2", trial_weights=[Decimal(2)]),
            rule("b", weight="2", trial_weights=[Decimal(0)]),
        ],
        fact_prediction=[
            *map(signal, (0, 1, 2, 96, 200, 201)),
            signal(202, "SELL", symbol_id=2),
        ],
        fact_prediction_result=[
            result(1, 2, 1),
            result(2, -1, 2),
            result(3, 5, 100),
            result(4, -3, 97),
        ],
        fact_metric_value=[
            *(make_metric_value(hour, 1) for hour in (0, 2, 96, 200, 201)),
            *(make_metric_value(hour, 2) for hour in (1, 2, 200)),
            make_metric_value(96, 2, "0"),
        ],
    )


def test_training_excludes_trades_confirmed_during_test_period(spark, four_trades):
    folds_df = performance.rolling_validation(spark, four_trades).drop("symbol_id")
    assert values(folds_df, "test_start") == [
        (START - 24 * HOUR, 0, None, None, 3, 0.666666667, 2),
        (SECOND_FOLD_START, 2, 0.5, 0.5, 1, 0, -3),
    ]


@pytest.mark.parametrize(
    ("filters", "ids"),
    [
        ({"pairs": ["BBB"]}, [7]),
        ({"types": ["BUY"]}, [1, 2, 3, 4, 5, 6]),
        ({"statuses": ["WIN", "PENDING"]}, [1, 3, 5, 6, 7]),
        ({"start": "2024-08-05"}, [4, 5, 6, 7]),
        ({"end": "2024-08-05"}, [1, 2, 3]),
    ],
)
def test_find_signals_applies_each_filter(spark, four_trades, filters, ids):
    assert (
        column(performance.find_signals(spark, four_trades, **filters), "prediction_id")
        == ids
    )


def test_ratio_sort_key_orders_ratios_beyond_double_precision(spark):
    base = 10**17
    rows = [(base, base + 1), (3 * base, 3 * base + 3), (base + 1, base + 2), (7, 2)]
    sort_keys_df = create_literal_df(spark, rows, "a long, b long").select(
        ratio_sort_key(col("a"), col("b"))
    )
    first, equivalent, larger, largest = (row[0] for row in sort_keys_df.collect())
    assert first == equivalent < larger < largest


def test_regime_radar_on_linear_uptrend(spark, tmp_path):
    # Prices only rise, the bands narrow relative to the price, and MACD equals its signal line.
    rows = [make_candle(slot, 100 + slot, 101 + slot, 99 + slot) for slot in range(70)]
    source = write_source(
        tmp_path, fact_kline=rows, fact_prediction=[*map(signal, (70, 30, 99))]
    )
    radar = values(regimes.regime_radar(spark, source), "prediction_id")
    assert radar == [(1, 1, 0, 0.666666667), (2, 1, None, None)]


def test_news_price_reaction_excludes_stale_prices(spark, tmp_path):
    source = write_source(
        tmp_path,
        dim_symbol=ALPHA,
        fact_kline=[
            make_candle(0, 100),
            make_candle(2, 110),
            make_candle(4, 90),
            make_candle(21, 50),
        ],
        news_fact=[make_article("alpha", 1, 0.5)],
    )
    assert values(sentiment.news_price_reaction(spark, source), "hours_after") == [
        ("untagged", "POSITIVE", 2, 1, 10, 10, 1),
        ("untagged", "POSITIVE", 6, 1, -10, 10, 0),
    ]


def test_check_keys_detects_duplicate_signals_with_different_ids(spark, tmp_path):
    source = write_source(
        tmp_path, fact_prediction=[signal(0), signal(0), signal(0, "SELL")]
    )
    report_df = audit.check_keys(spark, source).filter("table_name = 'fact_prediction'")
    assert values(report_df) == [("fact_prediction", 3, 0, 1)]


def test_check_foreign_keys_lists_orphans_and_dry_runs_cleanup(
    spark, tmp_path, warehouse
):
    metric_values = [
        make_metric_value(0, 1),
        make_metric_value(1, 1),
        make_metric_value(0, 9),
        make_metric_value(0, 1, symbol_id=7),
    ]
    source = write_source(
        tmp_path / "source", dim_metric=[rule("a")], fact_metric_value=metric_values
    )
    report_df = audit.check_foreign_keys(
        spark, source, warehouse, {"metric_id": "metric_code = 'a'"}
    )
    assert report_df.count() == 11
    assert values(
        report_df.filter("checked > 0").drop("table_name"), "column_name"
    ) == [
        ("interval_id", 4, 0, 0, 0),
        ("metric_id", 4, 1, 3, 1),
        ("symbol_id", 4, 1, 0, 0),
    ]
    orphans_df = Warehouse(spark, source, warehouse).read(tables.ORPHANS)
    assert column(orphans_df, "value", "column_name") == ["9", "7"]
