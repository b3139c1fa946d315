from __future__ import annotations

import json
from decimal import Decimal
from unittest.mock import MagicMock, patch

import pytest

from tests.support import (
    START,
    assert_same_rows,
    make_candle,
    column,
    make_feed_message,
    collect_records,
    run_reference_query,
    write_source,
)
from wickwork.plans import candles, ingest
from wickwork.sources import feed, tables
from wickwork.sources.literal import create_literal_df
from wickwork.sources.warehouse import Table, Warehouse

VALID_PAYLOAD = make_feed_message(0)["payload"]

# (payload, expected verdict) pairs. Most payloads are deliberately invalid.
VALIDATION_CASES = [
    *(
        (payload, "malformed")
        for payload in (
            None,
            "",
            "null",
            f"[{VALID_PAYLOAD}]",
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD * 2,
        )
    ),
    *(
        (f"{VALID_PAYLOAD}{suffix}", "malformed")
        for suffix in ("}", " x", ',"length":1}', ',"more":1')
    ),
    (make_feed_message(0, note=float("nan"))["payload"], "malformed"),
    ("{}", "missing_field"),
    *(
        (make_feed_message(0, **fields)["payload"], verdict)
        for fields, verdict in [
            ({"volume": None, "open": "x"}, "missing_field"),
            ({"open": 10}, "bad_value"),
            ({"symbol": 7}, "bad_value"),
            ({"closed": 1}, "bad_value"),
            ({"open_time": 1722470400000.0}, "bad_value"),
            ({"open_time": "1722470400000"}, "bad_value"),
            ({"open_time": 10**30}, "bad_value"),
            ({"open_time": 946684799999}, "bad_value"),
            ({"open_time": 4102444800000}, "bad_value"),
            *(
                ({"price": text}, "bad_value")
                for text in ("", "1.", ".5", "+1", "1 ", "1\n", "١")
            ),
            ({"price": "0.00000000001"}, "bad_value"),
            ({"price": "1e-99999999"}, "bad_value"),
            ({"volume": "1" + "0" * 20}, "bad_value"),
            ({"price": "0"}, "bad_prices"),
            ({"high": "9", "interval": "1H"}, "bad_prices"),
            ({"interval": "1H", "symbol": "X"}, "unknown_interval"),
            ({"open_time": 1722470400001, "symbol": "X"}, "misaligned"),
            ({"symbol": "\tAAA", "closed": False}, "unknown_symbol"),
            ({"closed": False}, "unclosed"),
            (
                {"symbol": " aaa ", "open_time": 946684800000, "extra": {"open": 1}},
                "ok",
            ),
            (
                {
                    "price": "0" * 50 + "9999999999.9999999999" + "0" * 50,
                    "volume": "9" * 20,
                },
                "ok",
            ),
        ]
    ),
    (f" \n{VALID_PAYLOAD}\r\n", "ok"),
    (VALID_PAYLOAD.replace("AAA", "\\u0041AA"), "ok"),
]


@pytest.mark.parametrize("layout", ["spaced", "compact"])
def test_feed_validation_assigns_expected_verdicts(spark, tmp_path, warehouse, layout):
    def format_payload(payload):
        keep_original = layout == "spaced" or payload is None
        return (
            payload
            if keep_original
            else payload.replace('": ', '":').replace(', "', ',"')
        )

    rows = [
        {"payload": format_payload(payload), "received_at": START}
        for payload, _ in VALIDATION_CASES
    ]
    source = write_source(tmp_path / "source", kline_feed=rows)
    verdicts = column(
        ingest.validate_kline_feed(spark, source, warehouse), "verdict", "msg_id"
    )
    assert (
        list(zip((payload for payload, _ in VALIDATION_CASES), verdicts))
        == VALIDATION_CASES
    )

    quarantine_df = Warehouse(spark, source, warehouse).read(tables.FEED_QUARANTINE)
    assert column(quarantine_df, "payload", "msg_id") == [
        format_payload(payload)
        for payload, verdict in VALIDATION_CASES
        if verdict not in ("ok", "unclosed")
    ]


def test_load_klines_is_idempotent(spark, awkward_source, warehouse):
    first_run_df = ingest.load_klines(spark, awkward_source, warehouse)
    assert_same_rows(
        first_run_df.drop("kline_id"),
        run_reference_query(awkward_source, "fed_candles"),
    )
    assert_same_rows(ingest.load_klines(spark, awkward_source, warehouse), first_run_df)

    store = Warehouse(spark, awkward_source, warehouse)
    for spec, id_column in [
        (tables.CANDLES, "kline_id"),
        (tables.FEED_QUARANTINE, "msg_id"),
    ]:
        ids = column(store.read(spec), id_column)
        assert len(set(ids)) == len(ids) and None not in ids


def test_replay_starts_from_given_message_id(spark, tmp_path):
    source = write_source(
        tmp_path,
        kline_feed=[
            make_feed_message(0, "1"),
            make_feed_message(1, "2"),
            make_feed_message(1, "3"),
        ],
    )
    assert column(ingest.load_klines(spark, source, from_msg_id=2), "close_price") == [
        2
    ]


def test_kafka_records_preserve_order_within_partition(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    partition_offsets = [(0, 5), (0, 6), (1, 5)]
    kafka_df = create_literal_df(
        spark,
        [
            (b"AAA", VALID_PAYLOAD.encode(), *position, START)
            for position in partition_offsets
        ],
        schema,
    )
    converted = collect_records(feed.from_kafka_records(kafka_df))
    first_id, second_id, other_id = (row["msg_id"] for row in converted)
    assert first_id < second_id and other_id not in (first_id, second_id)
    assert json.loads(converted[0]["payload"])["symbol"] == converted[0]["msg_key"]


def test_read_topic_passes_options_to_kafka_connector(spark):
    # The session is mocked and the broker address is a placeholder.
    session = MagicMock()
    ssl_options = {"kafka.security.protocol": "SSL"}
    feed.read_topic(
        session, "broker:1", "candles", batch_messages=500, options=ssl_options
    )
    session.readStream.option.assert_called_once_with("maxOffsetsPerTrigger", 500)
    assert session.readStream.option().load.call_args.kwargs == ssl_options | {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:1",
        "subscribe": "candles",
        "startingOffsets": "earliest",
    }
    feed.read_topic(session, "broker:1", "candles", ending_offsets="latest")
    session.read.option.assert_called_once_with("endingOffsets", "latest")


def test_seed_dimensions_preserves_ids_and_inserts_new_members_once(
    spark, awkward_source, warehouse
):
    members = ingest.seed_dimensions(spark, awkward_source, warehouse).toArrow()
    assert_same_rows(ingest.seed_dimensions(spark, awkward_source, warehouse), members)

    rows = collect_records(members, "name")
    assert len({(row["dimension"], row["member_id"]) for row in rows}) == len(rows)
    assert all(row["stored_id"] in (None, row["member_id"]) for row in rows)
    new_members = {
        dimension: [
            r["name"]
            for r in rows
            if r["dimension"] == dimension and not r["stored_id"]
        ]
        for dimension in ingest.DIMENSIONS
    }
    assert len(new_members.pop("indicator_type")) == 20
    assert new_members == {
        "symbol": ["NEW"],
        "interval": [],
        "metric": [],
        "tag": ["breach", "other", "policy"],
    }


def assert_is_quantile(estimate, values, quantile, slack):
    assert min(values) - 1e-9 <= estimate <= max(values) + 1e-9
    assert (
        sum(value < estimate - 1e-9 for value in values)
        <= (quantile + slack) * len(values) + 1
    )
    assert (
        sum(value <= estimate + 1e-9 for value in values)
        >= (quantile - slack) * len(values) - 1
    )


def test_feed_health_counts_are_exact_and_estimates_within_tolerance(spark, data_dir):
    source = str(data_dir / "sf0.1")
    reference = run_reference_query(source, "exact_feed_hours")
    hourly_stats = collect_records(ingest.feed_health(spark, source), "hour_start")
    for actual, expected in zip(
        hourly_stats, collect_records(reference, "hour_start"), strict=True
    ):
        lags = expected.pop("lags")
        distinct_count = expected.pop("candles")
        assert expected.items() <= actual.items()
        assert actual["distinct_candles"] == pytest.approx(
            distinct_count, rel=0.05, abs=2
        )
        for name, quantile in [("lag_p50", 0.5), ("lag_p99", 0.99)]:
            assert (actual[name] is None) == (not lags)
            if lags:
                assert_is_quantile(actual[name], lags, quantile, slack=0.005)


def test_return_quantiles_are_within_rank_tolerance(spark, data_dir):
    source = str(data_dir / "sf0.1")
    reference = run_reference_query(source, "candle_moves")
    by_interval = {row["interval_id"]: row for row in collect_records(reference)}
    estimates = collect_records(candles.return_quantiles(spark, source))
    assert len(estimates) == len(by_interval) * 2 * 7
    for row in estimates:
        values = by_interval[row["interval_id"]][row["measure"]]
        assert row["candles"] == len(values)
        assert_is_quantile(
            row["estimate"], values, row["percentile"] / 100, slack=0.001
        )


def test_interrupted_archive_loses_no_data(spark, awkward_source, warehouse):
    expected_history = run_reference_query(awkward_source, "full_kline_history").drop(
        ["tier", "differs"]
    )
    with patch.object(Table, "trim", side_effect=OSError), pytest.raises(OSError):
        candles.archive_klines(spark, awkward_source, warehouse, "2024-08-15")
    after_failure_df = candles.full_kline_history(spark, awkward_source, warehouse)
    assert_same_rows(after_failure_df.drop("tier", "differs"), expected_history)
    for _ in range(2):
        tiers_df = candles.archive_klines(
            spark, awkward_source, warehouse, "2024-08-15"
        )
        assert_same_rows(
            tiers_df, run_reference_query(awkward_source, "archive_klines")
        )


@pytest.mark.parametrize(("shortfall", "confirmed"), [("0", True), ("1e-18", False)])
def test_breakout_volume_is_compared_at_full_decimal_precision(
    spark, tmp_path, shortfall, confirmed
):
    baseline_volume = Decimal("2.000000000000000002")
    rows = [make_candle(slot, 10, volume=baseline_volume) for slot in range(20)]
    rows.append(
        make_candle(
            20, 11, volume=baseline_volume * Decimal("1.5") - Decimal(shortfall)
        )
    )
    breakouts_df = candles.volume_breakouts(
        spark, write_source(tmp_path, fact_kline=rows)
    )
    assert column(breakouts_df, "confirmed") == [confirmed]
