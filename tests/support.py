"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from wickwork.operators.blocks import BLOCK_ROWS_SETTING
from wickwork.plans.sql import SqlStatements
from wickwork.sources import tables
from wickwork.sources.folders import Folder

START = datetime(2024, 8, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)

INTERVAL_SECONDS = {
    "15m": 900,
    "30m": 1800,
    "1h": 3600,
    "2h": 7200,
    "1d": 86400,
    "1s": 1,
}
INTERVAL_IDS = {
    name: interval_id for interval_id, name in enumerate(INTERVAL_SECONDS, start=1)
}
HOURLY_INTERVAL_ID = INTERVAL_IDS["1h"]

# Exercise the large-data code paths on small inputs: split series into multiple blocks, split
# blocks across Arrow batches, and disable broadcasting of lookup tables.
SMALL_BLOCKS_CONF = {
    BLOCK_ROWS_SETTING: "45",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<decimal(6,2)>": pa.list_(pa.decimal128(6, 2)),
    "array<struct<token:string,relevance:double>>": pa.list_(
        pa.struct({"token": pa.string(), "relevance": pa.float64()})
    ),
    **{
        f"decimal({precision},{scale})": pa.decimal128(precision, scale)
        for precision, scale in [(6, 2), (8, 4), (10, 4), (20, 10), (38, 18)]
    },
}

_failures: dict[str, Iterator[int]] = {}


def create_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def with_fault_injection(write: Callable) -> Callable:
    """Wrap ``Folder.write`` to raise the failures registered by ``failing_write``."""

    def wrapper(folder: Folder, *args, **kwargs) -> None:
        write(folder, *args, **kwargs)
        for path_fragment, countdown in list(_failures.items()):
            if path_fragment in folder.path and next(countdown) == 1:
                Path(folder.path, "_SUCCESS").unlink()
                raise OSError("the power failed")

    return wrapper


@contextmanager
def failing_write(
    table: str, occurrence: int = 1, warehouse: str = ""
) -> Iterator[None]:
    """Fail the ``occurrence``-th load of ``table`` before commit and expect the block to raise.

    Applies to all warehouses unless ``warehouse`` is given.
    """
    path_fragment = f"{warehouse}/{table}/load="
    _failures[path_fragment] = itertools.count(occurrence, -1)
    try:
        with pytest.raises(Exception, match="power failed"):
            yield
    finally:
        del _failures[path_fragment]


def run_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` with the parameters of each selected test that uses the requesting fixture.

    A single small job leaves most cores idle, so the checks run in a thread pool.
    """
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            item.name: pool.submit(check, **item.callspec.params) for item in test_items
        }
        pool.shutdown(cancel_futures=True)


def write_source(source_dir: Path, **rows: list[dict]) -> str:
    """Write ``rows``, keyed by table name, as Parquet source tables and return the directory path.

    Unspecified tables are empty, except for the default intervals and the symbols AAA and BBB.
    If a row omits the table's first column, it defaults to the 1-based row number.
    """
    defaults = {
        "dim_symbol": [{"symbol_name": "AAA"}, {"symbol_name": "BBB"}],
        "dim_interval": [
            {"interval_name": name, "interval_seconds": seconds}
            for name, seconds in INTERVAL_SECONDS.items()
        ],
    }
    source_dir.mkdir(parents=True, exist_ok=True)
    for spec in tables.INPUT_TABLES:
        column_types = (tables.CANDLES if spec == tables.CANDLE_HISTORY else spec).types
        schema = pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in column_types.items()}
        )
        table_rows = (defaults | rows).get(spec.name, [])
        rows_with_ids = [
            {schema.names[0]: row_id} | row
            for row_id, row in enumerate(table_rows, start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows_with_ids, schema),
            source_dir / f"{spec.name}.parquet",
        )
    return str(source_dir)


def make_candle(
    offset: float,
    close,
    high=None,
    low=None,
    volume=1,
    symbol_id=1,
    interval="1h",
    **others,
) -> dict:
    """Build a candle row that opens ``offset`` intervals after ``START``."""
    duration = timedelta(seconds=INTERVAL_SECONDS[interval])
    prices = {"open": close, "high": high, "low": low, "close": close}
    return {
        "symbol_id": symbol_id,
        "interval_id": INTERVAL_IDS[interval],
        **{
            f"{name}_price": Decimal(str(close if price is None else price))
            for name, price in prices.items()
        },
        "volume": Decimal(str(volume)),
        "open_time": START + offset * duration,
        "close_time": START + (offset + 1) * duration,
    } | others


def make_feed_message(
    offset: float, price="10", symbol="AAA", interval="1h", **overrides
) -> dict:
    """Build a feed row for a closed candle, applying ``overrides`` to its payload."""
    open_time = START + offset * timedelta(seconds=INTERVAL_SECONDS.get(interval, 3600))
    payload = {
        "symbol": symbol,
        "interval": interval,
        "open_time": round(open_time.timestamp() * 1000),
        **dict.fromkeys(["open", "high", "low", "close"], str(price)),
        "volume": "1",
        "closed": True,
    }
    return {
        "payload": json.dumps(payload | overrides),
        "received_at": open_time + 2 * HOUR,
    }


def signal(
    hour: float, side="BUY", entry=100.0, target=104.0, stop=98.0, **others
) -> dict:
    return {
        "symbol_id": 1,
        "interval_id": HOURLY_INTERVAL_ID,
        "signal_time": START + hour * HOUR,
        "signal_type": side,
        "entry_price": entry,
        "take_profit_price": target,
        "stop_loss_price": stop,
        "market_score": 0.0,
        "market_bias": "SIDEWAY",
        "status": "PENDING",
    } | others


def result(prediction_id: int, pnl_pct: float, hour: float, **others) -> dict:
    return {
        "prediction_id": prediction_id,
        "result_status": "WIN" if pnl_pct > 0 else "LOSS",
        "exit_price": 100 + pnl_pct,
        "pnl_pct": pnl_pct,
        "confirmed_at": START + hour * HOUR,
        "created_at": START + hour * HOUR,
    } | others


def rule(
    code: str, indicator="RSI14", direction="ABOVE", weight="1", side="BUY", **others
) -> dict:
    thresholds = {
        name: Decimal(others.pop(name)) for name in list(others) if "threshold" in name
    }
    return {
        "metric_code": code,
        "metric_name": code,
        "indicator_name": indicator,
        "window_size": 1,
        "window_unit": "HOUR",
        "direction": direction,
        "side": side,
        "category": "trend",
        "metric_weight": Decimal(weight),
        **thresholds,
    } | others


def make_article(title: str, hour: float = 0, score: float = 0.0, **others) -> dict:
    return {
        "title": title,
        "url": f"https://news.example/{title}/{hour}",
        "sentiment_score": score,
        "created_date": START + hour * HOUR,
    } | others


def collect_records(rows: DataFrame | pa.Table, *order_by: str) -> list[dict]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def column(rows: DataFrame, name: str, *order_by: str) -> list:
    return [row[name] for row in collect_records(rows, *(order_by or [name]))]


def run_sql(source: str | Path, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for spec in tables.INPUT_TABLES:
            connection.sql(
                f"CREATE TABLE {spec.name} AS FROM '{source}/{spec.name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def run_reference_query(source: str | Path, name: str) -> pa.Table:
    """Run the SQL statement ``name`` in DuckDB against the tables in ``source``."""
    return run_sql(source, SqlStatements().query(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows match in any order, with a tolerance for floating-point columns only."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.schema.names == expected.schema.names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.schema.names:
        left, right = actual[name], expected[name]
        assert left.type == right.type, f"{name} is {left.type}, not {right.type}"
        if left.equals(right):
            continue
        if pa.types.is_floating(left.type):
            is_match = np.isclose(
                left.to_numpy(), right.to_numpy(), 1e-8, 1e-10, equal_nan=True
            )
            is_match &= left.is_null().to_numpy() == right.is_null().to_numpy()
        else:
            is_match = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())], bool
            )
        mismatches = np.flatnonzero(~is_match)
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, first {left[mismatches[0]]} for {right[mismatches[0]]}"
            f" in {actual.take(mismatches[:1]).to_pylist()}"
        )


def _sort_rows(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
