"""Read and decode raw messages from the Kafka candle topic.

A message is a JSON object with the strings ``symbol`` and ``interval``, the integer ``open_time``
in epoch milliseconds, the boolean ``closed``, and ``open``, ``high``, ``low``, ``close`` and
``volume`` as decimal strings. Decoding never fails: every message gets a validation status in the
``verdict`` column.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_extract_all,
    schema_of_variant,
    struct,
    timestamp_millis,
    transform,
    trim,
    upper,
    when,
)

from wickwork.functions.columns import prevent_inlining, is_true
from wickwork.functions.times import bucket_start, add_seconds
from wickwork.keys import OHLCV_COLUMNS, CANDLE_KEY
from wickwork.operators.candles import has_invalid_prices

OK = "ok"
UNCLOSED = "unclosed"
UNKNOWN_SYMBOL = "unknown_symbol"

FIRST_YEAR, LAST_YEAR = 2000, 2099
MAX_TOPIC_PARTITIONS = 2**16


class Field(NamedTuple):
    """A message field with its JSON type, target column and Spark data type."""

    name: str
    kind: str
    column: str
    data_type: str


FIELDS = (
    Field("symbol", "STRING", "symbol", "string"),
    Field("interval", "STRING", "interval_name", "string"),
    Field("open_time", "BIGINT", "millis", "bigint"),
    Field("open", "STRING", "open_price", "decimal(20,10)"),
    Field("high", "STRING", "high_price", "decimal(20,10)"),
    Field("low", "STRING", "low_price", "decimal(20,10)"),
    Field("close", "STRING", "close_price", "decimal(20,10)"),
    Field("volume", "STRING", "volume", "decimal(38,18)"),
    Field("closed", "BOOLEAN", "closed", "boolean"),
)

# Matches the space-separated OHLCV values if all fit their decimal types without rounding.
_PLAIN_AMOUNTS_PATTERN = (
    r"\A(?>0*\d{1,10}(\.\d{1,10}0*)? ){4}0*\d{1,20}(\.\d{1,18}0*)?\z"
)

# The canonical format producers normally send: exactly these fields, in order, without whitespace.
_CANONICAL_TYPE_PATTERNS = {
    "STRING": r'"[\w.]*"',
    "BIGINT": r"[1-9]\d*",
    "BOOLEAN": "(?:true|false)",
}
_CANONICAL_FIELDS_PATTERN = ",".join(
    f'"{field.name}":{_CANONICAL_TYPE_PATTERNS[field.kind]}' for field in FIELDS
)
_CANONICAL_MESSAGE_PATTERN = rf"\A\{{{_CANONICAL_FIELDS_PATTERN}\}}\z"
_CANONICAL_VALUE_PATTERN = r':"?([\w.]*)'

# Read fields as variants, because Spark would otherwise silently coerce numbers to strings.
_MESSAGE_FIELDS = ", ".join(f"`{field.name}`: variant" for field in FIELDS)
_ENVELOPE_SCHEMA = (
    f"parts array<struct<{_MESSAGE_FIELDS}, seal: string>>, unreadable string"
)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    ending_offsets: str | None = None,
    batch_messages: int = 1_000_000,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Kafka topic as a stream of raw messages. Requires Spark's Kafka connector.

    If ``ending_offsets`` is set, read that offset range as a batch instead. ``options`` are passed
    to the connector unchanged, for example ``kafka.sasl.jaas.config``.
    """
    if ending_offsets is None:
        reader = spark.readStream.option("maxOffsetsPerTrigger", batch_messages)
    else:
        reader = spark.read.option("endingOffsets", ending_offsets)
    connection_options = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    reader_options = {
        **connection_options,
        "startingOffsets": starting_offsets,
        **(options or {}),
    }
    return from_kafka_records(reader.load(format="kafka", **reader_options))


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to the feed schema. IDs preserve order per partition, and thus per pair."""
    return records_df.select(
        (col("offset") * MAX_TOPIC_PARTITIONS + col("partition")).alias("msg_id"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("received_at"),
    )


def decode(
    feed_df: DataFrame, symbols_df: DataFrame, intervals_df: DataFrame
) -> DataFrame:
    """Parse each message into typed candle columns where possible and assign its ``verdict``.

    Supports batch and streaming input. Only rejected messages keep their payload.
    """
    parsed_df = (
        _parse_typed_fields(feed_df)
        .join(intervals_df, "interval_name", "left")
        .join(
            symbols_df.select("symbol_id", col("symbol_name").alias("symbol")),
            "symbol",
            "left",
        )
    )
    interval_seconds = col("interval_seconds")
    verdict = (
        when(isnotnull("flaw"), col("flaw"))
        .when(has_invalid_prices(), "bad_prices")
        .when(isnull("interval_id"), "unknown_interval")
        .when(
            bucket_start("open_time", interval_seconds) != col("open_time"),
            "misaligned",
        )
        .when(isnull("symbol_id"), UNKNOWN_SYMBOL)
        .when(~col("closed"), UNCLOSED)
        .otherwise(OK)
    )
    return parsed_df.withColumn("verdict", prevent_inlining(verdict)).select(
        "msg_id",
        "msg_key",
        "received_at",
        "verdict",
        when(is_rejected(), col("payload")).alias("payload"),
        "symbol",
        *CANDLE_KEY,
        add_seconds("open_time", interval_seconds).alias("close_time"),
        *OHLCV_COLUMNS,
        "closed",
    )


def is_rejected() -> Column:
    """Return whether a message failed validation. Unclosed candles are valid but not loaded."""
    return ~col("verdict").isin(OK, UNCLOSED)


def accepted(messages_df: DataFrame) -> DataFrame:
    return messages_df.filter(col("verdict") == OK)


def _parse_typed_fields(feed_df: DataFrame) -> DataFrame:
    """Parse payloads into the typed ``FIELDS`` columns, recording any format error in ``flaw``."""
    # Fast path: canonical messages skip the JSON parser, which is several times slower.
    canonical_values = regexp_extract_all("payload", lit(_CANONICAL_VALUE_PATTERN))
    fast_path = struct(
        lit(None).cast("string").alias("flaw"), canonical_values.alias("texts")
    )
    parsed = when(
        col("payload").rlike(_CANONICAL_MESSAGE_PATTERN), fast_path
    ).otherwise(_parse_json_payload())

    raw_values = {
        field.column: col("form.texts")[index] for index, field in enumerate(FIELDS)
    }
    ohlcv_text = concat_ws(" ", *(raw_values[column] for column in OHLCV_COLUMNS))
    start_ms = _year_start_millis(FIRST_YEAR)
    end_ms = _year_start_millis(LAST_YEAR + 1)
    is_time_in_range = (
        raw_values["millis"].try_cast("bigint").between(start_ms, end_ms - 1)
    )
    has_valid_values = is_true(
        ohlcv_text.rlike(_PLAIN_AMOUNTS_PATTERN) & is_time_in_range
    )
    error_code = coalesce("form.flaw", when(~has_valid_values, "bad_value"))

    # Cast only validated strings: a value such as 1e-999999999 could stall a task.
    typed_columns = {
        field.column: when(
            isnull("flaw"), raw_values[field.column].try_cast(field.data_type)
        )
        for field in FIELDS
    }
    return (
        feed_df.withColumn("form", prevent_inlining(parsed))
        .withColumn("flaw", prevent_inlining(error_code))
        .withColumns(typed_columns)
        .withColumn("symbol", upper(trim("symbol")))
        .withColumn("open_time", timestamp_millis("millis"))
    )


def _parse_json_payload() -> Column:
    """Parse any payload into a struct of its error code (``flaw``) and raw values (``texts``)."""
    # The parser stops after the first JSON value. To detect trailing content, wrap the payload in
    # an envelope and follow it with a sentinel holding its byte length.
    sentinel = octet_length("payload").cast("string")
    wrapped = concat(
        lit('{"parts":['), "payload", lit(',{"seal":'), sentinel, lit("}]}")
    )

    def validate(envelope: Column) -> Column:
        message = get(envelope["parts"], 0)
        trailer = get(envelope["parts"], 1)
        is_object = (
            envelope["unreadable"].isNull()
            & message.isNotNull()
            & (trailer["seal"] == sentinel)
        )
        values = array(*(message[field.name] for field in FIELDS))
        json_types = transform(values, lambda value: schema_of_variant(value))
        error_code = (
            when(~is_true(is_object), "malformed")
            .when(
                ~is_true(forall(json_types, lambda json_type: json_type != "VOID")),
                "missing_field",
            )
            .when(json_types != lit([field.kind for field in FIELDS]), "bad_value")
        )
        return struct(
            error_code.alias("flaw"), values.try_cast("array<string>").alias("texts")
        )

    return transform(
        array(from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON)), validate
    )[0]


def _year_start_millis(year: int) -> int:
    return int(datetime(year, 1, 1, tzinfo=UTC).timestamp()) * 1000
