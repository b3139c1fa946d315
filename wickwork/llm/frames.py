"""Shared Spark helpers for the operators: join keys, salting, materialization and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickwork.llm.arrays import lengths_to_offsets, run_start_mask
from wickwork.session import ship_package
from wickwork.sources.folders import materialize, session_settings

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text a task processes at once. Intermediate arrays take tens of bytes per input byte.
SLICE_BYTES = 1 << 20

_NUM_SALTS = 64
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitize_text(column: str = "text") -> Column:
    """Return the text with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def document_key() -> Column:
    """Build a join key that identifies a document even if its id is null or not unique."""
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64(sanitize_text())
    return struct(doc_id.alias("doc_id"), text_hash.alias("text_hash"))


def pack_rows(df: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and pack all columns into a ``row`` struct to avoid column name collisions."""
    # Materialized keys have nullable fields. Casting in the join would cause an extra shuffle.
    nullable_type = df.select(key).schema[0].dataType.simpleString()
    return df.select(key.cast(nullable_type).alias("key"), struct("*").alias("row"))


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``extra_cols``, replacing columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *extra_cols)


def stored(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Materialize ``df`` in shared scratch space and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, lasting)


def salt(*cols: Column | str) -> Column:
    """Build a salt column: an extra join key that spreads a skewed key across many tasks."""
    return pmod(xxhash64(*cols), lit(_NUM_SALTS)).cast("int").alias("salt")


def collect_salt_mask() -> Column:
    """Aggregate the salts of a group into one bit mask."""
    return bit_or(expr("shiftleft(1L, salt)")).alias("salts")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Replicate each group's row once per salt in its mask, so rare keys get just one copy."""
    all_salts = sequence(lit(0), lit(_NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda value: bit_get("salts", value) == 1)
    return groups.withColumn("salt", explode(used_salts)).drop("salts")


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema, prefers_large_types=_uses_large_types(df))

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                _as_arrow(*pair)
                for pair in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # Spark reuses the worker, and Arrow's pool would otherwise retain this task's freed memory.
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns that ``func`` computes from slices of ``input_col``, without a shuffle.

    They replace columns of the same name. If ``keep`` is given, only those columns pass through.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough = [
        field
        for field in df.schema
        if field.name.lower() not in added_schema.names
        and (keep is None or field.name in keep)
    ]

    def compute(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, 0):
            yield [*batch.columns[1:], *func(batch.column(0))]

    quoted = (f"`{field.name.replace('`', '``')}`" for field in passthrough)
    input_df = df.select(input_col, *quoted).toDF(
        *(f"_{n}" for n in range(len(passthrough) + 1))
    )
    return map_batches(input_df, compute, StructType([*passthrough, *added_schema]))


def slice_batches(
    batches: Batches, column: int | str, max_size: int = SLICE_BYTES
) -> Batches:
    """Slice batches to ``max_size`` bytes or list items of ``column``, with at least one row."""
    for batch in batches:
        values = batch.column(column)
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(length_func(values).to_numpy() + 1)
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_size, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def align_batches_to_groups(batches: Batches, column: str) -> Batches:
    """Rebatch input sorted by ``column`` so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_start = np.flatnonzero(
            run_start_mask(batch.column(column).to_numpy())
        ).max(initial=0)
        if last_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_start)])
            pending = []
        pending.append(batch.slice(last_start))
    if pending:
        yield pa.concat_batches(pending)


def _as_arrow(column: pa.Array | np.ndarray | list, dtype: pa.DataType) -> pa.Array:
    return (
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
    )


def _uses_large_types(df: DataFrame) -> bool:
    return (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
