"""Deduplication, ranking, surrogate ID and join helpers, independent of physical row order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.types import NumericType, TimestampType

from wickwork.operators.blocks import get_block_rows

_SALT, _SALTS = "_salt", 32

# Spark's broadcast threshold must allow for rows of any width. This many narrow numeric rows take
# only tens of MB in memory, and broadcasting them avoids shuffling a table hundreds of times larger.
_NARROW_ROWS, _NARROW_COLUMNS = 500_000, 6
_NARROW_BYTES = 8 * _NARROW_ROWS * _NARROW_COLUMNS


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``rank_column``.

    Spark also applies the limit before the shuffle, so a hot key adds no extra cost.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the first row. Omit ``order_by`` only for exact duplicates."""
    return top_per_key(df, key, order_by or key, 1, "_rank").drop("_rank")


def with_surrogate_ids(
    df: DataFrame, id_column: str, key: Sequence[str], after: int, most_rows: int
) -> DataFrame:
    """Assign each row a unique ID greater than ``after``, deterministic across task retries.

    Rows are hashed into buckets by their unique ``key``, and IDs are interleaved across buckets.
    """
    num_buckets = most_rows // get_block_rows(df.sparkSession) + 1
    bucket = pmod(xxhash64(*key), num_buckets)
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("long") - 1
    )
    return df.withColumn(id_column, row_index * num_buckets + bucket + (after + 1))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a much smaller lookup table on potentially skewed keys. See ``salt_join_keys``."""
    df, lookup, join_keys = salt_join_keys(df, lookup, join_keys, spread_by)
    return df.join(lookup, join_keys, how).drop(_SALT)


def salt_join_keys(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], spread_by: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both DataFrames and the join keys, prepared for a skew-resistant join.

    ``lookup`` is broadcast if it is known to be small enough, so materialize it first. Otherwise
    it is replicated per salt value, and ``df`` is salted with a hash of the ``spread_by`` column.
    """
    if can_broadcast(lookup):
        return df, broadcast(lookup), list(join_keys)
    return (
        df.withColumn(_SALT, pmod(F.hash(spread_by), _SALTS)),
        lookup.withColumn(_SALT, explode(sequence(lit(0), lit(_SALTS - 1)))),
        [*join_keys, _SALT],
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits Spark's broadcast threshold, or is narrow with a low row count.

    Returns False if broadcast joins are disabled for the session.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if not 0 < threshold < estimated_bytes <= _NARROW_BYTES:
        return estimated_bytes <= threshold
    is_narrow = len(df.columns) <= _NARROW_COLUMNS and all(
        isinstance(field.dataType, NumericType | TimestampType) for field in df.schema
    )
    return is_narrow and df.count() <= _NARROW_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if can_broadcast(df) else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
