"""Ordered window operations on series of any length.

A window partitioned by series alone puts a whole series into one task. To avoid this skew, long
series are split into blocks of consecutive rows, and windows are partitioned by series and block:

* Frames and lags stay exact because each block starts with *overlap rows*, copies of at least as
  many preceding rows as the caller's lookback.
* Running aggregates stay exact because each block receives the aggregate of all preceding blocks.

A short series is a single block and incurs none of this overhead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wickwork.functions.columns import all_of, prevent_inlining
from wickwork.sources.folders import materialize

BLOCK_ROWS_SETTING = "spark.wickwork.blockRows"
DEFAULT_BLOCK_ROWS = 65_536

# The block size grows to stay within this block count, which bounds every broadcast in this module.
MAX_BLOCKS = 32_768
CELLS_PER_BLOCK = 32

BLOCKS_PER_TASK = 4
SKEW_SHARE_THRESHOLD = 1 / 8

POSITION = "position"  # 1-based row number within the series
BLOCK = "_block"  # 1-based block number in a split series, otherwise 0
OFFSET = "_offset"  # number of rows in the series before the block's overlap rows
NEXT_OFFSET = "_next_offset"  # offset of the next block, null in the last block
IS_OWNED = "_own"  # false for overlap rows

_CELL = "_cell"
_BOUNDARIES = "_cuts"


class RunningAggregate(NamedTuple):
    """A cumulative aggregate over a series, with a function to merge two partial results."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    value: Column | str


class BlockLayout(NamedTuple):
    """The unsplit series and any split series, with their approximate row counts."""

    whole: DataFrame
    whole_rows: int
    cut: DataFrame | None = None
    cut_rows: int = 0


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(F.sum, lambda acc, x: coalesce(acc + x, acc, x), value)


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(F.max, greatest, value)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(F.min, least, value)


@dataclass(frozen=True)
class Blocks:
    """Rows partitioned into blocks. All steps share one window, and so one shuffle and one sort."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BLOCK).orderBy(*self.order)

    def lag(self, value: Column | str, rows: int = 1) -> Column:
        return F.lag(value, rows).over(self.window)

    def with_columns(self, **columns: Column) -> Blocks:
        return replace(self, rows=self.rows.withColumns(columns))

    def narrowed(self, *columns: Column | str) -> Blocks:
        """Project to ``columns``, materializing if ``with_running`` would compute them twice."""
        rows = self.rows.select(*self.keys, *self.order, BLOCK, IS_OWNED, *columns)
        return replace(self, rows=materialize(rows) if self.is_cut else rows)

    def with_running(self, **columns: RunningAggregate) -> Blocks:
        """Add running aggregates. This drops the overlap rows, so add lags and frames first."""
        rows = self.rows.filter(IS_OWNED)
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        values = {
            name: agg.aggregate(agg.value).over(running_window)
            for name, agg in columns.items()
        }
        if not self.is_cut:
            return replace(self, rows=rows.withColumns(values))

        block_key = [*self.keys, BLOCK]
        prior_blocks = Window.partitionBy(*self.keys).orderBy(BLOCK)
        prior_blocks = prior_blocks.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = (
            rows.filter(col(BLOCK) > 0)
            .groupBy(*block_key)
            .agg(
                *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
            )
            .withColumns(
                {
                    name: agg.aggregate(name).over(prior_blocks)
                    for name, agg in columns.items()
                }
            )
            .select(*block_key, struct(*columns).alias("_carried"))
        )
        merged = {
            name: agg.merge(col("_carried")[name], values[name])
            for name, agg in columns.items()
        }
        rows = rows.join(broadcast(materialize(prefix_aggs)), block_key, "left")
        return replace(self, rows=rows.withColumns(merged).drop("_carried"))

    def result(self) -> DataFrame:
        """Return each input row exactly once, with the columns added so far."""
        return self.rows.filter(IS_OWNED).drop(BLOCK, OFFSET, NEXT_OFFSET, IS_OWNED)


def get_block_rows(spark: SparkSession) -> int:
    """Return the row count above which a group may be split across tasks."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the task count for compute-heavy work on ``rows`` rows.

    Each task gets a few blocks, and the count is a multiple of the number of cores. Spark would
    size tasks by shuffle bytes, which is a poor proxy for the downstream compute cost.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = min(rows // (BLOCKS_PER_TASK * DEFAULT_BLOCK_ROWS), MAX_BLOCKS) // cores + 1
    return waves * cores


def split_series(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], lookback: int = 0
) -> Blocks:
    """Split series with ``build_block_layout`` and add each row's ``position`` in its series."""
    unsplit_df, _, split_df, _ = build_block_layout(rows, keys, order, lookback)
    combined_df = unsplit_df if split_df is None else unsplit_df.unionByName(split_df)
    blocks = Blocks(combined_df, tuple(keys), tuple(order), is_cut=split_df is not None)
    return blocks.with_columns(
        **{POSITION: col(OFFSET) + row_number().over(blocks.window)}
    )


def build_block_layout(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], lookback: int
) -> BlockLayout:
    """Assign ``rows`` to blocks that also contain the ``lookback`` rows before each owned row.

    ``order`` must be unique within a series. Its columns and the keys are scanned up to three times
    to find the block boundaries, so materialize inputs that are expensive to compute.
    """
    keys = list(keys)
    size = max(get_block_rows(rows.sparkSession), lookback)
    total_rows, long_rows, max_rows, long_series_filter = _measure_series_sizes(
        rows, keys, size
    )
    size = max(size, math.ceil(total_rows / MAX_BLOCKS))
    single_block_columns = {
        BLOCK: lit(0),
        OFFSET: lit(0).cast("long"),
        NEXT_OFFSET: lit(None).cast("long"),
        IS_OWNED: lit(True),
    }

    # Splitting runs several small jobs, so only split a series of a few blocks if it causes skew.
    is_skewed = max_rows > SKEW_SHARE_THRESHOLD * total_rows
    if max_rows <= (size if is_skewed else BLOCKS_PER_TASK * size):
        return BlockLayout(rows.withColumns(single_block_columns), total_rows)

    # Split each series into small cells, count them exactly, then pack them into blocks.
    cell_rows = max(size // CELLS_PER_BLOCK, 1)
    boundaries = broadcast(
        materialize(
            _sample_cell_boundaries(
                rows.filter(long_series_filter), keys, order, cell_rows
            )
        )
    )
    with_boundaries = rows.filter(long_series_filter).join(boundaries, keys)
    with_cells = _assign_cells(
        with_boundaries, order, most_cuts=2 * max_rows // cell_rows
    )
    cell_to_block = broadcast(
        materialize(_assign_cells_to_blocks(with_cells, keys, size, lookback))
    )
    return BlockLayout(
        rows.join(boundaries, keys, "left_anti").withColumns(single_block_columns),
        total_rows - long_rows,
        with_cells.join(cell_to_block, [*keys, _CELL]).drop(_CELL),
        long_rows,
    )


def _measure_series_sizes(
    rows: DataFrame, keys: list[str], size: int
) -> tuple[int, int, int, Column]:
    """Return row counts and a key-range scan filter covering the series longer than ``size``.

    The counts are the total rows, the rows in those long series and the rows in the longest series.
    """

    def when_long(name: str) -> Column:
        return when(col("count") > size, col(name))

    key_ranges = (array(F.min(when_long(key)), F.max(when_long(key))) for key in keys)
    total_rows, long_rows, max_rows, *ranges = (
        rows.groupBy(*keys)
        .count()
        .agg(F.sum("count"), F.sum(when_long("count")), F.max("count"), *key_ranges)
        .first()
    )
    range_filter = all_of(
        col(key).between(*bounds) for key, bounds in zip(keys, ranges)
    )
    return total_rows or 0, long_rows or 0, max_rows or 0, range_filter


def _sort_key(order: Sequence[str]) -> Column:
    return struct(*order) if len(order) > 1 else col(order[0])


def _sample_cell_boundaries(
    rows: DataFrame, keys: list[str], order: Sequence[str], cell_rows: int
) -> DataFrame:
    """Sample sorted cell boundaries for each series that could plausibly exceed one block.

    Hash-based sampling follows row density through bursts and gaps and is deterministic on retry.
    """
    return (
        rows.filter(pmod(xxhash64(*keys, *order), cell_rows) == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list(_sort_key(order))).alias(_BOUNDARIES))
        .filter(F.size(_BOUNDARIES) > CELLS_PER_BLOCK // 2)
    )


def _assign_cells(rows: DataFrame, order: Sequence[str], most_cuts: int) -> DataFrame:
    """Replace each row's array of boundaries with its cell index, found by binary search."""
    cell, sort_key = col(_CELL), _sort_key(order)
    rows = rows.withColumn(_CELL, lit(0))
    for bit in reversed(range(most_cuts.bit_length())):
        candidate = cell + 2**bit
        rows = rows.withColumn(
            _CELL,
            when(get(_BOUNDARIES, candidate - 1) <= sort_key, candidate).otherwise(
                cell
            ),
        )
    return rows.drop(_BOUNDARIES).withColumn(_CELL, prevent_inlining(cell))


def _assign_cells_to_blocks(
    with_cells: DataFrame, keys: Sequence[str], size: int, lookback: int
) -> DataFrame:
    """Map each cell to every block that needs it, either as owned rows or as overlap."""
    cell_window = Window.partitionBy(*keys).orderBy(_CELL)
    # A cell is owned by the range of ``size`` rows in which it starts, and is copied as overlap
    # into every later range that starts less than ``lookback`` rows after its end.
    start = col("start")
    end = col("start") + col("count")
    owner_range = floor(start / size)
    last_range = floor((end + lookback - 1) / size) if lookback else owner_range
    assignments = (
        with_cells.groupBy(*keys, _CELL)
        .count()
        .withColumn("start", F.sum("count").over(cell_window) - col("count"))
        .withColumn("stretch", explode(sequence(owner_range, last_range)))
        .withColumn(IS_OWNED, col("stretch") == owner_range)
    )
    range_window = Window.partitionBy(*keys).orderBy("stretch")
    return (
        assignments.groupBy(*keys, "stretch")
        .agg(
            F.min("start").alias(OFFSET),
            bool_or(IS_OWNED).alias("has_rows"),
            collect_list(struct(_CELL, IS_OWNED)).alias("cells"),
        )
        .filter("has_rows")
        .withColumn(BLOCK, row_number().over(range_window))
        .withColumn(NEXT_OFFSET, lead(OFFSET).over(range_window))
        .select(*keys, BLOCK, OFFSET, NEXT_OFFSET, inline("cells"))
    )
