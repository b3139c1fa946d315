from __future__ import annotations

from itertools import accumulate

import pytest
from pyspark.sql.functions import col, greatest, lit, when

from tests.support import column, collect_records
from wickwork.operators import blocks
from wickwork.operators.blocks import (
    BLOCK,
    IS_OWNED,
    running_max,
    running_sum,
    split_series,
)
from wickwork.operators.rows import with_surrogate_ids

HOT_KEY_ROWS = 2_000


def skewed_rows(spark):
    """Build a skewed DataFrame with hot key 0 (mostly tied on time) and ten rows each for keys 1-5."""
    key = when(col("id") < HOT_KEY_ROWS, 0).otherwise(col("id") % 5 + 1)
    value = col("id") * 7 % 11 - 5
    return spark.range(HOT_KEY_ROWS + 50).withColumns(
        {"key": key, "time": greatest("id", lit(1_500)), "value": value}
    )


@pytest.mark.parametrize("lookback", [1, 130])
def test_lags_and_running_aggregates_cross_block_boundaries(small_blocks, lookback):
    split = split_series(skewed_rows(small_blocks), ["key"], ["time", "id"], lookback)
    split = split.with_columns(earlier=split.lag("id", lookback))
    split = split.with_running(total=running_sum("value")).with_running(
        peak=running_max("total")
    )
    rows = collect_records(split.result(), "id")

    assert len(rows) == HOT_KEY_ROWS + 50
    for key in range(6):
        series = {
            name: [row[name] for row in rows if row["key"] == key] for name in rows[0]
        }
        assert series["position"] == list(range(1, len(series["id"]) + 1))
        assert (
            series["earlier"] == ([None] * lookback + series["id"])[: len(series["id"])]
        )
        assert series["total"] == list(accumulate(series["value"]))
        assert series["peak"] == list(accumulate(series["total"], max))


def test_hot_key_is_split_despite_duplicate_timestamps(small_blocks):
    split = split_series(skewed_rows(small_blocks), ["key"], ["time", "id"], lookback=3)
    block_sizes_df = split.rows.groupBy("key", BLOCK).count()
    assert max(column(block_sizes_df, "count")) < 60
    assert column(block_sizes_df.filter("key > 0"), BLOCK) == [0] * 5


def test_block_size_grows_to_respect_max_blocks(small_blocks, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_BLOCKS", 4)
    split = split_series(skewed_rows(small_blocks), ["key"], ["id"], lookback=40)
    split = split.with_columns(earlier=split.lag("id", 40))
    hot_key_rows = collect_records(
        split.rows.filter(col(IS_OWNED) & (col("key") == 0)), "id"
    )
    assert {row[BLOCK] for row in hot_key_rows} == {1, 2, 3, 4}
    assert [row["earlier"] for row in hot_key_rows] == [None] * 40 + list(
        range(HOT_KEY_ROWS - 40)
    )


def test_surrogate_ids_are_unique_and_independent_of_partitioning(small_blocks):
    def generate_ids(num_partitions):
        df = small_blocks.range(500, numPartitions=num_partitions)
        return column(
            with_surrogate_ids(df, "new", ["id"], after=70, most_rows=500), "new", "id"
        )

    assert generate_ids(1) == generate_ids(7)
    assert len(set(generate_ids(1))) == 500 and min(generate_ids(1)) > 70
