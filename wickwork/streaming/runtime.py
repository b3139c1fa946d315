"""Streaming runtime: a checkpointed sink per job, and replay of a stored table through a job.

A job is a function that takes a streaming DataFrame and a warehouse and returns an unstarted writer.
Its micro-batch writes are idempotent, so a batch redelivered after a failure has no further
effect. Candles and articles may arrive months late, which rules out an event-time watermark;
jobs keep such long-lived state in tables rather than in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lpad, size
from pyspark.sql.streaming import DataStreamWriter

from wickwork.operators.blocks import estimate_task_count
from wickwork.sources.folders import (
    ZSTD_OPTIONS,
    Folder,
    scratch_scope,
    session_settings,
)
from wickwork.sources.spans import Scope
from wickwork.sources.tables import TableSpec
from wickwork.sources.warehouse import Warehouse, everything

DEFAULT_NUM_BATCHES = 3

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# A batch often has only a few input files; small row groups let it be split across all tasks.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 4 * 2**20}

StreamJob = Callable[[DataFrame, Warehouse], DataStreamWriter]


def create_foreach_batch_writer(
    stream_df: DataFrame,
    store: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` per micro-batch, checkpointed in the warehouse."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df)
            while store.written:
                store.written.popitem()[1].merge_recent_loads()

    checkpoint_dir = store.folder / "_streams" / job_name
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir.path
    ).foreachBatch(run_batch)


@dataclass(frozen=True)
class Replay:
    """Replays a stored table's rows within ``scope`` through a job, in batches ordered by ``order``.

    Delivered rows are persisted in the warehouse, so an interrupted replay can resume, and a later
    run delivers only the rows added to the table or the scope since.
    """

    store: Warehouse
    job: StreamJob
    spec: TableSpec
    order: str
    scope: Scope = everything

    def run(
        self, num_batches: int = DEFAULT_NUM_BATCHES, max_batch_rows: int | None = None
    ) -> None:
        """Replay new rows in ``num_batches`` batches, or more to stay within ``max_batch_rows``."""
        spark = self.store.spark
        inbox_dir = self._folder / "inbox"
        row_count = self._cut(num_batches, max_batch_rows)
        inbox_dir.create()
        reader = spark.readStream.schema(self.spec.schema).option(
            "recursiveFileLookup", "true"
        )
        writer = self.job(reader.parquet(inbox_dir.path), self.store)

        # Cap partitions by row count: a stateful stream commits files for each one, even if empty.
        num_partitions = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
            estimate_task_count(spark, row_count),
        )
        with session_settings(spark, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}):
            query = writer.start()
        try:
            query.processAllAvailable()
            for staging_dir in self._cuts():
                for batch_dir in staging_dir.children("batch="):
                    batch_dir.move_to(
                        inbox_dir
                        / f"{staging_dir.name}-{batch_dir.name.removeprefix('batch=')}"
                    )
                    query.processAllAvailable()
                    # The first call may return early on a file listing taken just before the move.
                    query.processAllAvailable()
        finally:
            query.stop()

    @property
    def _folder(self) -> Folder:
        return self.store.folder / "_replays" / self.job.__name__

    def _cuts(self) -> list[Folder]:
        return [
            staging_dir
            for staging_dir in self._folder.children("cut-")
            if staging_dir.is_complete()
        ]

    def _cut(self, num_batches: int, max_batch_rows: int | None) -> int:
        """Write rows not yet staged or delivered as pending batches and return the row count."""
        df = self.store.read(self.spec, self.scope)
        if existing_dirs := self._cuts() + self._folder.children("inbox"):
            reader = self.store.spark.read.schema(self.spec.schema)
            existing_df = reader.parquet(
                *(folder.path for folder in existing_dirs), recursiveFileLookup=True
            )
            df = df.join(existing_df, list(self.spec.key), "left_anti")
        if not (row_count := df.count()):
            return 0

        # Target 90% of the maximum batch size to allow for approximate quantile error.
        num_batches = max(
            num_batches,
            math.ceil(row_count / (0.9 * max_batch_rows)) if max_batch_rows else 1,
        )
        order_col = col(self.order).cast("double")
        probabilities = [i / num_batches for i in range(num_batches)]
        boundaries = df.select(order_col.alias("place")).approxQuantile(
            "place", probabilities, 0.03 / num_batches
        )
        batch_number = size(
            F.filter(
                lit([-math.inf, *boundaries[1:]]), lambda boundary: order_col > boundary
            )
        )
        staging_dir = self._folder / f"cut-{len(self._folder.children('cut-')):06d}"
        batched_df = df.withColumn("batch", lpad(batch_number.cast("string"), 9, "0"))
        staging_dir.write(
            batched_df, ["batch"], **_SMALL_ROW_GROUP_OPTIONS, **ZSTD_OPTIONS
        )
        return row_count
