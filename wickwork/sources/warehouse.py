"""Parquet tables that support idempotent loads and atomic writes.

Tables are partitioned by load, ``<warehouse>/<table>/load=<number>-<mode>``, and those with
``dated_by`` are further partitioned by interval and month. A load becomes visible once Spark has
committed it and is immutable afterwards, so a failed job leaves the table unchanged. Input tables
read their initial data in place from the source folder, so creating a working copy copies no data.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import StrEnum, auto

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    lpad,
    struct,
    substring_index,
    timestamp_micros,
    when,
)

from wickwork.functions.columns import all_of
from wickwork.functions.times import to_epoch_micros, utc_month
from wickwork.keys import SERIES_KEY
from wickwork.operators.rows import (
    broadcast_if_small,
    first_per_key,
    salt_join_keys,
    union_all,
    with_surrogate_ids,
)
from wickwork.sources.folders import (
    ZSTD_OPTIONS,
    Folder,
    delta_encoding_options,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from wickwork.sources.spans import MONTH, Scope, Spans
from wickwork.sources.tables import TableSpec

# A table version: the source file fingerprint and the latest load number.
Version = Sequence[str | int]

_LOAD = "load"
_COMPACTION_BATCH_SIZE = 8


class _Mode(StrEnum):
    """How a load affects rows from earlier loads."""

    APPEND = auto()  # leaves existing rows unchanged
    UPSERT = auto()  # replaces rows with matching keys
    OVERWRITE = auto()  # replaces all rows
    DELETE = (
        auto()
    )  # stores only the key columns listed in its name; deletes matching rows
    REWIND = (
        auto()
    )  # stores only candle keys; deletes each series from that time onward
    TRIM = auto()  # stores no data; deletes rows before the cutoff in its name


_DATA_MODES = _Mode.APPEND, _Mode.UPSERT, _Mode.OVERWRITE


@dataclass(frozen=True)
class _Load:
    folder: Folder
    number: int
    mode: str
    detail: str = ""

    @classmethod
    def at(cls, folder: Folder) -> _Load:
        number, *rest = folder.name.removeprefix(f"{_LOAD}=").split("-", 2)
        return cls(folder, int(number), *rest)

    @property
    def covers(self) -> range:
        """The compacted load numbers if the name records a start number, else this load's own."""
        if self.detail and self.mode in _DATA_MODES:
            return range(int(self.detail), self.number)
        return range(self.number, self.number + 1)


def everything(rows: DataFrame) -> DataFrame:
    return rows


class Warehouse:
    """The input tables in ``source`` combined with the job output written to ``folder``.

    Without a folder, writes go to scratch space that lasts for the lifetime of the application, and
    jobs can skip writing state that only later runs would use.
    """

    def __init__(
        self, spark: SparkSession, source: str, folder: str | None = None
    ) -> None:
        self.spark = spark
        self.source = Folder(spark, str(source))
        self.is_kept = bool(folder)
        self.written: dict[str, Table] = {}
        self._folder = Folder(spark, str(folder)) if folder else None

    @property
    def folder(self) -> Folder:
        if self._folder is None:
            self._folder = create_scratch_folder(self.spark, "warehouse", lasting=True)
        return self._folder

    def kept(self) -> Warehouse:
        """Return this warehouse marked as persistent, for jobs that read back their own output."""
        return Warehouse(self.spark, self.source.path, self.folder.path)

    def table(self, spec: TableSpec) -> Table:
        return Table(self, spec)

    def read(self, spec: TableSpec, scope: Scope = everything) -> DataFrame:
        return self.table(spec).read(scope)

    def loads(self, spec: TableSpec) -> list[Folder]:
        """List a table's load folders, oldest first, including uncommitted ones."""
        return (self._folder / spec.name).children(f"{_LOAD}=") if self._folder else []


@dataclass(frozen=True)
class Table:
    warehouse: Warehouse
    spec: TableSpec
    last_load: float = float("inf")

    @property
    def source_file(self) -> Folder:
        return self.warehouse.source / f"{self.spec.name}.parquet"

    @property
    def version(self) -> Version:
        loads = self.live_loads()
        return [self._stamp(), loads[-1].number if loads else 0]

    def as_of(self, version: Version) -> Table:
        """Return a snapshot for time-travel reads that ignores loads after ``version``."""
        return replace(self, last_load=version[1])

    def since(self, version: Version | None) -> DataFrame | None:
        """Return a superset of the rows written after ``version``.

        Return None if ``version`` is missing or refers to a different source file.
        """
        if not version or version[0] != self._stamp():
            return None
        new_loads = [load for load in self.live_loads() if load.covers[-1] > version[1]]
        return self._rows_of(new_loads).select(*self.spec.types)

    def current_since(self, version: Version | None) -> DataFrame:
        """Return only current rows, including at least those written after ``version``."""
        if not version or version[0] != self._stamp():
            return self.read()
        new_loads = [load for load in self.live_loads() if load.number > version[1]]
        return self._current(new_loads, everything, with_source=False)

    def note(self, topic: str) -> dict:
        """Return the table's job metadata for ``topic``; empty if missing or partially written."""
        try:
            file = self._note_file(topic)
            return json.loads(file.read_text()) if file.exists() else {}
        except json.JSONDecodeError:
            return {}

    def set_note(self, topic: str, **values: object) -> None:
        self._note_file(topic).write_text(json.dumps(values))

    def read(self, scope: Scope = everything) -> DataFrame:
        """Return the current rows. ``scope`` is applied before superseded rows are removed."""
        return self._current(self.live_loads(), scope, with_source=True)

    def original(self) -> DataFrame:
        """Return the rows of the source file, without any later changes."""
        if not self.spec.is_input:
            return self._no_rows().select(*self.spec.types)
        return self.warehouse.spark.read.schema(self.spec.schema).parquet(
            self.source_file.path
        )

    def as_loaded(self) -> DataFrame:
        """Return the rows as originally inserted, ignoring later upserts and deletes."""
        loads = _filter_loads_by_mode(self.live_loads(), _Mode.APPEND, _Mode.OVERWRITE)
        return self._current(loads, everything, with_source=True)

    def added(self) -> DataFrame:
        """Return the current rows whose key is not in the source file."""
        loads = self.live_loads()
        rows = self._current(loads, everything, with_source=False)
        if not _filter_loads_by_mode(
            loads, _Mode.UPSERT, _Mode.OVERWRITE, _Mode.DELETE
        ):
            return rows
        return rows.join(self.original(), list(self.spec.key), "left_anti").select(
            rows.columns
        )

    def is_blank(self) -> bool:
        """Return whether the table has never been loaded."""
        return not self.spec.is_input and not self.live_loads()

    def reads_source(self) -> bool:
        """Return whether the source file is still part of the table."""
        return self._uses_source(self.live_loads())

    def append(self, rows: DataFrame, regroup: bool = True) -> None:
        """Append rows whose keys are known to be new. See ``overwrite`` for ``regroup``."""
        self._write(_Mode.APPEND, rows, regroup=regroup)

    def load_with(
        self, rows: DataFrame, extras: Sequence[str], overwrite: bool
    ) -> DataFrame:
        """Append or overwrite, then return the written rows including the ``extras`` columns.

        The extra columns are stored in this load's files but hidden from other table readers.
        """
        folder = self._write(
            _Mode.OVERWRITE if overwrite else _Mode.APPEND, rows, extras=extras
        )
        schema = self.conform(rows, *extras).schema
        return self.warehouse.spark.read.schema(schema).parquet(folder.path)

    def append_new(
        self, rows: DataFrame, materialized: bool = False, first_by: str = ""
    ) -> None:
        """Append the rows whose key is not already in the table.

        ``rows`` must be unique by key unless ``first_by`` names a sort column for deduplication.
        The input is read several times, so it is materialized first unless ``materialized`` is set.
        """
        key_cols = list(self.spec.key)
        order_cols = [first_by] if first_by else []
        id_col = None if self.spec.surrogate in rows.columns else self.spec.surrogate
        new_df = rows.select(
            [name for name in rows.columns if name in [*self.spec.types, *order_cols]]
        )
        with scratch_scope():
            if id_col or not self.is_blank():
                new_df = new_df if materialized else materialize(new_df, **ZSTD_OPTIONS)
                row_count, scope = self._extent(new_df)
                if row_count == 0:
                    return
                new_df = exclude_existing_keys(new_df, self.read(scope), key_cols)
            new_df = (
                first_per_key(new_df, key_cols, *order_cols) if order_cols else new_df
            )
            if id_col:
                new_df = with_surrogate_ids(
                    new_df, id_col, key_cols, self._highest_id(), most_rows=row_count
                )
            self.append(new_df)

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key."""
        self._write(_Mode.APPEND if self.is_blank() else _Mode.UPSERT, rows)

    def delete(self, keys_df: DataFrame) -> None:
        """Delete rows that match ``keys_df`` on all the key columns it contains."""
        key_cols = [name for name in self.spec.key if name in keys_df.columns]
        self._next_load(_Mode.DELETE, *key_cols).write(keys_df.select(key_cols))

    def rewind(self, candles_df: DataFrame) -> None:
        """Delete the rows for each given candle and all later candles in its series."""
        if not self.is_blank():
            self._next_load(_Mode.REWIND).write(
                candles_df.select(*SERIES_KEY, self.spec.rewinds_by)
            )

    def trim(self, cutoff: str) -> None:
        """Delete rows dated before ``cutoff`` without rewriting files. Their IDs are not reused."""
        self._highest_id()
        (self._next_load(_Mode.TRIM, to_epoch_micros(cutoff)) / "_SUCCESS").write_text(
            ""
        )

    def overwrite(self, rows: DataFrame, regroup: bool = True) -> None:
        """Replace all rows. DataFrames read earlier still see the previous snapshot.

        With ``regroup=False``, a month-partitioned table skips the rebalance shuffle and gets one
        file per task and month.
        """
        self._write(_Mode.OVERWRITE, rows, regroup=regroup)

    def reconcile(self, rows: DataFrame, scope: Scope = everything) -> None:
        """Sync the part of the table in ``scope`` to match ``rows``, writing only the changes."""
        if self.is_blank():
            self.append(rows)
            return
        key_cols = list(self.spec.key)
        input_cols = [name for name in self.spec.types if name in rows.columns]
        old_df = self.read(scope).select(*key_cols, struct(*input_cols).alias("old"))
        new_df = self.conform(rows).select(*key_cols, struct(*input_cols).alias("new"))
        mode = (
            when(isnull("new"), "delete")
            .when(isnull("old"), "append")
            .otherwise("upsert")
        )
        changes_df = old_df.join(new_df, key_cols, "full").filter(
            "old IS DISTINCT FROM new"
        )
        with scratch_scope():
            changes_df = materialize(
                changes_df.select(
                    mode.alias("mode"), coalesce("new", "old").alias("row")
                ),
                **ZSTD_OPTIONS,
            )
            modes = {row.mode for row in changes_df.select("mode").distinct().collect()}
            for write in (self.delete, self.upsert, self.append):
                if write.__name__ in modes:
                    write(
                        changes_df.filter(col("mode") == write.__name__).select("row.*")
                    )

    def compact(self) -> None:
        """Compact the source file and all loads into a single load."""
        self._write(_Mode.OVERWRITE, self.read(), 0)

    def merge_recent_loads(self) -> None:
        """Run tiered compaction on the most recent loads to keep reads cheap.

        They are merged only if each covers a similar number of original loads, so a row is
        rewritten only when the number of loads after it has multiplied.
        """
        loads = self.live_loads()
        recent_loads = _filter_loads_by_mode(loads, _Mode.APPEND, _Mode.UPSERT)[
            -_COMPACTION_BATCH_SIZE:
        ]
        load_counts = [len(load.covers) for load in recent_loads]
        if len(recent_loads) == _COMPACTION_BATCH_SIZE and 3 * load_counts[0] <= sum(
            load_counts
        ):
            rows = self._current(
                loads[loads.index(recent_loads[0]) :], everything, with_source=False
            )
            mode = (
                _Mode.UPSERT
                if _filter_loads_by_mode(recent_loads, _Mode.UPSERT)
                else _Mode.APPEND
            )
            self._write(mode, rows, recent_loads[0].covers.start)

    def live_loads(self) -> list[_Load]:
        """Return committed loads from the last overwrite on, except those replaced by compaction."""
        active_loads, compacted_from = [], float("inf")
        for load in map(_Load.at, reversed(self.warehouse.loads(self.spec))):
            is_compacted = load.mode in _DATA_MODES and load.number >= compacted_from
            if (
                load.number <= self.last_load
                and not is_compacted
                and load.folder.is_complete()
            ):
                active_loads.append(load)
                compacted_from = min(compacted_from, load.covers.start)
                if load.mode == _Mode.OVERWRITE:
                    break
        return active_loads[::-1]

    def conform(self, rows: DataFrame, *extras: str) -> DataFrame:
        """Cast and reorder columns to the table schema; a missing ``created_at`` is set to now."""
        defaults = (
            {}
            if "created_at" in rows.columns
            else {"created_at": "current_timestamp()"}
        )
        return rows.selectExpr(
            *(
                f"CAST({defaults.get(name, name)} AS {data_type}) AS {name}"
                for name, data_type in self.spec.types.items()
            ),
            *extras,
        )

    def _current(
        self, loads: list[_Load], scope: Scope, with_source: bool
    ) -> DataFrame:
        with_source &= self._uses_source(loads)
        mutations = [
            load for load in loads if load.mode not in (_Mode.APPEND, _Mode.OVERWRITE)
        ]
        if not mutations:
            return scope(self._rows_of(loads, with_source)).select(*self.spec.types)

        # Only rows written before the last upsert, delete, rewind or trim can be stale.
        last_mutation_idx = loads.index(mutations[-1])
        older_df = scope(self._rows_of(loads[:last_mutation_idx], with_source))
        for trim in _filter_loads_by_mode(loads, _Mode.TRIM):
            cutoff = timestamp_micros(lit(int(trim.detail)))
            is_retained = isnull(MONTH) | (col(MONTH) >= utc_month(cutoff))
            is_retained &= col(self.spec.dated_by) >= cutoff
            older_df = older_df.filter(
                is_retained | (col(_LOAD) > f"{trim.number:09d}")
            )
        if rewinds := _filter_loads_by_mode(loads, _Mode.REWIND):
            time_col = self.spec.rewinds_by
            cutoffs_df = self._keys_in(rewinds, [*SERIES_KEY, time_col])
            older_df, cutoffs_df, join_keys = salt_join_keys(
                older_df, cutoffs_df, SERIES_KEY, time_col
            )
            is_rewound = _build_join_condition(join_keys) & (
                col(f"old.{time_col}") >= col(f"new.{time_col}")
            )
            older_df = _drop_superseded_rows(older_df, cutoffs_df, is_rewound)
        loads_by_key = defaultdict(list)
        for load in _filter_loads_by_mode(loads, _Mode.UPSERT, _Mode.DELETE):
            loads_by_key[load.detail if load.mode == _Mode.DELETE else ""].append(load)
        for key_label, load_group in loads_by_key.items():
            key_cols = key_label.split("-") if key_label else self.spec.key
            older_df = _drop_superseded_rows(
                older_df,
                broadcast_if_small(self._keys_in(load_group, key_cols)),
                _build_join_condition(key_cols),
            )
        newer_df = scope(self._rows_of(loads[last_mutation_idx:]))
        return union_all(rows.select(*self.spec.types) for rows in (older_df, newer_df))

    def _uses_source(self, loads: list[_Load]) -> bool:
        return self.spec.is_input and not _filter_loads_by_mode(loads, _Mode.OVERWRITE)

    def _rows_of(self, loads: list[_Load], with_source: bool = False) -> DataFrame:
        partition_defaults = {MONTH: lit(None).cast("date"), _LOAD: lit("")}
        dfs = [self.original().withColumns(partition_defaults)] if with_source else []
        if data_loads := _filter_loads_by_mode(loads, *_DATA_MODES):
            dfs.append(self._scan(data_loads))
        return union_all(dfs) if dfs else self._no_rows()

    def _scan(self, loads: list[_Load]) -> DataFrame:
        reader = self.warehouse.spark.read.schema(
            f"{self.spec.schema}, {MONTH} date, {_LOAD} string"
        )
        reader = reader.option(
            "basePath", (self.warehouse.folder / self.spec.name).path
        )
        return reader.parquet(*(load.folder.path for load in loads))

    def _keys_in(self, loads: list[_Load], key_cols: Sequence[str]) -> DataFrame:
        """Return the keys stored in ``loads``, each with its load number."""
        load_number = substring_index(_LOAD, "-", 1).cast("int")
        return self._scan(loads).select(*key_cols, load_number.alias(_LOAD))

    def _no_rows(self) -> DataFrame:
        types = {**self.spec.types, MONTH: "date", _LOAD: "string"}
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in types.items()
        )
        return self.warehouse.spark.range(0).selectExpr(*null_exprs).limit(0)

    def _extent(self, rows: DataFrame) -> tuple[int, Scope]:
        """Return the row count and a filter covering all stored rows with a key in ``rows``."""
        range_col = self.spec.grows_by
        if range_col is None:
            return rows.count(), everything
        if self.spec.types[range_col] == "timestamp":
            spans = Spans(rows, range_col)
            return spans.count, spans.near(range_col)
        row_count, *bounds = rows.agg(
            count("*"), F.min(range_col), F.max(range_col)
        ).first()
        return row_count, lambda df: df.filter(col(range_col).between(*bounds))

    def _highest_id(self) -> int:
        """Update and return the ID high-water mark, scanning only loads since the last check."""
        metadata = self.note("ids")
        loads = self.live_loads()
        if (new_df := self.since(metadata.get("version"))) is None:
            new_df = self._rows_of(loads, self._uses_source(loads))
        max_id = max(
            new_df.agg(F.max(self.spec.surrogate)).first()[0] or 0,
            metadata.get("highest", 0),
        )
        self.set_note("ids", highest=max_id, version=self.version)
        return max_id

    def _stamp(self) -> str:
        return self.source_file.stamp() if self.spec.is_input else ""

    def _note_file(self, topic: str) -> Folder:
        return self.warehouse.folder / "_notes" / f"{self.spec.name}.{topic}.json"

    def _next_load(self, *name_parts: object) -> Folder:
        loads = self.warehouse.loads(self.spec)
        load_number = _Load.at(loads[-1]).number + 1 if loads else 1
        label = "-".join([f"{load_number:09d}", *map(str, name_parts)])
        return self.warehouse.folder / self.spec.name / f"{_LOAD}={label}"

    def _write(
        self,
        mode: _Mode,
        rows: DataFrame,
        *compacted_from: int,
        extras: Sequence[str] = (),
        regroup: bool = True,
    ) -> Folder:
        rows = self.conform(rows, *extras)
        partition_by = list(self.spec.partition_by)
        if time_col := self.spec.dated_by:
            partition_by.append(MONTH)
            rows = rows.withColumn(MONTH, utc_month(time_col))
            rows = rows.hint("rebalance", *partition_by) if regroup else rows
            rows = rows.sortWithinPartitions(*partition_by, "symbol_id", time_col)
        folder = self._next_load(mode, *compacted_from)
        folder.write(rows, partition_by, **delta_encoding_options(self.spec.stepping))
        self.warehouse.written[self.spec.name] = self
        return folder


def exclude_existing_keys(
    rows: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Anti-join ``rows`` against ``existing_df`` on ``key_cols``.

    The preceding semi join allows a small input to be broadcast against a large table.
    """
    return rows.join(
        existing_df.select(*key_cols).join(rows, list(key_cols), "left_semi"),
        list(key_cols),
        "left_anti",
    )


def _filter_loads_by_mode(loads: list[_Load], *modes: _Mode) -> list[_Load]:
    return [load for load in loads if load.mode in modes]


def _build_join_condition(join_keys: Sequence[str]) -> Column:
    return all_of(col(f"old.{name}") == col(f"new.{name}") for name in join_keys)


def _drop_superseded_rows(
    old_df: DataFrame, new_df: DataFrame, join_condition: Column
) -> DataFrame:
    """Return the rows of ``old_df`` that match no key from a later load in ``new_df``."""
    is_later_load = lpad(col(f"new.{_LOAD}").cast("string"), 9, "0") > col(
        f"old.{_LOAD}"
    )
    return old_df.alias("old").join(
        new_df.alias("new"), join_condition & is_later_load, "left_anti"
    )
