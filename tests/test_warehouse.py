from __future__ import annotations

from contextlib import ExitStack

import pytest

from tests.support import (
    column,
    failing_write,
    collect_records,
    create_session,
    write_source,
)
from wickwork.sources import folders, tables
from wickwork.sources.literal import create_literal_df
from wickwork.sources.tables import TableSpec
from wickwork.sources.warehouse import Warehouse

NOTES = TableSpec("notes", "id bigint, note string", key=["id"], grows_by="id")


@pytest.fixture
def store(spark, tmp_path, warehouse):
    return Warehouse(spark, write_source(tmp_path / "source"), warehouse)


def notes(spark, *rows):
    return create_literal_df(spark, rows, NOTES.schema)


def read_rows(table):
    return [tuple(row.values()) for row in collect_records(table.read(), "id")]


def test_append_new_preserves_existing_rows(spark, store):
    table = store.table(NOTES)
    table.append_new(notes(spark, (1, "a"), (2, "b")))
    for _ in range(2):
        table.append_new(notes(spark, (2, "changed"), (3, "c")))
    assert read_rows(table) == [(1, "a"), (2, "b"), (3, "c")]


def test_last_write_wins_and_compaction_preserves_rows(spark, store):
    table = store.table(NOTES)
    table.upsert(notes(spark, (1, "a"), (2, "b"), (3, "c")))
    table.upsert(notes(spark, (2, "B"), (4, "d")))
    table.delete(notes(spark, (3, None), (4, None)))
    table.append_new(notes(spark, (3, "back")))
    assert read_rows(table) == [(1, "a"), (2, "B"), (3, "back")]

    table.compact()
    assert read_rows(table) == [(1, "a"), (2, "B"), (3, "back")]
    assert (len(table.live_loads()), len(store.loads(NOTES))) == (1, 5)


def test_merge_recent_loads_bounds_load_count_without_data_changes(spark, store):
    table = store.table(NOTES)
    expected = {}
    max_live_loads = 0
    for step in range(36):
        table.upsert(notes(spark, (step % 11, str(step))))
        expected[step % 11] = str(step)
        if step == 29:
            table.delete(notes(spark, (4, None)))
            del expected[4]
        version = table.version
        table.merge_recent_loads()
        assert table.since(version).isEmpty()
        max_live_loads = max(max_live_loads, len(table.live_loads()))
    assert read_rows(table) == sorted(expected.items()) and max_live_loads <= 9


def test_overlapping_session_settings_restore_original_config(spark):
    config_key = "spark.sql.shuffle.partitions"
    first, second = (
        folders.session_settings(spark, {config_key: value}) for value in "12"
    )
    with ExitStack() as outer, ExitStack() as inner:
        inner.enter_context(first)
        outer.enter_context(second)
    assert spark.conf.get(config_key) == "8"


def test_reconcile_modifies_only_rows_in_scope(spark, store):
    table = store.table(NOTES)
    table.append(notes(spark, (1, "outside"), (2, "same"), (3, "old"), (4, "gone")))
    table.reconcile(
        notes(spark, (2, "same"), (3, None), (5, "new")), lambda df: df.filter("id > 1")
    )
    assert read_rows(table) == [(1, "outside"), (2, "same"), (3, None), (5, "new")]


def test_failed_write_is_not_committed_and_does_not_block_next_write(spark, store):
    table = store.table(NOTES)
    table.append(notes(spark, (1, "a")))
    with failing_write("notes"):
        table.overwrite(notes(spark, (2, "half written")))
    assert read_rows(table) == [(1, "a")]
    table.overwrite(notes(spark, (2, "b")))
    assert read_rows(table) == [(2, "b")]


def test_warehouse_writes_do_not_modify_source(spark, store):
    symbols_df = create_literal_df(
        spark, [("AAA", None), ("NEW", None)], tables.SYMBOLS.schema.split(", ", 1)[1]
    )
    store.table(tables.SYMBOLS).append_new(symbols_df)
    assert column(store.read(tables.SYMBOLS), "symbol_name", "symbol_id") == [
        "AAA",
        "BBB",
        "NEW",
    ]
    assert column(store.table(tables.SYMBOLS).added(), "symbol_id") == [3]
    assert Warehouse(spark, store.source.path).read(tables.SYMBOLS).count() == 2


def test_scratch_scope_cleans_up_only_its_own_files_in_shared_directory(
    spark, tmp_path
):
    session = create_session(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set(folders.SHARED_FOLDER_SETTING, str(tmp_path))
    unscoped_df = folders.materialize(session.range(3))
    with folders.scratch_scope():
        folders.materialize(session.range(5))
        assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1 and unscoped_df.count() == 3
