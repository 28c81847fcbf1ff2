"""Test store commits, concurrency control and shared scratch storage."""

import os
import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from quarterbook.errors import (
    ConcurrentWriteError,
    InvalidArgumentError,
    MissingInputError,
)
from quarterbook.schemas import EXPENSES, Table
from quarterbook.session import (
    CHECKPOINT_DIR,
    scratch_table,
    get_shared_folder,
    new_work_folder,
)
from quarterbook.sources import store as store_module
from quarterbook.sources.tables import read_table
from tests.builders import facts, make_df
from tests.compare import assert_rows

UNKEYED_TABLE = Table("plain", "key string, value int")
KEYED_TABLE = Table("keyed", "key string, value int", key=("key",))


def test_writes_become_visible_atomically_on_commit(spark, store):
    txn = store.begin()
    txn.replace(UNKEYED_TABLE, make_df(spark, UNKEYED_TABLE, [("a", 1)]))
    txn.replace(KEYED_TABLE, make_df(spark, KEYED_TABLE, [("b", 2)]))
    pre_commit = store.snapshot()
    txn.commit()

    assert (
        pre_commit.read(UNKEYED_TABLE).isEmpty()
        and pre_commit.read(KEYED_TABLE).isEmpty()
    )
    assert pre_commit.read(UNKEYED_TABLE).dtypes == [
        ("key", "string"),
        ("value", "int"),
    ]
    assert_rows(store.snapshot().read(UNKEYED_TABLE), [("a", 1)])
    assert_rows(store.snapshot().read(KEYED_TABLE), [("b", 2)])


def test_second_concurrent_commit_is_rejected(store):
    first, second = store.begin(), store.begin()
    first.commit(writer="first")
    with pytest.raises(ConcurrentWriteError):
        second.commit(writer="second")
    assert store.snapshot().notes == {"writer": "first"}


def test_upserts_keep_latest_row_across_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UPSERT_SEGMENTS", 2)
    for rows in (
        [("a", 9), (None, 9)],
        [("a", 2), ("b", 2)],
        [(None, 3)],
        [("b", None)],
    ):
        txn = store.begin()
        txn.upsert(KEYED_TABLE, make_df(spark, KEYED_TABLE, rows))
        txn.commit()
    assert_rows(store.snapshot().read(KEYED_TABLE), [("a", 2), (None, 3), ("b", None)])
    assert len(store.snapshot().folders[KEYED_TABLE.name]) == 2


def test_additive_table_sums_deltas_across_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UPSERT_SEGMENTS", 2)
    additive_table = Table("sums", KEYED_TABLE.ddl, key=("key",), is_additive=True)
    for rows in (
        [("a", 1), ("a", 2)],
        [("b", None)],
        [("a", -5)],
        [("a", 10), ("b", None)],
    ):
        txn = store.begin()
        txn.upsert(additive_table, make_df(spark, additive_table, rows))
        txn.commit()
    assert_rows(store.snapshot().read(additive_table), [("a", 8), ("b", None)])


def test_partition_overwrite_preserves_files_in_other_partitions(spark, store):
    txn = store.begin()
    txn.replace(EXPENSES, facts(spark, [("a", 2024, 4, 1), ("a", 2025, 1, 2)]))
    unchanged_folder = txn.folders[EXPENSES.name][0]
    txn.replace_partitions(EXPENSES, facts(spark, [("b", 2025, 1, 3)]))
    assert unchanged_folder in txn.folders[EXPENSES.name]
    assert_rows(txn.read(EXPENSES).select("tax_id", "amount"), [("a", 1), ("b", 3)])


def test_only_superseded_segments_are_listed_as_unused(spark, store):
    segment_paths = []
    for is_committed in (True, False, True, False):
        txn = store.begin()
        txn.replace(UNKEYED_TABLE, make_df(spark, UNKEYED_TABLE, [("a", 1)]))
        segment_paths.append(f"{store.root}/plain/{txn.folders['plain'][0]}")
        if is_committed:
            txn.commit()
    assert store.unused_segments(versions_kept=1) == segment_paths[:2]
    assert store.unused_segments(versions_kept=2) == segment_paths[1:2]


def test_work_folders_are_unique_paths_under_shared_folder(spark):
    assert new_work_folder(spark, "a").startswith(spark.conf.get(CHECKPOINT_DIR))
    assert new_work_folder(spark, "a") != new_work_folder(spark, "a")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidArgumentError, match=CHECKPOINT_DIR):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="expenses"):
        read_table(spark, str(tmp_path), EXPENSES)


def test_scratch_table_deletes_only_its_own_files_on_exit(spark):
    unrelated_folder = Path(new_work_folder(spark, "scratch"))
    unrelated_folder.mkdir(parents=True)
    with pytest.raises(ZeroDivisionError), scratch_table(spark.range(3)) as df:
        files = [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]
        assert df.count() == 3 and all(file.exists() for file in files)
        raise ZeroDivisionError
    assert unrelated_folder.exists() and not any(file.exists() for file in files)


def test_appended_segments_use_tiered_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "APPENDS_PER_MERGE", 2)
    table = Table("numbers", "id bigint")
    segments = []
    for i in range(6):
        txn = store.begin()
        assert_rows(txn.append(table, spark.range(i, i + 1, 1, 1)), [(i,)])
        txn.commit()
        segments.append(txn.folders[table.name])
    assert (
        list(map(len, segments)) == [1, 1, 2, 1, 2, 2]
        and segments[5][0] == segments[3][0]
    )
    assert_rows(store.snapshot().read(table), zip(range(6)))
