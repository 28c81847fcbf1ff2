"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new folder. Readers only use the latest manifest, a small JSON file that
lists each table's folders and is committed by an atomic rename. A job that fails midway
therefore exposes no partial writes and needs no rollback, and committed files are immutable::

    <root>/_versions/0000000002.json
    <root>/expenses/segment=0000000002-<id>/fiscal_year=2025/fiscal_quarter=3/*.parquet
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.errors import ConcurrentWriteError, InvalidArgumentError
from quarterbook.schemas import Table
from quarterbook.sources.filesystem import Folder
from quarterbook.sources.tables import empty_table

MAX_UPSERT_SEGMENTS = 16
APPENDS_PER_MERGE = 16


class TableStore:
    """A collection of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.folder = Folder(spark, root)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version, isolated from later commits."""
        return Snapshot(self, **self._latest_manifest())

    def begin(self) -> Transaction:
        """Begin a transaction from the latest committed version."""
        return Transaction(self, **self._latest_manifest())

    def unused_segments(self, versions_kept: int = 2) -> list[str]:
        """List the segment folders that a retention policy may delete; the store never does.

        They belong to older versions or to failed runs. Segments written for the next version
        are excluded, because a running job may be about to commit them.
        """
        if versions_kept < 1:
            raise InvalidArgumentError("At least the current version must be kept.")
        manifest_paths = self.folder.find("_versions/*.json")[-versions_kept:]
        manifests = [json.loads(self.folder.read_text(path)) for path in manifest_paths]
        referenced_segments = {
            (table, folder.partition("/")[0])
            for manifest in manifests
            for table, folders in manifest["folders"].items()
            for folder in folders
        }
        next_version_prefix = _segment_prefix(
            manifests[-1]["version"] + 1 if manifests else 1
        )
        all_segments = (
            tuple(path.split("/")) for path in self.folder.find("*/segment=*")
        )
        return [
            f"{self.root}/{table}/{segment}"
            for table, segment in all_segments
            if (table, segment) not in referenced_segments
            and segment < next_version_prefix
        ]

    def _latest_manifest(self) -> dict[str, Any]:
        manifest_path = self.folder.find_last("_versions/*.json")
        if manifest_path is None:
            return {"version": 0, "folders": {}, "notes": {}}
        return json.loads(self.folder.read_text(manifest_path))


class Snapshot:
    """A consistent view of all tables in a store at one version."""

    def __init__(
        self,
        store: TableStore,
        version: int,
        folders: dict[str, list[str]],
        notes: dict[str, Any],
    ) -> None:
        self.store = store
        self.version = version
        self.folders = folders
        self.notes = notes

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it was never written."""
        return self._read(table, self.folders.get(table.name, []))

    def _read(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.store.spark, table.schema)
        base_path = f"{self.store.root}/{table.name}"
        df = (
            self.store.spark.read.schema(f"{table.ddl}, segment string")
            .option("basePath", base_path)
            .parquet(*(f"{base_path}/{folder}" for folder in folders))
        )
        if table.key and len(folders) > 1:
            df = _merged(table, df)
        return df.select(*table.schema.names)


class Transaction(Snapshot):
    """Staged writes, visible only to this transaction so they can be validated before ``commit``.

    Different tables may be written from different threads.
    """

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.folders[table.name] = self._write(table, df)

    def append(self, table: Table, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Append ``df`` to the table and return only the appended rows, read back from storage.

        Every 16th version compacts the segments of the last 16, every 256th those of the last 256,
        and so on. File listings and write amplification therefore grow only logarithmically.

        Disable ``rebalance`` to avoid a shuffle if each task already holds few table partitions.
        """
        new_folders = self._write(table, df, rebalance)
        folders = self.folders.get(table.name, []) + new_folders
        version_span = 1
        while (self.version + 1) % (version_span * APPENDS_PER_MERGE) == 0:
            version_span *= APPENDS_PER_MERGE
        if version_span > 1:
            compact_from = bisect_left(
                folders, _segment_prefix(self.version + 2 - version_span)
            )
            folders[compact_from:] = self._write(
                table, self._read(table, folders[compact_from:])
            )
        self.folders[table.name] = folders
        return self._read(table, new_folders)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others untouched."""
        new_folders = self._write(table, df)
        replaced = {_get_partition_path(folder) for folder in new_folders}
        retained = [
            path
            for path in self.folders.get(table.name, [])
            if _get_partition_path(path) not in replaced
        ]
        self.folders[table.name] = retained + new_folders

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert ``df`` by key. It must have one row per key, unless the table is additive.

        Only the changes are written, and they are merged on read. The table is compacted
        periodically to bound read amplification.
        """
        if not table.key:
            raise InvalidArgumentError(
                f"The {table.name} table has no key to upsert by."
            )
        self.append(table, _merged(table, df) if table.is_additive else df)
        if len(self.folders[table.name]) > MAX_UPSERT_SEGMENTS:
            self.replace(table, self.read(table))

    def commit(self, **notes: Any) -> None:
        """Commit all writes atomically. ``notes`` persist as metadata in this and later versions."""
        manifest = {
            "version": self.version + 1,
            "folders": self.folders,
            "notes": self.notes | notes,
        }
        pending_path = f"_versions/{uuid.uuid4().hex}.pending"
        self.store.folder.create(pending_path, json.dumps(manifest, indent=1))
        try:
            self.store.folder.move(
                pending_path, f"_versions/{self.version + 1:010d}.json"
            )
        except FileExistsError as error:
            message = f"Another job published to {self.store.root} first."
            raise ConcurrentWriteError(message) from error

    def _write(self, table: Table, df: DataFrame, rebalance: bool = True) -> list[str]:
        segment = _segment_prefix(self.version + 1) + uuid.uuid4().hex
        df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in table.schema)
        )
        if table.partition_by and rebalance:
            # Unlike repartition, a rebalance splits a large partition over many tasks.
            df = df.hint("rebalance", *table.partition_by)
        if table.sort_by:
            df = df.sortWithinPartitions(*table.partition_by, *table.sort_by)
        writer = df.write.partitionBy(*table.partition_by)
        writer.parquet(f"{self.store.root}/{table.name}/{segment}")
        leaf_glob = "/".join(
            [table.name, segment, *(f"{name}=*" for name in table.partition_by)]
        )
        return [path.partition("/")[2] for path in self.store.folder.find(leaf_glob)]


def _merged(table: Table, changes: DataFrame) -> DataFrame:
    """Merge changes into one row per key: the sum for additive tables, otherwise the latest."""
    value_columns = [name for name in table.schema.names if name not in table.key]
    grouped = changes.groupBy(*table.key)
    if table.is_additive:
        sums = (
            F.sum(name).cast(table.schema[name].dataType).alias(name)
            for name in value_columns
        )
        return grouped.agg(*sums)
    latest = F.max_by(F.struct(*value_columns), "segment").alias("newest")
    return grouped.agg(latest).select(*table.key, "newest.*")


def _segment_prefix(version: int) -> str:
    return f"segment={version:010d}-"


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]
