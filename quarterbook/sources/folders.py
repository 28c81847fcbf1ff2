"""Read raw files recursively, whole or in chunks, and write binary columns back to files."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.errors import MissingInputError
from quarterbook.functions.text import ColumnOrName
from quarterbook.operators.columns import union_by_name
from quarterbook.session import register_module_by_value
from quarterbook.sources.filesystem import Folder
from quarterbook.sources.tables import empty_table
from quarterbook.sources.unpacking import (
    PIECE_BYTES,
    PIECE_COLUMNS,
    arrow_location,
    line_blocks,
    open_source,
    unpack,
)

# Maximum bytes of a file assigned to one task. Spark reads files up to this size whole.
SPLIT_BYTES = 128 << 20

# Estimated cost of opening a text file, used to pack files into tasks. With Spark's 4 MB default,
# each task gets so few small files that task and Python worker startup far outweigh parsing.
OPEN_COST_BYTES = 64 << 10

# Characters that could allow path traversal, hide a file from Spark or be invalid on a file system.
_UNSAFE_PATH_CHARS = re.compile(r"(?<![^/])[._/]|[\x00-\x1f%:*?\\\[\]{}]")


class FileTree:
    """Recursive reader for the files under ``root`` whose names match a glob pattern."""

    def __init__(self, spark: SparkSession, root: str, pattern: str = "*") -> None:
        folder = Folder(spark, root)
        if not folder.has_files():
            raise MissingInputError(f"There are no files in {root}.")
        self._root_length = len(folder.location[2].rstrip("/"))
        self._spark = spark
        self._root = root
        self._pattern = pattern

    def contents(self) -> DataFrame:
        """Read all non-empty files with Spark's ``binaryFile`` source."""
        return self._scan(self._spark)

    def pieces(self) -> DataFrame:
        """Read each file as one or more ``line_blocks`` chunks, with a relative ``source_file``.

        Large files are split into byte ranges across tasks, and each task reads the header
        independently. Only file names are shuffled, and the bytes are returned exactly as stored.
        Small files share a task, up to the session's ``spark.sql.files.maxPartitionBytes``.
        """
        split_bytes = SPLIT_BYTES
        chunk_bytes = PIECE_BYTES
        length = F.col("length")
        files = self._packed_scan()
        source_files = files.withColumn("source_file", self._below_root(F.col("path")))
        # Spark lists empty files but returns no rows for them.
        listed_files = _list_scanned_files(files).select(
            self._below_root(unescape_path("uri"))
        )
        split_dfs = [
            source_files.filter(length <= split_bytes).select(
                "source_file", "path", "content"
            ),
            listed_files.join(
                source_files.select("source_file"), "source_file", "left_anti"
            ),
        ]
        split_dfs = [df.withColumn("start", F.lit(0)) for df in split_dfs]
        offsets = F.explode(F.sequence(F.lit(0), length - 1, F.lit(split_bytes))).alias(
            "start"
        )
        byte_ranges = source_files.filter(length > split_bytes).select(
            "source_file", "path", offsets
        )
        if num_ranges := byte_ranges.count():
            split_dfs.append(byte_ranges.repartition(num_ranges))

        def read_split(split: dict) -> Iterator[dict]:
            with open_source(split["content"], split["path"]) as stream:
                yield from line_blocks(
                    stream, chunk_bytes, split["start"], split["start"] + split_bytes
                )

        split_struct = F.struct("content", "path", "start").alias("part")
        return unpack(
            union_by_name(split_dfs).select("source_file", split_struct),
            "part",
            read_split,
            PIECE_COLUMNS,
        )

    def _scan(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("binaryFile")
        return reader.load(
            self._root, recursiveFileLookup=True, pathGlobFilter=self._pattern
        )

    def _packed_scan(self) -> DataFrame:
        """Read the same rows as ``contents``, packing files into tasks using ``OPEN_COST_BYTES``.

        The open cost is not a read option: a scan takes it from the session that created it.
        Using a cloned session leaves the caller's settings and other scans unaffected.
        """
        cloned_session = SparkSession(
            self._spark.sparkContext, self._spark._jsparkSession.cloneSession()
        )
        cloned_session.conf.set("spark.sql.files.openCostInBytes", OPEN_COST_BYTES)
        files = self._scan(cloned_session)
        # A union uses its first DataFrame's session, so this binds the result to the caller's.
        return empty_table(self._spark, files.schema).union(files)

    def _below_root(self, path: Column) -> Column:
        absolute_path = F.regexp_replace(path, r"\A[^:/]+:(?://[^/]*)?", "")
        return F.substr(absolute_path, F.lit(self._root_length + 2)).alias(
            "source_file"
        )


def without_large_contents(files: DataFrame) -> DataFrame:
    """Set ``content`` to null in ``binaryFile`` rows for files too large to read whole."""
    is_large = F.col("length") > SPLIT_BYTES
    return union_by_name(
        [files.filter(~is_large), files.filter(is_large).drop("content")]
    )


def write_binary_files(files: DataFrame, path_column: str, root: str) -> None:
    """Write each row's ``file_bytes`` to a file under the new folder ``root``, on the executors.

    Names are percent-encoded where they could allow path traversal, be hidden from Spark or be
    rejected by a file system; ``unescape_path`` decodes them. Task retries are idempotent because
    they rewrite the same bytes.
    """
    folder = Folder(files.sparkSession, root)
    if folder.exists():
        raise FileExistsError(root)
    root_uri = "{}://{}{}".format(*folder.location)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = arrow_location(root_uri)
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["file_bytes"]):
                target = f"{base_path}/{_escape_path(name)}"
                file_system.create_dir(posixpath.dirname(target))
                with file_system.open_output_stream(target, compression=None) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["path"])

    register_module_by_value(write_files)
    register_module_by_value(arrow_location)
    output_files = files.select(F.col(path_column).alias("path"), "file_bytes")
    output_files.mapInArrow(write_files, "path string").write.format("noop").mode(
        "append"
    ).save()


def unescape_path(path: ColumnOrName) -> Column:
    """Decode a percent-encoded path. Unlike form decoding, this preserves plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _escape_path(path: str) -> str:
    return _UNSAFE_PATH_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", path)


def _list_scanned_files(scan: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a scan, keeping the file list in the JVM."""
    spark = scan.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")
