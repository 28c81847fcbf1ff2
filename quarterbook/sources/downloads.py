"""Read downloaded archives and registry files into the jobs' input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.file_types import ARCHIVE_SUFFIXES, suffix_glob
from quarterbook.sources.folders import FileTree, without_large_contents
from quarterbook.sources.registry_files import REGISTRY_FILE_PATTERN

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read ZIP archives recursively as deliveries, using modification time as ``received_at``.

    Large archives have null ``archive_bytes`` and are read from ``archive_path`` on extraction.
    """
    return _files_to_deliveries(
        FileTree(spark, folder, suffix_glob(ARCHIVE_SUFFIXES)).contents()
    )


def stream_archives(
    spark: SparkSession, folder: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream the rows of ``scan_archives``, oldest first, in batches of about ``batch_bytes``."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.load(
        folder,
        recursiveFileLookup=True,
        pathGlobFilter=suffix_glob(ARCHIVE_SUFFIXES),
        maxBytesPerTrigger=batch_bytes,
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        maxFileAge="36500d",
    )
    return _files_to_deliveries(files)


def scan_registry_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read registry files recursively into ``file_name`` and ``file_bytes`` columns."""
    files = FileTree(spark, folder, REGISTRY_FILE_PATTERN).contents()
    return files.select(
        _file_name().alias("file_name"), F.col("content").alias("file_bytes")
    )


def _files_to_deliveries(files: DataFrame) -> DataFrame:
    return without_large_contents(files).select(
        F.xxhash64("path").alias("delivery_id"),
        _file_name().alias("archive_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.col("content").alias("archive_bytes"),
        F.col("path").alias("archive_path"),
    )


def _file_name() -> Column:
    return F.substring_index("path", "/", -1)
