"""Spark session setup, shared scratch storage and checkpoints that survive executor loss."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from quarterbook.errors import InvalidArgumentError

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class TableSize(NamedTuple):
    """A table's row count and estimated in-memory size in bytes."""

    rows: int
    bytes: int


_SIZE = "quarterbook.size"
_materialized: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Omit ``master`` under spark-submit."""
    builder = SparkSession.builder.appName("quarterbook")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured in ``spark.checkpoint.dir``.

    If no checkpoint directory is set, use a temporary folder in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise InvalidArgumentError(
                f"Set {CHECKPOINT_DIR} to a folder shared by the cluster."
            )
        folder = tempfile.mkdtemp(prefix="quarterbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder for one run's output."""
    return f"{get_shared_folder(spark)}/quarterbook/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so it can be reused without recomputation."""
    if df not in _materialized:
        get_shared_folder(df.sparkSession)
        row_bytes = sum(
            (
                _estimate_value_bytes(_quoted_column(f.name), f.dataType)
                for f in df.schema
            ),
            F.lit(24),
        )
        # Observe by name: a session that has used an Observation cannot apply fitted MLlib models.
        observed = df.observe(
            _SIZE, F.count(F.lit(1)), F.coalesce(F.sum(row_bytes), F.lit(0))
        )
        df = observed.checkpoint()
        metrics = observed._jdf.queryExecution().observedMetrics().apply(_SIZE)
        _materialized[df] = TableSize(metrics.getLong(0), metrics.getLong(1))
    return df


def get_materialized_size(df: DataFrame) -> TableSize:
    """Return the size of a ``materialize`` result. It was recorded on write, so no job runs."""
    return _materialized[df]


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary folder, yield its path and delete it on exit."""
    path = new_work_folder(spark, prefix)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_table(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` as a temporary Parquet table that is deleted on exit.

    Prefer this to ``materialize`` for large intermediates, which benefit from column pruning and
    early cleanup, and for iterative state: a checkpoint inherits its plan's size estimate, which
    repeated joins inflate until the planner stalls, whereas a table reports its actual size.
    """
    with scratch_folder(df.sparkSession, "scratch") as folder:
        df.write.parquet(f"{folder}/table")
        yield df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before any exception propagates, so none can write afterwards.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(function: Callable) -> None:
    """Register a function's module for pickling by value, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value).cast("long"), F.lit(0)) + 12
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            16,
        )
    if isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(
            F.map_keys(value), ArrayType(data_type.keyType)
        )
        return key_bytes + _estimate_value_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        overhead = F.lit(24).cast("long")
        total = F.aggregate(
            value,
            overhead,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.coalesce(total, overhead)
    return 8


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
