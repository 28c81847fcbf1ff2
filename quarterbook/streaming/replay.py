"""Backfill an incremental job by replaying a stored table as a series of batches."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.sources.filesystem import Folder
from quarterbook.sources.tables import write_table


def deliveries(
    df: DataFrame, folder: str, num_batches: int = 3, in_order_of: str | None = None
) -> Iterator[DataFrame]:
    """Split ``df`` into ``num_batches`` batches, and yield the inbox stream after each is written.

    Running a job on every yield makes it stop and resume between batches. Rows are assigned by
    hash, unless ``in_order_of`` names a timestamp column to order the batches by.
    ``df`` is re-evaluated for each batch, so it must be deterministic, like a stored table.
    """
    spark = df.sparkSession
    if in_order_of:
        assigned_batch = _assign_batch_by_time(df, in_order_of, num_batches)
    else:
        assigned_batch = F.pmod(F.xxhash64(*df.columns), num_batches)

    replay_folder = Folder(spark, folder)
    replay_folder.create("inbox/_OPEN")
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    stream = reader.parquet(f"{folder}/inbox")
    for batch_id in range(num_batches):
        # A filter streams its rows, whereas a partitioned write sorts each task's entire input.
        staged = write_table(
            df.filter(assigned_batch == batch_id), f"{folder}/waiting/{batch_id}"
        )
        if not staged.isEmpty():
            replay_folder.move(f"waiting/{batch_id}", f"inbox/{batch_id}")
        yield stream


def _assign_batch_by_time(df: DataFrame, column: str, num_batches: int) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    epoch_seconds = F.timestamp_diff("SECOND", epoch, F.col(column))
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(epoch_seconds, quantiles)).first()[0] or []
    )
    return sum(
        ((epoch_seconds > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )
