"""Run vectorized kernels over a text column in bounded-size chunks and append the results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.errors import InvalidArgumentError
from quarterbook.llm.arrays import find_run_offsets
from quarterbook.operators.relational import lookup_join, get_unique_column_name

CHUNK_BYTES = 2 << 20

Kernel = Callable[[pa.Array], Sequence]


def require(condition: bool, message: str) -> None:
    """Raise ``InvalidArgumentError`` if an argument check fails, before any Spark job starts."""
    if not condition:
        raise InvalidArgumentError(message)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def fingerprint(value: Column) -> Column:
    """Hash a string to a 128-bit shuffle key with negligible collision probability."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def append_results(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Append the ``results`` columns, dropping any existing columns with the same names.

    The results pass through a single-row generator that blocks predicate pushdown, so filtering
    on a result column does not evaluate it twice.
    """
    result_struct = F.struct(*(value.alias(name) for name, value in results.items()))
    return _append_fields(df, result_struct, results)


def append_kernel_columns(
    df: DataFrame, kernel: Kernel, ddl: str, column: str = "text"
) -> DataFrame:
    """Apply ``kernel`` to ``column`` in chunks and append the result columns defined by ``ddl``.

    Only that column is sent to Python. It may hold strings, lists, or structs with a ``text``
    field. The kernel must return one value per row for each result column.
    """
    return_type = StructType.fromDDL(ddl)
    schema = to_arrow_schema(return_type)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in _iter_chunks(batches):
            yield record_batch(kernel(chunk), schema).to_struct_array()

    return _append_fields(
        df, F.arrow_udf(apply_kernel, return_type)(column), return_type.names
    )


def flat_map_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Sequence], ddl: str
) -> DataFrame:
    """Map each chunk of ``df``, sized by ``text``, to any number of rows with schema ``ddl``."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            yield record_batch(kernel(chunk), schema)

    return df.mapInArrow(apply_kernel, ddl)


def apply_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    kernel: Callable[[pa.Table], Sequence],
    ddl: str,
) -> DataFrame:
    """Apply ``kernel`` to each group. The caller is responsible for bounding group size."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return df.groupBy(*group_keys).applyInArrow(
        lambda group: pa.table(record_batch(kernel(group), schema)), ddl
    )


def assign_shards(
    df: DataFrame, key_column: str, weight_column: str, salt_column: str, capacity: int
) -> DataFrame:
    """Append ``shard``, ``part`` and ``parts`` to split rows into groups of bounded weight.

    ``df`` should be materialized. Rows are hashed to shards by key, so small keys share a shard.
    A shard whose total weight exceeds ``capacity`` is split into ``parts`` by ``salt_column``.
    """
    num_shards = 2 * (df.agg(F.sum(weight_column)).first()[0] or 0) // capacity + 1
    df = df.withColumn("shard", F.pmod(F.xxhash64(key_column), F.lit(num_shards)))
    part_counts_df = df.groupBy("shard").agg(
        F.ceil(F.sum(weight_column) / capacity).alias("parts")
    )
    sharded_df = lookup_join(df, part_counts_df, "shard", "inner", counted_by="parts")
    return sharded_df.withColumn(
        "part", F.pmod(F.xxhash64(F.lit("part"), salt_column), F.col("parts"))
    )


def join_as_struct(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    right_df: DataFrame,
    how: str = "left",
) -> tuple[DataFrame, str]:
    """Join ``right_df`` to ``df``, packing its non-key columns into a uniquely named struct.

    ``join_keys`` maps column names in ``right_df`` to expressions over ``df``. Returns the joined
    DataFrame and the name of the struct column.
    """
    struct_column = get_unique_column_name("_found", df)
    key_aliases = {key: get_unique_column_name(f"_{key}", df) for key in join_keys}
    lookup_df = right_df.select(
        *(F.col(key).alias(name) for key, name in key_aliases.items()),
        F.struct(*right_df.drop(*join_keys).columns).alias(struct_column),
    )
    keyed_df = df.withColumns(
        {name: join_keys[key] for key, name in key_aliases.items()}
    )
    return (
        lookup_join(keyed_df, lookup_df, list(key_aliases.values()), how).drop(
            *key_aliases.values()
        ),
        struct_column,
    )


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a RecordBatch with the given schema from lists, NumPy arrays or Arrow arrays."""
    arrays = []
    for column, field in zip(columns, schema, strict=True):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        is_arrow = isinstance(column, pa.Array)
        arrays.append(
            column.cast(field.type) if is_arrow else pa.array(column, field.type)
        )
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _append_fields(
    df: DataFrame, result_struct: Column, field_names: Iterable[str]
) -> DataFrame:
    temp_column = get_unique_column_name("_results", df)
    exploded_df = df.select("*", F.explode(F.array(result_struct)).alias(temp_column))
    return (
        exploded_df.drop(*field_names).select("*", f"{temp_column}.*").drop(temp_column)
    )


def _iter_chunks(batches: Iterable) -> Iterator:
    """Yield chunks of whole rows, each at most ``CHUNK_BYTES`` plus the size of its first row."""
    for batch in batches:
        values = batch.to_struct_array() if isinstance(batch, pa.RecordBatch) else batch
        values = values.field("text") if isinstance(values, pa.StructArray) else values
        length_fn = pc.list_value_length if values.type.num_fields else pc.binary_length
        cumulative_sizes = np.cumsum(length_fn(values).fill_null(0).to_numpy())
        for start, end in pairwise(find_run_offsets(cumulative_sizes // CHUNK_BYTES)):
            yield batch[start:end]
