"""Parquet and JSON readers and writers. Reads always use an explicit schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbook.errors import MissingInputError
from quarterbook.schemas import Table


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    path = f"{data_dir}/{table.name}.parquet"
    try:
        return spark.read.schema(table.ddl).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInputError(
                f"The {table.name} table is missing: {path}"
            ) from error
        raise


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str | int
) -> DataFrame:
    """Write ``df`` to a new folder as Parquet and read it back, which truncates its lineage."""
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_documents(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder as JSON Lines, including null fields, and read it back."""
    df.write.json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)
