"""Column validation and renaming to handle schema drift across inputs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.errors import MissingColumnError, MissingInputError


def require_columns(df: DataFrame, required: Iterable[str], dataset_name: str) -> None:
    """Raise ``MissingColumnError`` listing any required columns missing from ``df``."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"Missing from the {dataset_name}: {', '.join(missing)}."
        )


def conform_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns``, adding any missing from ``df`` as null string columns."""
    null_string = F.lit(None).cast("string")
    return df.select(
        *(name if name in df.columns else null_string.alias(name) for name in columns)
    )


def normalize_headers(df: DataFrame, aliases: Mapping[str, Iterable[str]]) -> DataFrame:
    """Rename known aliases to their canonical names, ignoring case and surrounding whitespace.

    On a collision, the leftmost column keeps the name and later ones get a position suffix.
    """
    canonical = {
        header.casefold(): name
        for name, headers in aliases.items()
        for header in headers
    }
    names: list[str] = []
    for position, header in enumerate(df.columns):
        name = canonical.get(header.strip().casefold(), header)
        names.append(f"{name}_{position}" if name in names else name)
    return df.toDF(*names)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if not dfs:
        raise MissingInputError("There is no table to stack.")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(tag_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``tag_column`` that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(tag).alias(tag_column), "*") for tag, df in dfs.items()
    )
