"""Top-k, row numbers and running sums that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.functions.text import ColumnOrName
from quarterbook.operators.relational import fits_broadcast_limit
from quarterbook.session import SHUFFLE_PARTITIONS, materialize, get_materialized_size

# Ranges are hash-partitioned across tasks, so each task needs several to balance the load.
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 8


def top_k(df: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``, with ``rank_no`` as the first column."""
    rank_no = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank_no.alias("rank_no"), "*")


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_column: str = "rank_no",
) -> DataFrame:
    """Return the first ``k`` rows per group. Spark applies the limit per task before shuffling."""
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= k)


def with_row_numbers(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[ColumnOrName],
    output_column: str,
) -> DataFrame:
    """Add 1-based row numbers within each group, for groups of any size."""
    return with_running_sums(df, groups, order, {output_column: F.lit(1)})


def with_running_sums(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: dict[str, Column],
) -> DataFrame:
    """Add a running sum of each non-null measure, from the group's first row to the current row.

    ``order`` is ascending with nulls first (negate a number to sort descending) and must define a
    total order within each group. If ``groups`` is empty, the whole table is one group.

    A window processes each group in a single task, so unless the table fits the broadcast limit,
    rows are bucketed into evenly sized ranges of the sort key. Running sums are computed per range,
    which shuffles the rows only once, then offset by the total of the group's preceding ranges.
    """
    df = materialize(df)

    def with_window_sums(table: DataFrame, *partition_columns: str) -> DataFrame:
        window = Window.partitionBy(*partition_columns).orderBy(*order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return table.withColumns(
            {
                name: F.sum(measure).over(running_window)
                for name, measure in measures.items()
            }
        )

    if fits_broadcast_limit(df):
        return with_window_sums(df, *groups)

    keyed = df.withColumn("_group", F.struct(F.lit(0), *groups))
    sort_key = F.struct("_group", *order)
    bounds, max_bounds = _sample_range_bounds(
        keyed.select(sort_key.alias("key")), get_materialized_size(df).rows
    )
    bucketed = keyed.withColumn("_slice", F.lit(0))
    for bit in reversed(range(max_bounds.bit_length())):
        candidate_range = F.col("_slice") + 2**bit
        exceeds_bound = F.get(bounds.scalar(), candidate_range - 1) < sort_key
        bucketed = bucketed.withColumn(
            "_slice", F.when(exceeds_bound, candidate_range).otherwise(F.col("_slice"))
        )

    # Only groups containing a bound can span ranges, so each range has at most two offset rows.
    boundary_groups = F.broadcast(
        bounds.select(F.explode("bounds._group").alias("_group"))
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_ranges = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.join(boundary_groups, "_group", "left_semi")
        .groupBy("_group", "_slice")
        .agg(
            *(
                F.sum(F.sum(measure)).over(preceding_ranges).alias(f"_{name}")
                for name, measure in measures.items()
            )
        )
    )
    return (
        with_window_sums(bucketed, "_group", "_slice")
        .join(F.broadcast(materialize(offsets)), ["_group", "_slice"], "left")
        .select(
            *df.columns,
            *((F.col(n) + F.zeroifnull(f"_{n}")).alias(n) for n in measures),
        )
    )


def _sample_range_bounds(keys: DataFrame, row_count: int) -> tuple[DataFrame, int]:
    """Sample even range bounds; return a single row of sorted ``bounds`` and their max count."""
    num_ranges = _RANGES_PER_TASK * int(keys.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    sample = keys.sample(min(1.0, num_ranges * _SAMPLES_PER_RANGE / row_count), seed=0)
    sorted_keys = F.sort_array(F.collect_list("key"))
    bounds = F.filter(
        sorted_keys, lambda _, index: (index + 1) % _SAMPLES_PER_RANGE == 0
    )
    return (
        materialize(sample.agg(F.slice(bounds, 1, 2 * num_ranges).alias("bounds"))),
        2 * num_ranges,
    )
