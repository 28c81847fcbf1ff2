"""Deduplicate ledger lines, regardless of how often or how late they are redelivered.

Tracking every line in Spark's state store would copy the ledger into it. Instead, each batch looks
up candidate duplicates among the stored lines of its own periods. Small batches filter on digests,
which are sorted so that most Parquet pages are skipped; larger batches use a Bloom filter. A single
shuffle co-locates identical lines, and the same tasks deduplicate and write them. The partitioning
is computed from per-period line counts, so the stored lines are read only once.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.amounts import brazilian_amount
from quarterbook.functions.periods import in_periods, period_key
from quarterbook.operators.accounts import dated_lines
from quarterbook.operators.facts import collect_periods
from quarterbook.operators.ledger import LINE_CONTENT_COLUMNS, is_expense
from quarterbook.operators.relational import (
    FEW_KEYS,
    estimate_false_positive_rate,
    get_partition_count,
    with_keys,
    bloom_filter_by_keys,
)
from quarterbook.schemas import PERIOD, Table
from quarterbook.session import materialize
from quarterbook.sources.store import Transaction, TableStore
from quarterbook.streaming.runner import process_available

LINE_KEY = (*PERIOD, *LINE_CONTENT_COLUMNS)

DISTINCT_LINES = Table(
    "distinct_lines",
    "fiscal_year smallint, fiscal_quarter smallint, reg_id string, account_code string, "
    "description string, opening_amount string, closing_amount string, digest binary",
    partition_by=PERIOD,
    sort_by=("digest",),
)
PERIOD_TOTALS = Table(
    "period_totals",
    "fiscal_year smallint, fiscal_quarter smallint, received_lines bigint, "
    "distinct_lines bigint, expense_amount decimal(32,2)",
    key=PERIOD,
    is_additive=True,
)


def append_distinct_lines(lines: DataFrame, store: TableStore) -> None:
    """Append incoming lines that are new to their period, and update the period totals."""
    process_available(
        lines.select("source_file", *LINE_CONTENT_COLUMNS), store, _apply_batch
    )


def _apply_batch(lines: DataFrame, txn: Transaction) -> None:
    incoming = dated_lines(lines).select(*LINE_KEY)
    batch_counts = materialize(
        incoming.groupBy(*PERIOD).agg(F.count("*").alias("received_lines"))
    )
    period_sizes = _collect_by_period(batch_counts, "received_lines")
    line_count = sum(period_sizes.values())

    period_filter = in_periods(collect_periods(batch_counts))
    existing = txn.read(DISTINCT_LINES).filter(period_filter)
    if line_count <= FEW_KEYS:
        existing = materialize(
            with_keys(
                existing, incoming.withColumn("digest", _hash_line_content()), "digest"
            )
        )
    elif txn.version:
        existing = bloom_filter_by_keys(existing, incoming, LINE_KEY)
        # True duplicates share a group with an incoming line. Only false positives add groups.
        stored_counts = _collect_by_period(
            txn.read(PERIOD_TOTALS).filter(period_filter), "distinct_lines"
        )
        for period, count in stored_counts.items():
            period_sizes[period] += round(
                count * estimate_false_positive_rate(line_count)
            )
    appended = txn.append(
        DISTINCT_LINES,
        _deduplicate_new_lines(incoming, period_sizes, existing),
        rebalance=False,
    )

    expense_amount = F.when(is_expense(), brazilian_amount("closing_amount"))
    changes = batch_counts.unionByName(appended, allowMissingColumns=True).withColumns(
        {
            "received_lines": F.zeroifnull("received_lines"),
            "distinct_lines": F.col("received_lines").isNull().cast("int"),
            "expense_amount": F.zeroifnull(expense_amount),
        }
    )
    txn.upsert(PERIOD_TOTALS, changes)


def _collect_by_period(totals: DataFrame, column: str) -> dict[int, int]:
    """Collect a column of per-period totals into a dict keyed by ``period_key``, oldest first."""
    return dict(sorted(totals.select(period_key(), column).collect()))


def _deduplicate_new_lines(
    incoming: DataFrame, period_sizes: dict[int, int], existing: DataFrame
) -> DataFrame:
    """Return the distinct incoming lines that are not in ``existing``.

    ``period_sizes`` holds the expected line count per period.
    """
    num_partitions = get_partition_count(
        incoming.sparkSession, sum(period_sizes.values())
    )
    partition_id = _assign_partition_id(period_sizes, num_partitions)
    return (
        incoming.withColumn("is_new", F.lit(True))
        .unionByName(existing.select(*LINE_KEY, F.lit(False).alias("is_new")))
        .repartitionById(num_partitions, partition_id)
        # Including the partition id in the grouping keys avoids a second shuffle.
        .groupBy(*LINE_KEY, partition_id)
        .agg(F.bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .withColumn("digest", _hash_line_content())
    )


def _assign_partition_id(period_sizes: dict[int, int], num_partitions: int) -> Column:
    """Split consecutive periods into equal-sized partitions, so that each task writes few files.

    A line's hash gives its offset within its period. Unlike range partitioning on the lines
    themselves, this requires no sampling.
    """

    def lookup_by_period(values: Iterable[int]) -> Column:
        keys, values = (
            F.lit(list(items)).cast("array<bigint>") for items in (period_sizes, values)
        )
        return F.map_from_arrays(keys, values)[period_key()]

    *offsets, total = accumulate(period_sizes.values(), initial=0)
    position = lookup_by_period(offsets) + F.pmod(
        F.xxhash64(*LINE_CONTENT_COLUMNS), lookup_by_period(period_sizes.values())
    )
    return (position / (total // num_partitions + 1)).cast("int")


def _hash_line_content() -> Column:
    return F.unhex(F.sha2(F.to_json(F.array(*LINE_CONTENT_COLUMNS)), 256))
