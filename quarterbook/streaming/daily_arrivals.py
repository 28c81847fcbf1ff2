"""Count ledger deliveries per arrival day, updating a stored day when more of its data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.periods import parse_file_period, last_day_of_quarter
from quarterbook.schemas import Table
from quarterbook.session import materialize, run_concurrently
from quarterbook.sources.store import Transaction, TableStore
from quarterbook.streaming.runner import process_available

LATE_AFTER_DAYS = 90

DAYS = Table(
    "days",
    "arrival_day date, line_count bigint, file_count bigint, undated_lines bigint, "
    "late_lines bigint",
    key=("arrival_day",),
    is_additive=True,
)
COUNTED_FILES = Table("counted_files", "arrival_day date, source_file string")


def update_daily_counts(lines: DataFrame, store: TableStore) -> None:
    """Add incoming lines to the daily counts, counting each file exactly once per day."""
    arrivals = lines.select(
        F.col("received_at").cast("date").alias("arrival_day"), "source_file"
    )
    process_available(arrivals, store, _apply_batch)


def _apply_batch(arrivals: DataFrame, txn: Transaction) -> None:
    key_columns = COUNTED_FILES.schema.names
    counted_files = txn.read(COUNTED_FILES).withColumn("was_counted", F.lit(True))
    is_new = F.col("was_counted").isNull()
    delay_days = F.datediff("arrival_day", last_day_of_quarter())
    line_count = F.col("line_count")
    file_stats = materialize(
        arrivals.groupBy(*key_columns)
        .agg(F.count("*").alias("line_count"))
        .join(counted_files, key_columns, "left")
        .withColumns(parse_file_period("source_file"))
        .withColumns(
            {
                "file_count": is_new.cast("int"),
                "undated_lines": F.when(delay_days.isNull(), line_count).otherwise(0),
                "late_lines": F.when(
                    delay_days > LATE_AFTER_DAYS, line_count
                ).otherwise(0),
            }
        )
    )
    run_concurrently(
        txn.store.spark,
        lambda: txn.append(COUNTED_FILES, file_stats.filter(is_new)),
        lambda: txn.upsert(DAYS, file_stats),
    )
