"""Ingest ledger rows from archives, deduplicating deliveries by archive name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.jobs.intake import extract_deliveries
from quarterbook.operators.ledger import get_earliest_deliveries
from quarterbook.operators.records import filter_usable_rows
from quarterbook.schemas import Table
from quarterbook.session import materialize, scratch_folder
from quarterbook.sources.archives import CORRUPT, archive_outcomes, member_files
from quarterbook.sources.ledger_files import read_ledger_contents
from quarterbook.sources.store import Transaction, TableStore
from quarterbook.streaming.runner import process_available

SEEN_ARCHIVES = Table(
    "seen_archives",
    "archive_name string, delivery_id bigint, ignored_deliveries bigint, is_corrupt boolean, "
    "landed_rows bigint",
    key=("archive_name",),
)
LANDED_LEDGER = Table(
    "landed_ledger",
    "delivery_id bigint, source_file string, reg_id string, description string, "
    "amount_text string, is_number boolean",
)


def ingest_archive_batch(archives: DataFrame, store: TableStore) -> None:
    """Keep the first delivery of each archive name, even if corrupt, and count the duplicates."""
    process_available(archives, store, _apply_batch)


def _apply_batch(archives: DataFrame, txn: Transaction) -> None:
    seen = txn.read(SEEN_ARCHIVES).select("archive_name", F.struct("*").alias("seen"))
    deliveries = materialize(
        get_earliest_deliveries(archives).join(seen, "archive_name", "left")
    )
    unseen = deliveries.filter(F.col("seen").isNull())
    with scratch_folder(txn.store.spark, "members") as folder:
        _write_extracted_archives(
            extract_deliveries(archives, unseen, folder), deliveries, txn
        )


def _write_extracted_archives(
    blocks: DataFrame, deliveries: DataFrame, txn: Transaction
) -> None:
    landed = txn.append(
        LANDED_LEDGER, filter_usable_rows(read_ledger_contents(member_files(blocks)))
    )

    initial_values = {
        "delivery_id": F.col("delivery_id"),
        "is_corrupt": F.col("outcome").eqNullSafe(CORRUPT),
        "landed_rows": F.zeroifnull("count"),
    }
    ignored_count = F.coalesce("seen.ignored_deliveries", F.lit(-1)) + F.col(
        "deliveries"
    )
    txn.upsert(
        SEEN_ARCHIVES,
        deliveries.join(landed.groupBy("delivery_id").count(), "delivery_id", "left")
        .join(archive_outcomes(blocks), "delivery_id", "left")
        .withColumns(
            {
                name: F.coalesce(f"seen.{name}", value)
                for name, value in initial_values.items()
            }
        )
        .withColumn("ignored_deliveries", ignored_count),
    )
