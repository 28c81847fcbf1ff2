"""Batch pipeline queries: quarterly totals, consolidation, validation and the summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from quarterbook.operators import ledger, registry, resends
from quarterbook.operators.ledger import EXPENSE_KEYWORDS
from quarterbook.operators.records import ledger_lines_to_records
from quarterbook.schemas import (
    LEDGER_ARCHIVES,
    LEDGER_LINES,
    PERIOD,
    REGISTRY_FILES,
    REGISTRY_ROWS,
    STAGED_EXPENSES,
)
from quarterbook.session import new_work_folder
from quarterbook.sources.tables import read_table, write_table


def latest_version_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly totals, excluding files superseded by a resent or amended version."""
    return resends.compute_latest_version_totals(
        read_table(spark, data_dir, LEDGER_LINES)
    )


def landed_file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed ledger file's row counts and whether it is included in the totals."""
    records = ledger_lines_to_records(read_table(spark, data_dir, LEDGER_LINES))
    return ledger.validate_files(ledger.aggregate_file_records(records))


def clean_registry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all registry rows and flag those that needed encoding repair."""
    entries = read_table(spark, data_dir, REGISTRY_ROWS).drop("received_at")
    return registry.clean_entries(
        entries.withColumn("was_repaired", registry.needs_encoding_repair())
    )
