"""Maintain quarterly expense totals incrementally as ledger lines arrive.

A file may be rejected after some of its lines were counted. Each file's contribution to each total
is therefore stored, so that it can be retracted without rereading any lines. Contributions are
partitioned by period, sorted by file, and only read for the files that a batch rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.periods import in_periods
from quarterbook.operators import ledger
from quarterbook.operators.accounts import dated_lines
from quarterbook.operators.facts import collect_periods
from quarterbook.operators.records import ledger_lines_to_records
from quarterbook.operators.relational import with_keys
from quarterbook.schemas import PERIOD, Table
from quarterbook.session import materialize
from quarterbook.sources.store import Transaction, Snapshot, TableStore
from quarterbook.sources.tables import empty_table
from quarterbook.streaming.runner import process_available

TOTALS = Table(
    "totals",
    "reg_id string, fiscal_year smallint, fiscal_quarter smallint, line_count bigint, "
    "amount decimal(32,2)",
    key=("reg_id", *PERIOD),
    is_additive=True,
)
CONTRIBUTIONS = Table(
    "contributions",
    f"source_file string, {TOTALS.ddl}",
    PERIOD,
    sort_by=("source_file",),
)
REJECTED_FILES = Table("rejected_files", "source_file string, outcome string")


def update_totals(lines: DataFrame, store: TableStore) -> None:
    """Add incoming lines to the totals, and retract the contributions of newly rejected files."""
    projected = lines.select("source_file", "reg_id", "description", "closing_amount")
    process_available(projected, store, _apply_batch)


def read_current_totals(snapshot: Snapshot) -> DataFrame:
    """Return the totals that still have at least one contributing line."""
    return snapshot.read(TOTALS).filter(F.col("line_count") > 0)


def _apply_batch(lines: DataFrame, txn: Transaction) -> None:
    file_totals = materialize(
        ledger.aggregate_file_records(ledger_lines_to_records(lines))
    )
    rejected = ledger.validate_files(file_totals).filter(
        F.col("outcome") != ledger.ACCEPTED
    )
    already_rejected = txn.read(REJECTED_FILES)
    newly_rejected = txn.append(
        REJECTED_FILES, rejected.join(already_rejected, "source_file", "left_anti")
    )

    retractions = _compute_retractions(dated_lines(newly_rejected), txn)
    expenses = ledger.select_filer_expenses(
        ledger.drop_rejected_files(file_totals, txn.read(REJECTED_FILES))
    )
    appended = txn.append(
        CONTRIBUTIONS, expenses.withColumnRenamed("expense_rows", "line_count")
    )
    txn.upsert(TOTALS, appended.unionByName(retractions))


def _compute_retractions(files: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the stored contributions of ``files``, with counts and amounts negated."""
    periods = collect_periods(files) if snapshot.version else []
    if not periods:
        return empty_table(snapshot.store.spark, CONTRIBUTIONS.schema)
    contributions = with_keys(
        snapshot.read(CONTRIBUTIONS).filter(in_periods(periods)), files, "source_file"
    )
    return contributions.withColumns(
        {name: -F.col(name) for name in ("line_count", "amount")}
    )
