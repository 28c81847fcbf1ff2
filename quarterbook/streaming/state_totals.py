"""Validate incoming staged expenses and maintain running totals per state and outcome."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.operators import validation
from quarterbook.operators.facts import with_provider_attributes
from quarterbook.schemas import STAGED_EXPENSES, Table
from quarterbook.session import materialize, run_concurrently
from quarterbook.sources.store import Transaction, TableStore
from quarterbook.streaming.runner import process_available

VALID_EXPENSES = Table(
    "kept_expenses",
    "reg_id string, amount decimal(22,2), fiscal_year string, fiscal_quarter string, "
    "tax_id string, legal_name string",
)
QUARANTINE = Table("quarantine", f"{STAGED_EXPENSES.ddl}, outcome string")
STATE_TOTALS = Table(
    "state_totals",
    "state_code string, outcome string, row_count bigint, amount decimal(32,2)",
    key=("state_code", "outcome"),
    is_additive=True,
)


def update_state_totals(
    staged: DataFrame, providers: DataFrame, store: TableStore
) -> None:
    """Append valid rows, quarantine invalid ones, and update the per-state totals."""
    process_available(staged, store, partial(_apply_batch, providers))


def _apply_batch(providers: DataFrame, staged: DataFrame, txn: Transaction) -> None:
    validated = materialize(validation.judge_expenses(staged))
    valid_amount = F.when(F.col("outcome") == validation.KEPT, F.col("clean_amount"))
    provider_totals = validated.groupBy(
        F.col("clean_tax_id").alias("tax_id"), "outcome"
    ).agg(F.count("*").alias("row_count"), F.sum(valid_amount).alias("amount"))
    changes = with_provider_attributes(provider_totals, providers, "state_code")
    run_concurrently(
        txn.store.spark,
        lambda: txn.append(VALID_EXPENSES, validation.kept_expenses(validated)),
        lambda: txn.append(QUARANTINE, validation.rejected_expenses(validated)),
        lambda: txn.upsert(STATE_TOTALS, changes),
    )
