"""Track each provider's first-to-last period growth from facts that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarterbook.operators.reports import compute_first_to_last_growth
from quarterbook.schemas import Table
from quarterbook.sources.store import Transaction, TableStore
from quarterbook.streaming.runner import process_available

GROWTH = Table(
    "growth",
    "tax_id string, first_period int, first_amount decimal(22,2), last_period int, "
    "last_amount decimal(22,2), fact_rows bigint, growth_pct decimal(32,2)",
    key=("tax_id",),
)


def update_growth(expenses: DataFrame, store: TableStore) -> None:
    """Upsert the growth row of each provider affected by the incoming facts."""
    process_available(
        compute_first_to_last_growth(expenses),
        store,
        _apply_batch,
        output_mode="update",
    )


def _apply_batch(changed: DataFrame, txn: Transaction) -> None:
    txn.upsert(GROWTH, changed)
