"""Maintain the provider dimension from registry entries that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.operators.loading import is_attributable, merge_providers
from quarterbook.operators.registry import clean_entries
from quarterbook.operators.relational import lookup_join
from quarterbook.schemas import ACTIVE, PROVIDER_ATTRIBUTES, PROVIDERS, Table
from quarterbook.session import materialize
from quarterbook.sources.store import Transaction, TableStore
from quarterbook.streaming.runner import process_available

LIVE_PROVIDERS = Table(
    "live_providers",
    f"{PROVIDERS.ddl}, last_received_at timestamp_ntz",
    key=("tax_id",),
)


def initialize_providers(providers: DataFrame, store: TableStore) -> None:
    """Load the initial provider dimension, before any entries are processed."""
    txn = store.begin()
    txn.replace(LIVE_PROVIDERS, providers.withColumn("last_received_at", F.lit(None)))
    txn.commit()


def update_providers(entries: DataFrame, store: TableStore) -> None:
    """Merge incoming registry entries into the stored dimension."""
    process_available(
        compute_net_changes(entries), store, _apply_batch, output_mode="update"
    )


def compute_net_changes(entries: DataFrame) -> DataFrame:
    """Return one net change per tax id, equivalent to applying its entries in order of receipt.

    Every column is a max aggregate, so a late or duplicate entry cannot overwrite a newer one.
    """
    entry = F.struct("received_at", *PROVIDER_ATTRIBUTES, "status")
    latest_non_null = (
        F.max(F.when(F.col(name).isNotNull(), entry))[name].alias(name)
        for name in PROVIDER_ATTRIBUTES
    )
    status = F.when(F.bool_or(F.col("status") == ACTIVE), ACTIVE).otherwise(
        F.max(entry)["status"]
    )
    return (
        clean_entries(entries)
        .filter(is_attributable())
        .groupBy("tax_id")
        .agg(
            *latest_non_null,
            status.alias("status"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def _apply_batch(changed: DataFrame, txn: Transaction) -> None:
    changed = materialize(changed)
    affected = lookup_join(txn.read(LIVE_PROVIDERS), changed, "tax_id", "left_semi")
    timestamps = changed.select("tax_id", "last_received_at")
    txn.upsert(
        LIVE_PROVIDERS, merge_providers(affected, changed).join(timestamps, "tax_id")
    )
