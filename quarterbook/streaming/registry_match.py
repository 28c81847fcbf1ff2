"""Match ledger lines to registry entries, regardless of which arrives first.

A filer's entry can arrive long after its lines, and can later be superseded by one with an earlier
timestamp. Lines are therefore append-only: a line's match status and tax id are derived from its
filer's row, so matching any number of pending lines updates only that row.
Each batch increments the counts of its own filers. Earlier arrivals are only reread for filers
whose entry has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.tax_ids import has_tax_id_length
from quarterbook.functions.text import blank_to_null
from quarterbook.operators.columns import union_by_name
from quarterbook.operators.registry import clean_entries
from quarterbook.operators.relational import lookup_join, with_keys
from quarterbook.schemas import LEDGER_LINES, Table
from quarterbook.session import materialize, run_concurrently
from quarterbook.sources.store import Transaction, Snapshot, TableStore
from quarterbook.streaming.runner import process_available

FILERS = Table(
    "filers",
    "reg_id string, tax_id string, registered_at timestamp_ntz, line_count bigint, "
    "waited_lines bigint, pending_lines bigint",
    sort_by=("reg_id",),
    key=("reg_id",),
)
ARRIVALS = Table(
    "arrivals",
    "reg_id string, received_at timestamp_ntz, lines bigint",
    sort_by=("reg_id",),
)


def match_lines_to_registry(
    lines: DataFrame, entries: DataFrame, store: TableStore
) -> None:
    """Process the available data on both streams, and update the affected filers."""
    cleaned_lines = lines.withColumn("reg_id", blank_to_null("reg_id"))
    valid_entries = clean_entries(entries).filter(has_tax_id_length("tax_id"))
    events = union_by_name(
        [cleaned_lines, valid_entries.select("reg_id", "tax_id", "received_at")]
    )
    process_available(events.filter(F.col("reg_id").isNotNull()), store, _apply_batch)


def read_filer_status(snapshot: Snapshot) -> DataFrame:
    """Return each filer that has lines, with its entry and past and current pending counts."""
    return snapshot.read(FILERS).filter(F.col("line_count") > 0)


def matched_lines(snapshot: Snapshot) -> DataFrame:
    """Return the lines whose filer is registered, with the filer's ``tax_id``."""
    return lookup_join(
        snapshot.read(LEDGER_LINES),
        _read_registered_filers(snapshot),
        "reg_id",
        "inner",
    )


def pending_lines(snapshot: Snapshot) -> DataFrame:
    """Return the lines whose filer is not yet registered."""
    return lookup_join(
        snapshot.read(LEDGER_LINES),
        _read_registered_filers(snapshot),
        "reg_id",
        "left_anti",
    )


def _read_registered_filers(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(FILERS).select("reg_id", "tax_id").dropna()


def _apply_batch(events: DataFrame, txn: Transaction) -> None:
    run_concurrently(
        txn.store.spark,
        lambda: txn.append(LEDGER_LINES, events.filter(F.col("tax_id").isNull())),
        lambda: _update_filers(events, txn),
    )


def _update_filers(events: DataFrame, txn: Transaction) -> None:
    has_tax_id = F.col("tax_id").isNotNull()
    event_counts = materialize(
        events.groupBy("reg_id", "tax_id", "received_at").agg(
            F.count("*").alias("lines")
        )
    )
    filers = materialize(_get_affected_filers(event_counts, txn))
    filers_to_recount = filers.filter(F.col("waited_lines").isNull())
    previous_arrivals = _read_filer_rows(txn, ARRIVALS, filers_to_recount)
    # Count registry entries as zero lines to retain registered filers that have no lines yet.
    new_lines = F.when(has_tax_id, 0).otherwise(F.col("lines"))
    new_arrivals = event_counts.withColumns(
        {"lines": new_lines, "new_lines": new_lines}
    ).drop("tax_id")
    arrivals = union_by_name([new_arrivals, previous_arrivals])
    is_before_registration = F.col("received_at") < F.col("registered_at")
    line_count = F.col("line_count") + F.col("new_lines")
    updated_filers = (
        lookup_join(arrivals, filers, "reg_id", "inner", counted_by="most_arrivals")
        .groupBy(*filers.drop("most_arrivals").columns)
        .agg(
            F.sum("new_lines").alias("new_lines"),
            F.sum(F.when(is_before_registration, F.col("lines")).otherwise(0)).alias(
                "early_lines"
            ),
        )
        .withColumns(
            {
                "line_count": line_count,
                "waited_lines": F.zeroifnull("waited_lines") + F.col("early_lines"),
                "pending_lines": F.when(has_tax_id, 0).otherwise(line_count),
            }
        )
    )
    txn.upsert(FILERS, updated_filers)
    txn.append(ARRIVALS, event_counts.filter(~has_tax_id))


def _get_affected_filers(event_counts: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the batch's filers with their updated registry entry and previous counts.

    ``waited_lines`` is null if the entry has changed and earlier lines must be recounted.
    ``most_arrivals`` is an upper bound on the rows to count. It lets the join detect skewed keys
    without a second pass over those rows.
    """
    existing = _read_filer_rows(
        snapshot, FILERS, event_counts.select("reg_id").distinct()
    )
    # Break ties in favor of the existing entry, so a redelivery does not count as a change.
    is_new = F.col("line_count").isNull().alias("is_new")
    entry = F.min(
        F.when(F.col("tax_id").isNotNull(), F.struct("registered_at", "tax_id", is_new))
    )
    line_count, waited_lines = (
        F.zeroifnull(F.sum(name)) for name in ("line_count", "waited_lines")
    )
    lines_to_recount = F.when(entry["is_new"], line_count).otherwise(0)
    return (
        union_by_name(
            [existing, event_counts.withColumnRenamed("received_at", "registered_at")]
        )
        .groupBy("reg_id")
        .agg(
            *(entry[name].alias(name) for name in ("registered_at", "tax_id")),
            line_count.alias("line_count"),
            F.when(lines_to_recount == 0, waited_lines).alias("waited_lines"),
            (F.count("lines") + lines_to_recount).alias("most_arrivals"),
        )
    )


def _read_filer_rows(snapshot: Snapshot, table: Table, filers: DataFrame) -> DataFrame:
    """Read the table's rows for ``filers``, skipping key collection for a new, empty store."""
    df = snapshot.read(table)
    return with_keys(df, filers, "reg_id") if snapshot.version else df
