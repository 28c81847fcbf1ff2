"""Replay stored tables through the incremental jobs in batches, restarting after each batch."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from quarterbook.schemas import (
    EXPENSES,
    LEDGER_ARCHIVES,
    LEDGER_LINES,
    PROVIDERS,
    REGISTRY_ROWS,
    STAGED_EXPENSES,
    Table,
)
from quarterbook.session import new_work_folder
from quarterbook.sources.store import TableStore
from quarterbook.sources.tables import read_table
from quarterbook.streaming import (
    archive_intake,
    daily_arrivals,
    distinct_lines,
    growth_tracker,
    provider_updates,
    quarterly_totals,
    registry_match,
    state_totals,
)
from quarterbook.streaming.replay import deliveries


def ingest_new_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first delivery of each archive name; report ingested and skipped ones per name."""
    store = _create_store(spark)
    for archives in _replay_table(
        spark, data_dir, LEDGER_ARCHIVES, in_order_of="received_at"
    ):
        archive_intake.ingest_archive_batch(archives, store)
    return store.snapshot().read(archive_intake.SEEN_ARCHIVES)


def stream_quarterly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update quarterly totals incrementally, retracting files later found to be invalid."""
    store = _create_store(spark)
    for lines in _replay_table(spark, data_dir, LEDGER_LINES):
        quarterly_totals.update_totals(lines, store)
    return quarterly_totals.read_current_totals(store.snapshot())


def stream_provider_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order registry entries into the live provider dimension and return it."""
    store = _create_store(spark)
    provider_updates.initialize_providers(read_table(spark, data_dir, PROVIDERS), store)
    for entries in _replay_table(spark, data_dir, REGISTRY_ROWS):
        provider_updates.update_providers(entries, store)
    return store.snapshot().read(provider_updates.LIVE_PROVIDERS)


def stream_validated_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine incoming staged expenses and maintain counts and totals per state."""
    store = _create_store(spark)
    providers = read_table(spark, data_dir, PROVIDERS)
    for staged in _replay_table(spark, data_dir, STAGED_EXPENSES):
        state_totals.update_state_totals(staged, providers, store)
    return store.snapshot().read(state_totals.STATE_TOTALS)


def stream_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and files per arrival date, along with late and undated lines."""
    store = _create_store(spark)
    for lines in _replay_table(spark, data_dir, LEDGER_LINES):
        daily_arrivals.update_daily_counts(lines, store)
    return store.snapshot().read(daily_arrivals.DAYS)


def stream_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered lines and return line counts and expenses per period."""
    store = _create_store(spark)
    for lines in _replay_table(spark, data_dir, LEDGER_LINES):
        distinct_lines.append_distinct_lines(lines, store)
    return store.snapshot().read(distinct_lines.PERIOD_TOTALS)


def stream_growth_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each provider's first-to-last growth as facts arrive in any order."""
    store = _create_store(spark)
    for expenses in _replay_table(spark, data_dir, EXPENSES):
        growth_tracker.update_growth(expenses, store)
    return store.snapshot().read(growth_tracker.GROWTH)


def stream_registry_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filer's registry entry and its counts of late-matched and pending lines."""
    store = _create_store(spark)
    batch_pairs = zip(
        _replay_table(spark, data_dir, LEDGER_LINES),
        _replay_table(spark, data_dir, REGISTRY_ROWS),
    )
    for lines, entries in batch_pairs:
        registry_match.match_lines_to_registry(lines, entries, store)
    return registry_match.read_filer_status(store.snapshot())


def _create_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, new_work_folder(spark, "stream"))


def _replay_table(
    spark: SparkSession, data_dir: str, table: Table, in_order_of: str | None = None
) -> Iterator[DataFrame]:
    df = read_table(spark, data_dir, table)
    return deliveries(df, new_work_folder(spark, table.name), in_order_of=in_order_of)
