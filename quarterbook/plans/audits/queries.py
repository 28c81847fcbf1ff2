"""Data quality checks that explain unexpected totals or catch them before a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import profiling, reconciliation, registry, resends
from quarterbook.operators.loading import find_unknown_companies
from quarterbook.schemas import (
    EXPENSES,
    LEDGER_LINES,
    PROVIDERS,
    REGISTRY_FILES,
    REGISTRY_ROWS,
    STAGED_EXPENSES,
    STAGED_SUMMARIES,
)
from quarterbook.sources.tables import read_table


def orphan_staged_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stub rows for companies in the staged expenses but missing from the live dimension."""
    staged = read_table(spark, data_dir, STAGED_EXPENSES)
    return find_unknown_companies(staged, read_table(spark, data_dir, PROVIDERS))


def registry_duplicate_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate companies and whether their active and most complete entries differ."""
    return registry.compare_deduplication_rules(_read_clean_registry(spark, data_dir))


def tax_id_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax IDs that filed under multiple names, and when each name was used."""
    expenses = read_table(spark, data_dir, EXPENSES)
    return reconciliation.find_name_conflicts(
        expenses, read_table(spark, data_dir, PROVIDERS)
    )


def summary_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the staged rows and amounts that reach the summary, fact table, both or neither."""
    return reconciliation.compute_branch_overlap(
        read_table(spark, data_dir, STAGED_EXPENSES)
    )


def ledger_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and amount remaining after each stage from ledger to fact table."""
    lines = read_table(spark, data_dir, LEDGER_LINES)
    return reconciliation.compute_stage_counts(
        lines, _read_clean_registry(spark, data_dir)
    )


def ledger_fact_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings with missing, extra or mismatched live facts relative to the landed ledger."""
    lines = read_table(spark, data_dir, LEDGER_LINES)
    return reconciliation.reconcile_totals_with_facts(
        lines, read_table(spark, data_dir, EXPENSES)
    )


def unregistered_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registration IDs that file medical expenses but are not in the registry."""
    lines = read_table(spark, data_dir, LEDGER_LINES)
    return reconciliation.find_unregistered_filers(
        lines, _read_clean_registry(spark, data_dir)
    )


def resent_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file under another name and are double-counted."""
    return resends.find_resent_files(read_table(spark, data_dir, LEDGER_LINES))


def keyword_filter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report expense keyword matches, and misses caused by accents, for each account."""
    return profiling.keyword_coverage(read_table(spark, data_dir, LEDGER_LINES))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of expense line amounts for each quarter."""
    return profiling.amount_quantiles(read_table(spark, data_dir, LEDGER_LINES))


def approx_distinct_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's distinct filer count by quarter, by year and overall."""
    return profiling.estimate_distinct_filers(read_table(spark, data_dir, LEDGER_LINES))


def frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent ledger descriptions and whether they match the expense keywords."""
    return profiling.find_frequent_descriptions(
        read_table(spark, data_dir, LEDGER_LINES)
    )


def _read_clean_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.clean_entries(read_table(spark, data_dir, REGISTRY_ROWS))
