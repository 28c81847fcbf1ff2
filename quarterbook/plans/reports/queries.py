"""Growth, regional and per-provider reports on the live ``expenses`` and ``providers`` tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import facts, history, regional, reports
from quarterbook.schemas import EXPENSES, PROVIDERS
from quarterbook.session import new_work_folder
from quarterbook.sources.tables import read_table, write_table

ANALYSED_PERIODS = ((2025, 1), (2025, 2), (2025, 3))


def top_growth_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five providers by growth between their first and last filings."""
    return reports.get_top_providers_by_growth(read_table(spark, data_dir, EXPENSES))


def provider_first_last_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's first and last filings and the growth between them."""
    return reports.compute_first_to_last_growth(read_table(spark, data_dir, EXPENSES))


def state_expense_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states by expenses, with provider count and mean per provider."""
    return reports.get_top_states_by_expenses(
        *_read_facts_and_providers(spark, data_dir)
    )


def state_expense_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum expenses by state. Facts with no known state are grouped under NI, not dropped."""
    expenses, providers = _read_facts_and_providers(spark, data_dir)
    return reports.state_totals(facts.totals_by(expenses, "tax_id"), providers)


def above_mean_provider_count(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[tuple[int, int]] = ANALYSED_PERIODS,
    min_rows: int = 2,
) -> DataFrame:
    """Count providers with at least ``min_rows`` facts above the quarterly mean in ``periods``."""
    return reports.count_providers_above_mean(
        read_table(spark, data_dir, EXPENSES), periods, min_rows
    )


def period_expense_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly count, sum and mean of facts that have a tax id."""
    return facts.period_means(
        facts.filter_with_tax_id(read_table(spark, data_dir, EXPENSES))
    )


def compare_to_period_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fact that has a tax id with its quarter's mean."""
    expenses = facts.filter_with_tax_id(read_table(spark, data_dir, EXPENSES))
    return facts.against_period_mean(expenses.drop("reg_id", "legal_name"))


def dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall total and mean, top five providers and top five states in one table."""
    return reports.dashboard(*_read_facts_and_providers(spark, data_dir))


def provider_totals_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all providers by total expenses and include a running total."""
    return reports.rank_providers_by_expenses(
        *_read_facts_and_providers(spark, data_dir)
    )


def provider_period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth and growth since the first filing, per provider and quarter."""
    return history.period_growth(read_table(spark, data_dir, EXPENSES))


def quarterly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive quarterly and trailing-year expenses from year-to-date balances."""
    return history.ytd_to_quarterly(read_table(spark, data_dir, EXPENSES))


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each provider's quarterly filings, including open gaps for active providers."""
    return history.find_filing_gaps(*_read_facts_and_providers(spark, data_dir))


def expense_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarterly totals that are outliers within their provider's history."""
    return history.find_outlier_quarters(read_table(spark, data_dir, EXPENSES))


def above_mean_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each provider's longest streak of consecutive quarters above the mean."""
    return history.find_longest_streaks(read_table(spark, data_dir, EXPENSES))


def state_quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot expenses per state and year into one column per quarter."""
    return regional.pivot_by_quarter(*_read_facts_and_providers(spark, data_dir))


def state_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a cube of quarterly statistics over state and category."""
    cube = regional.build_statistics_cube(*_read_facts_and_providers(spark, data_dir))
    return write_table(cube, new_work_folder(spark, "statistics"))


def top_providers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five providers by expenses for each state and quarter."""
    return regional.get_top_providers_by_state(
        *_read_facts_and_providers(spark, data_dir)
    )


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the largest providers' share of expenses for each state and quarter."""
    return regional.concentration(*_read_facts_and_providers(spark, data_dir))


def state_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each state's yearly change by entering, exiting and continuing providers."""
    return regional.compute_growth_bridge(*_read_facts_and_providers(spark, data_dir))


def _read_facts_and_providers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, EXPENSES), read_table(spark, data_dir, PROVIDERS)
