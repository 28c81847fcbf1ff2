"""Fact table transformations shared by the reports.

Facts are aggregated per provider before any join. Map-side partial aggregation mitigates skew:
a provider with a large share of the rows reaches the shuffle as one row per task. The result has
at most one row per provider and quarter, so windows can safely be partitioned by provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.amounts import float_ratio, sum_or_zero
from quarterbook.schemas import NOT_INFORMED, PERIOD


def filter_with_tax_id(expenses: DataFrame) -> DataFrame:
    """Return the facts whose tax id is neither null nor empty."""
    return expenses.filter(F.col("tax_id") != "")


def collect_periods(df: DataFrame) -> list[tuple[int, int]]:
    """Return the distinct ``(year, quarter)`` pairs, oldest first.

    Collecting is safe because there is at most one pair per calendar quarter.
    """
    return sorted(tuple(period) for period in df.select(*PERIOD).distinct().collect())


def totals_by(expenses: DataFrame, *keys: str) -> DataFrame:
    """Sum ``amount`` and count ``fact_rows`` per key, including null keys."""
    return expenses.groupBy(*keys).agg(
        sum_or_zero("amount").alias("amount"), F.count("*").alias("fact_rows")
    )


def provider_quarterly_totals(expenses: DataFrame) -> DataFrame:
    """Sum ``amount`` per provider and period, excluding facts with a null tax id."""
    provider_expenses = expenses.filter(F.col("tax_id").isNotNull())
    return totals_by(provider_expenses, "tax_id", *PERIOD).drop("fact_rows")


def with_provider_attributes(
    totals: DataFrame, providers: DataFrame, *attributes: str
) -> DataFrame:
    """Left join attributes from the provider dimension. A null state or category defaults to NI."""
    joined = totals.join(providers.select("tax_id", *attributes), "tax_id", "left")
    fill_cols = {"state_code", "category"}.intersection(attributes)
    return joined.withColumns(
        {name: F.coalesce(name, F.lit(NOT_INFORMED)) for name in fill_cols}
    )


def period_means(df: DataFrame) -> DataFrame:
    """Compute the row count, total amount and unrounded mean amount per period."""
    return df.groupBy(*PERIOD).agg(
        F.count("*").alias("period_rows"),
        sum_or_zero("amount").alias("period_amount"),
        float_ratio(F.sum("amount"), F.count("*")).alias("period_mean"),
    )


def against_period_mean(df: DataFrame) -> DataFrame:
    """Add the period's row count and mean, and an ``is_above`` flag for amounts above that mean.

    The comparison multiplies instead of dividing, so it is exact. The means are safe to
    broadcast: a smallint year and four quarters give at most 262,144 rows.
    """
    is_above = F.col("amount") * F.col("period_rows") > F.col("period_amount")
    return df.join(F.broadcast(period_means(df)), list(PERIOD)).select(
        *df.columns, "period_rows", "period_mean", is_above.alias("is_above")
    )
