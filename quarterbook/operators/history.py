"""Provider time series. All windows operate on at most one row per provider and quarter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarterbook.functions.amounts import growth_pct
from quarterbook.functions.periods import period_key_from_index, quarter_index
from quarterbook.operators.facts import (
    against_period_mean,
    provider_quarterly_totals,
    with_provider_attributes,
)
from quarterbook.operators.relational import min_struct_by
from quarterbook.schemas import ACTIVE, MONEY_TOTAL, PERIOD


def period_growth(expenses: DataFrame) -> DataFrame:
    """Compute each quarterly total's growth year over year and since the provider's first filing."""
    return (
        _indexed_quarterly_totals(expenses)
        .select(
            "tax_id",
            *PERIOD,
            "amount",
            F.max("amount")
            .over(_provider_window().rangeBetween(-4, -4))
            .alias("year_ago_amount"),
            F.first("amount").over(_provider_window()).alias("first_amount"),
        )
        .withColumn("year_growth_pct", growth_pct("year_ago_amount", "amount"))
        .withColumn("since_first_pct", growth_pct("first_amount", "amount"))
    )


def ytd_to_quarterly(expenses: DataFrame) -> DataFrame:
    """Convert year-to-date balances to quarterly amounts and trailing four-quarter totals.

    Values that depend on a missing quarter are null; gaps are never filled.
    """
    balance = F.col("amount")
    previous_balance = F.max(balance).over(_provider_window().rangeBetween(-1, -1))
    delta = F.when(F.col("fiscal_quarter") == 1, balance).otherwise(
        balance - previous_balance
    )
    window = _provider_window().rangeBetween(-3, 0)
    trailing = F.when(
        F.count("quarter_amount").over(window) == 4,
        F.sum("quarter_amount").over(window),
    )
    return (
        _indexed_quarterly_totals(expenses)
        .withColumn("quarter_amount", delta.cast(MONEY_TOTAL))
        .select(
            "tax_id",
            *PERIOD,
            balance.alias("balance"),
            "quarter_amount",
            trailing.cast(MONEY_TOTAL).alias("trailing_year_amount"),
        )
    )


def find_filing_gaps(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    """Find ranges of missing quarters between filings, and after an active provider's last one."""
    filings = expenses.select("tax_id", quarter_index().alias("index"))
    latest_index = filings.agg(F.max("index")).scalar()
    gaps = (
        filings.dropna()
        .distinct()
        .withColumn("next_filed", F.lead("index").over(_provider_window()))
        .select(
            "tax_id",
            (F.col("index") + 1).alias("start"),
            F.coalesce(F.col("next_filed") - 1, latest_index).alias("end"),
            F.col("next_filed").isNull().alias("is_open"),
        )
        .filter(F.col("end") >= F.col("start"))
    )
    return (
        with_provider_attributes(gaps, providers, "status")
        .filter(~F.col("is_open") | (F.col("status") == ACTIVE))
        .select(
            "tax_id",
            period_key_from_index("start").alias("gap_start"),
            period_key_from_index("end").alias("gap_end"),
            (F.col("end") - F.col("start") + 1).alias("missing_quarters"),
            "is_open",
        )
    )


def find_outlier_quarters(
    expenses: DataFrame, min_periods: int = 8, threshold: int = 10
) -> DataFrame:
    """Find totals more than ``threshold`` median absolute deviations from the provider's median.

    Medians are used because a single amount missing its decimal separator would skew a mean.
    """

    def lower_median(values: Column) -> Column:
        return F.get(F.sort_array(values), F.shiftright(F.size(values) - 1, 1))

    def abs_deviation(amount: Column) -> Column:
        return F.abs(amount - F.col("median_amount"))

    amounts = F.col("quarters.amount")
    median_deviation = lower_median(F.transform(amounts, abs_deviation)).cast(
        MONEY_TOTAL
    )
    return (
        provider_quarterly_totals(expenses)
        .groupBy("tax_id")
        .agg(F.collect_list(F.struct(*PERIOD, "amount")).alias("quarters"))
        .filter(F.size("quarters") >= min_periods)
        .withColumn("median_amount", lower_median(amounts))
        .withColumn("median_deviation", median_deviation)
        .select("tax_id", F.inline("quarters"), "median_amount", "median_deviation")
        .filter(abs_deviation(F.col("amount")) > F.col("median_deviation") * threshold)
    )


def find_longest_streaks(expenses: DataFrame) -> DataFrame:
    """Find each provider's longest streak of consecutive quarters above the all-provider mean."""
    is_above = F.col("is_above")
    index = F.col("index")
    # Gaps and islands: index minus the running count of above-mean quarters is constant per streak.
    streak_id = F.when(is_above, index - F.count_if(is_above).over(_provider_window()))
    streaks = (
        against_period_mean(_indexed_quarterly_totals(expenses))
        .withColumn("run", streak_id)
        .groupBy("tax_id", "is_above", "run")
        .agg(F.count("*").cast("int").alias("length"), F.min(index).alias("start"))
    )
    length = F.col("length")
    return (
        streaks.groupBy("tax_id")
        .agg(
            F.sum(length).cast("int").alias("quarters_filed"),
            F.sum(F.when(is_above, length)).cast("int").alias("quarters_above"),
            min_struct_by(
                ["length", "start"], order=[~is_above, -length, "start"]
            ).alias("streak"),
        )
        .filter(F.col("quarters_above") > 0)
        .select(
            "tax_id",
            "quarters_filed",
            "quarters_above",
            F.col("streak.length").alias("streak_length"),
            period_key_from_index("streak.start").alias("streak_start"),
            period_key_from_index(
                F.col("streak.start") + F.col("streak.length") - 1
            ).alias("streak_end"),
        )
    )


def _indexed_quarterly_totals(expenses: DataFrame) -> DataFrame:
    return provider_quarterly_totals(expenses).withColumn("index", quarter_index())


def _provider_window() -> WindowSpec:
    return Window.partitionBy("tax_id").orderBy("index")
