"""Reports by state. They avoid skewed windows, as one state may hold a third of all providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.functions.amounts import (
    float_ratio,
    rounded_ratio,
    sum_or_null,
    sum_or_zero,
)
from quarterbook.operators.facts import (
    provider_quarterly_totals,
    totals_by,
    with_provider_attributes,
)
from quarterbook.operators.ranking import top_k_per_group, with_running_sums
from quarterbook.operators.relational import lookup_join, explode_records
from quarterbook.schemas import MONEY_TOTAL, PERIOD

STATE_PERIOD = ("state_code", *PERIOD)

# The grains of the statistics cube, in the order of Spark's grouping ids.
GRAINS = {
    "state_category": ("state_code", "category"),
    "state": ("state_code",),
    "category": ("category",),
    "overall": (),
}
ALL_VALUES = "*"


def pivot_by_quarter(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    """Pivot quarters into columns per state and year, adding the state's total over all years."""
    quarter_columns = [
        sum_or_null(F.when(F.col("fiscal_quarter") == q, F.col("amount"))).alias(
            f"q{q}_amount"
        )
        for q in (1, 2, 3, 4)
    ]
    state_total = F.sum("year_total").over(Window.partitionBy("state_code"))
    return (
        with_provider_attributes(
            totals_by(expenses, "tax_id", *PERIOD), providers, "state_code"
        )
        .groupBy("state_code", "fiscal_year")
        .agg(*quarter_columns, F.sum("amount").alias("year_total"))
        .withColumn("state_total", state_total.cast(MONEY_TOTAL))
        .drop("year_total")
    )


def build_statistics_cube(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute quarterly statistics by state, by category, by both and overall.

    The input has one row per provider and quarter, so providers are counted without a distinct.
    """
    dimensions = GRAINS["state_category"]
    totals = with_provider_attributes(
        totals_by(expenses, "tax_id", *PERIOD), providers, *dimensions
    )
    return (
        totals.groupingSets(
            [(*PERIOD, *grain) for grain in GRAINS.values()], *PERIOD, *dimensions
        )
        .agg(
            F.get(F.lit(list(GRAINS)), F.grouping_id().cast("int")).alias("grain"),
            sum_or_zero("amount").alias("total_amount"),
            F.sum("fact_rows").alias("fact_rows"),
            F.count("tax_id").alias("provider_count"),
        )
        .fillna(ALL_VALUES, subset=dimensions)
        .select(
            *PERIOD, "grain", *dimensions, "total_amount", "fact_rows", "provider_count"
        )
        .withColumn(
            "mean_per_provider", rounded_ratio("total_amount", "provider_count")
        )
    )


def get_top_providers_by_state(
    expenses: DataFrame, providers: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` providers by expenses per state and quarter, with the state total."""
    totals = with_provider_attributes(
        provider_quarterly_totals(expenses), providers, "state_code", "legal_name"
    )
    state_totals = totals.groupBy(*STATE_PERIOD).agg(
        sum_or_zero("amount").alias("state_amount")
    )
    return (
        top_k_per_group(totals, STATE_PERIOD, [F.desc("amount"), "tax_id"], k)
        .join(state_totals, list(STATE_PERIOD))
        .select(
            *STATE_PERIOD, "rank_no", "tax_id", "legal_name", "amount", "state_amount"
        )
    )


def concentration(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute market concentration per state and quarter.

    Reports the Herfindahl index, the largest share, and the minimum number of providers that
    account for half of the total.
    """
    amount = F.col("amount")
    totals = with_provider_attributes(
        provider_quarterly_totals(expenses).filter(amount > 0), providers, "state_code"
    )
    running_totals = with_running_sums(
        totals, STATE_PERIOD, [-amount, "tax_id"], {"reached": amount}
    )
    market_totals = running_totals.groupBy(*STATE_PERIOD).agg(
        sum_or_zero(amount).alias("market_amount")
    )
    share = float_ratio(amount, "market_amount")
    is_needed_for_half = (F.col("reached") - amount) * 2 < F.col("market_amount")
    return (
        lookup_join(running_totals, market_totals, STATE_PERIOD, "inner")
        .groupBy(*STATE_PERIOD)
        .agg(
            F.count("*").alias("provider_count"),
            sum_or_zero(amount).alias("total_amount"),
            F.least(F.sum(share * share), F.lit(1.0)).alias("concentration"),
            F.max(share).alias("largest_share"),
            F.count_if(is_needed_for_half).alias("providers_for_half"),
        )
    )


def compute_growth_bridge(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    """Split each state's year-over-year change by entering, exiting and continuing providers."""
    year = F.col("fiscal_year").cast("int")
    amount = F.col("amount")
    null_amount = F.lit(None).cast(MONEY_TOTAL)
    # Emit each total twice: as "current" for its own period and as "previous" one year later.
    current_and_previous = explode_records(
        [
            {"fiscal_year": year, "current": amount, "previous": null_amount},
            {"fiscal_year": year + 1, "current": null_amount, "previous": amount},
        ]
    )
    yoy_totals = (
        provider_quarterly_totals(expenses)
        .select("tax_id", "fiscal_quarter", current_and_previous)
        .groupBy("tax_id", *PERIOD)
        .agg(F.max("current").alias("current"), F.max("previous").alias("previous"))
    )
    current = F.col("current")
    previous = F.col("previous")
    bridge = (
        with_provider_attributes(yoy_totals, providers, "state_code")
        .groupBy(*STATE_PERIOD)
        .agg(
            F.count_if(previous.isNull()).alias("entered"),
            F.count_if(current.isNull()).alias("exited"),
            F.count(current - previous).alias("continued"),
            sum_or_zero(previous).alias("previous_amount"),
            sum_or_zero(current).alias("current_amount"),
            sum_or_zero(F.when(previous.isNull(), current)).alias("entered_amount"),
            sum_or_zero(F.when(current.isNull(), previous)).alias("exited_amount"),
            sum_or_zero(current - previous).alias("continued_change"),
        )
    )
    period_window = Window.partitionBy(*PERIOD)
    current_filer_count, previous_filer_count = (
        F.sum(F.col(count_column) + F.col("continued")).over(period_window)
        for count_column in ("entered", "exited")
    )
    return (
        bridge.withColumn(
            "is_comparable", (current_filer_count > 0) & (previous_filer_count > 0)
        )
        .filter("is_comparable")
        .drop("is_comparable")
        .withColumn("fiscal_year", F.col("fiscal_year").cast("smallint"))
    )
