"""Main warehouse reports: growth, state totals, high spenders and the dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.amounts import (
    float_ratio,
    growth_pct,
    rounded_ratio,
    sum_or_zero,
)
from quarterbook.functions.periods import in_periods, period_key
from quarterbook.operators.columns import union_tagged
from quarterbook.operators.facts import (
    against_period_mean,
    filter_with_tax_id,
    collect_periods,
    totals_by,
    with_provider_attributes,
)
from quarterbook.operators.ranking import top_k, with_running_sums
from quarterbook.operators.relational import explode_records
from quarterbook.schemas import MONEY_TOTAL
from quarterbook.session import materialize


def compute_first_to_last_growth(expenses: DataFrame) -> DataFrame:
    """Compute the growth between each provider's first and last individual fact rows.

    Each provider is measured over its own date range, so one that started late or stopped early
    is still comparable. Uses a single aggregation, so it supports both batch and streaming input.
    """
    filing = F.struct(period_key().alias("period"), "reg_id", "expense_id", "amount")
    return (
        filter_with_tax_id(expenses)
        .groupBy("tax_id")
        .agg(
            F.min(filing).alias("first"),
            F.max(filing).alias("last"),
            F.count("*").alias("fact_rows"),
        )
        .select(
            "tax_id",
            F.col("first.period").alias("first_period"),
            F.col("first.amount").alias("first_amount"),
            F.col("last.period").alias("last_period"),
            F.col("last.amount").alias("last_amount"),
            "fact_rows",
            growth_pct("first.amount", "last.amount").alias("growth_pct"),
        )
    )


def get_top_providers_by_growth(expenses: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` fastest-growing providers. A renamed provider gets one row per name.

    Every provider has a name, so the top ``k`` rows come from the top ``k`` providers, and only
    their names need to be shuffled.
    """
    growth_order = [F.desc("growth_pct"), "tax_id"]
    growth = compute_first_to_last_growth(expenses).filter(
        F.col("growth_pct").isNotNull()
    )
    top_providers = growth.orderBy(*growth_order).limit(k)
    metric_cols = (
        "first_period",
        "last_period",
        "first_amount",
        "last_amount",
        "growth_pct",
    )
    with_names = expenses.join(F.broadcast(top_providers), "tax_id").select(
        "tax_id", "legal_name", *metric_cols
    )
    return top_k(with_names.distinct(), [*growth_order, "legal_name"], k)


def state_totals(provider_totals: DataFrame, providers: DataFrame) -> DataFrame:
    """Aggregate totals per tax ID by state, with the provider count and mean per provider."""
    return (
        with_provider_attributes(provider_totals, providers, "state_code")
        .groupBy("state_code")
        .agg(
            sum_or_zero("amount").alias("total_amount"),
            F.count("tax_id").alias("provider_count"),
        )
        .withColumn(
            "mean_per_provider", rounded_ratio("total_amount", "provider_count")
        )
    )


def get_top_states_by_expenses(
    expenses: DataFrame, providers: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` states by total provider expenses."""
    states = state_totals(totals_by(filter_with_tax_id(expenses), "tax_id"), providers)
    return top_k(states, [F.desc("total_amount"), "state_code"], k)


def count_providers_above_mean(
    expenses: DataFrame,
    periods: Sequence[tuple[int, int]] | None = None,
    min_rows: int = 2,
) -> DataFrame:
    """Count providers with at least ``min_rows`` fact rows above their quarter's mean.

    ``periods`` are ``(year, quarter)`` pairs and default to the latest three with data.
    """
    if periods is None:
        periods = collect_periods(expenses)[-3:]
    return (
        against_period_mean(filter_with_tax_id(expenses).filter(in_periods(periods)))
        .groupBy("tax_id")
        .agg(F.count_if("is_above").alias("rows_above"))
        .agg(F.count_if(F.col("rows_above") >= min_rows).alias("provider_count"))
    )


def dashboard(expenses: DataFrame, providers: DataFrame, k: int = 5) -> DataFrame:
    """Compute the overall total, mean and top ``k`` providers and states in one fact table scan."""
    per_provider = totals_by(expenses, "tax_id")
    totals = materialize(
        with_provider_attributes(per_provider, providers, "legal_name", "state_code")
    )
    overall = totals.agg(
        F.sum("amount").cast("double").alias("total"),
        float_ratio(F.sum("amount"), F.sum("fact_rows")).alias("mean"),
    ).select(
        explode_records(
            {"section": metric, "rank_no": 1, "amount": F.zeroifnull(metric)}
            for metric in ("total", "mean")
        )
    )
    by_provider = totals.select(
        F.col("tax_id").alias("item_key"), "legal_name", "amount"
    )
    by_state = totals.groupBy(F.col("state_code").alias("item_key")).agg(
        sum_or_zero("amount").alias("amount")
    )
    amount_order = [F.desc("amount"), F.asc_nulls_last("item_key")]
    rankings = union_tagged(
        "section",
        {
            "top_provider": top_k(by_provider, amount_order, k),
            "top_state": top_k(by_state, amount_order, k),
        },
    ).withColumn("amount", F.col("amount").cast("double"))
    return rankings.unionByName(overall, allowMissingColumns=True)


def rank_providers_by_expenses(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    """Rank providers by total expenses and add a running total in rank order."""
    totals = totals_by(expenses.filter(F.col("tax_id").isNotNull()), "tax_id")
    with_names = with_provider_attributes(totals, providers, "legal_name").select(
        "tax_id", "legal_name", F.col("amount").alias("total_amount"), "fact_rows"
    )
    ranked = with_running_sums(
        with_names,
        groups=[],
        order=[-F.col("total_amount"), "tax_id"],
        measures={"rank_no": F.lit(1), "running_amount": F.col("total_amount")},
    )
    return ranked.withColumn(
        "running_amount", F.col("running_amount").cast(MONEY_TOTAL)
    )
