"""Growth measured by least squares on log expenses, per provider and for the whole market."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.periods import quarter_index
from quarterbook.operators.facts import provider_quarterly_totals

MIN_PERIODS = 4


def log_run_rate() -> Column:
    """Return the log of year-to-date ``amount`` per elapsed quarter, or null if ``amount <= 0``."""
    return F.ln(F.col("amount").cast("double") / F.col("fiscal_quarter"))


def compute_run_rates(expenses: DataFrame) -> DataFrame:
    """Return each provider's positive quarterly totals with quarter ``index`` and log ``rate``."""
    positive_totals = provider_quarterly_totals(expenses).filter(F.col("amount") > 0)
    return positive_totals.withColumns(
        {"index": quarter_index(), "rate": log_run_rate()}
    )


def fit_provider_trends(
    expenses: DataFrame, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """Estimate each provider's quarterly growth factor and fitted run rate in its last quarter."""
    slope = F.regr_slope("rate", "index")
    latest_rate = F.avg("rate") + slope * (F.max("index") - F.avg("index"))
    return (
        compute_run_rates(expenses)
        .groupBy("tax_id")
        .agg(
            F.count("*").cast("int").alias("periods_used"),
            F.exp(slope).alias("growth_factor"),
            F.exp(latest_rate).alias("fitted_amount"),
        )
        .filter(F.col("periods_used") >= min_periods)
    )


def expense_index(expenses: DataFrame) -> DataFrame:
    """Compute a quarterly index, starting at 100, that is robust to entries, exits and gaps.

    The index comes from the period effect in the two-way fixed effects model
    ln(total) = provider effect + period effect. Spark removes the provider effects by demeaning
    within each provider. That leaves one linear equation per calendar quarter, regardless of the
    number of providers, and the system is solved exactly.
    """
    terms = _build_normal_equations(compute_run_rates(expenses)).toArrow()
    quarters, row_indices = np.unique(terms["index"].to_numpy(), return_inverse=True)
    col_indices = np.searchsorted(quarters, terms["other"].to_numpy())
    adjacency = np.zeros((len(quarters), len(quarters)))
    adjacency[row_indices, col_indices] = terms["weight"].to_numpy()
    provider_counts = np.bincount(row_indices, terms["providers"].to_numpy())
    residuals = np.bincount(row_indices, terms["residual"].to_numpy())

    # Only quarters transitively connected to the first by shared providers are comparable with it.
    is_connected = np.arange(len(quarters)) == 0
    while (reachable := adjacency[is_connected].any(axis=0)).sum() > is_connected.sum():
        is_connected = reachable
    free_indices = np.flatnonzero(is_connected)[1:]
    effects = np.zeros(len(quarters))
    normal_matrix = (np.diag(provider_counts) - adjacency)[
        np.ix_(free_indices, free_indices)
    ]
    effects[free_indices] = np.linalg.solve(normal_matrix, residuals[free_indices])

    index_data = {
        "fiscal_year": (quarters // 4).astype(np.int16),
        "fiscal_quarter": (quarters % 4 + 1).astype(np.int16),
        "provider_count": provider_counts.astype(np.int64),
        "expense_index": pa.array(100 * np.exp(effects), mask=~is_connected),
    }
    return expenses.sparkSession.createDataFrame(pa.table(index_data))


def _build_normal_equations(rates: DataFrame) -> DataFrame:
    """Return one row per quarter pair sharing a provider, with per-quarter sums on the diagonal.

    Providers that filed in the same set of quarters are pre-aggregated before quarters are paired.
    """
    log_total = F.ln(F.col("amount").cast("double"))
    on_diagonal = (F.col("index") == F.col("other")).cast("int")
    return (
        rates.groupBy("tax_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("index", log_total.alias("log")))
            ).alias("totals"),
            F.avg(log_total).alias("mean"),
        )
        .select(F.col("totals.index").alias("filed"), F.inline("totals"), "mean")
        .groupBy("filed", "index")
        .agg(
            F.count("*").alias("providers"),
            F.sum(F.col("log") - F.col("mean")).alias("residual"),
        )
        .withColumn("other", F.explode("filed"))
        .groupBy("index", "other")
        .agg(
            F.sum(F.col("providers") / F.size("filed")).alias("weight"),
            F.sum(F.col("providers") * on_diagonal).alias("providers"),
            F.sum(F.col("residual") * on_diagonal).alias("residual"),
        )
    )
