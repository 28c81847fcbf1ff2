"""One-quarter-ahead forecast of each provider's year-to-date total.

The pro-rata baseline assumes a constant run rate. The model instead regresses the next change in
log run rate on the season, the provider's latest change, its average yearly drift and its
deviation from that trend. It is trained on all historical changes. Huber loss limits the
influence of mistyped and duplicated filings, and a ridge penalty shrinks the forecast towards
the baseline, more strongly when there is less history.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.functions.periods import quarter_index
from quarterbook.models.trends import log_run_rate
from quarterbook.operators.facts import provider_quarterly_totals
from quarterbook.session import materialize

# In log run rate units: where the Huber loss becomes linear, and the soft-clip limit for changes.
HUBER_DELTA = 0.05
DAMPING_SCALE = 0.4

RIDGE_PENALTY = 0.01
TOLERANCE = 1e-3

_NUM_FEATURES = 13


class BacktestResult(NamedTuple):
    """Forecasts, training example count (0 means pro-rata forecasts) and iteration count."""

    forecasts: DataFrame
    examples: int
    iterations: int


def backtest_latest_quarter(expenses: DataFrame) -> BacktestResult:
    """Forecast the latest quarter from earlier data only, alongside pro-rata and actual amounts."""
    totals = materialize(
        provider_quarterly_totals(expenses).withColumn("index", quarter_index())
    )
    target = F.lit(totals.agg(F.max("index")).first()[0])
    history = materialize(
        _build_examples(
            totals.filter((F.col("index") < target) & (F.col("amount") > 0))
        )
    )
    training = history.filter(F.col("label").isNotNull())
    coefficients, iterations = _fit_huber(training)

    pro_rata = F.exp("rate") * (F.col("fiscal_quarter") % 4 + 1)
    actuals = totals.filter(F.col("index") == target).select(
        "tax_id", F.col("amount").alias("actual_amount")
    )
    previous_quarter = history.filter(F.col("index") == target - 1)
    forecasts = previous_quarter.join(actuals, "tax_id", "left").select(
        "tax_id",
        F.col("amount").alias("previous_amount"),
        "actual_amount",
        (pro_rata * F.exp(_predict(coefficients))).alias("forecast_amount"),
        pro_rata.alias("pro_rata_amount"),
    )
    return BacktestResult(forecasts, training.count(), iterations)


def forecast_errors(backtest: DataFrame) -> dict[str, float | None]:
    """Compute the median relative error of the model and pro-rata baseline on positive actuals."""
    actual = F.col("actual_amount").cast("double")
    errors = (
        F.percentile_approx(F.abs(F.col(f"{name}_amount") / actual - 1), 0.5).alias(
            f"{name}_error"
        )
        for name in ("forecast", "pro_rata")
    )
    return (
        backtest.filter(actual > 0)
        .agg(F.count("*").alias("providers"), *errors)
        .first()
        .asDict()
    )


def _build_examples(totals: DataFrame) -> DataFrame:
    """Add ``features`` as of each quarter, with the next change in log run rate as ``label``."""
    window = Window.partitionBy("tax_id").orderBy("index")

    def get_rate_change(offset: int) -> Column:
        return F.max("rate").over(window.rangeBetween(offset, offset)) - F.col("rate")

    rate_changes = totals.withColumn("rate", log_run_rate()).withColumns(
        {
            "label": get_rate_change(1),
            "latest": -get_rate_change(-1),
            "yearly": -get_rate_change(-4),
        }
    )
    adjusted_rate = F.col("rate") - _seasonal_level(rate_changes)
    qoq_change = F.col("latest")
    yoy_change = _soft_clip(F.col("yearly"))
    drift = F.avg(yoy_change).over(window)
    # The quarter-over-quarter change includes seasonality, so rows without it need separate dummies.
    season_dummies = [
        ((F.col("fiscal_quarter") == quarter) & null_check).cast("double")
        for quarter in (1, 2, 3, 4)
        for null_check in (qoq_change.isNotNull(), qoq_change.isNull())
    ]
    # A filing far from the provider's rolling median is usually an error that reverts next quarter.
    residual = adjusted_rate - F.percentile(adjusted_rate, 0.5).over(
        window.rowsBetween(-4, 0)
    )
    deviations = [yoy_change - drift, residual - _soft_clip(residual)]
    changes = map(F.zeroifnull, [_soft_clip(qoq_change), *deviations])
    features = F.array(
        *season_dummies, *changes, F.zeroifnull(drift), drift.isNull().cast("double")
    )
    return rate_changes.withColumn("features", features)


def _seasonal_level(changes: DataFrame) -> Column:
    """Estimate the seasonal offset in log run rate of the row's quarter relative to Q1."""
    # Round to limit the number of distinct values the exact median keeps in memory.
    median = F.median(F.round("label", 2))
    steps = sorted(
        changes.dropna(subset="label").groupBy("fiscal_quarter").agg(median).collect()
    )
    prior_steps = (
        F.when(F.col("fiscal_quarter") > quarter, step) for quarter, step in steps
    )
    return sum(map(F.zeroifnull, prior_steps), F.lit(0.0))


def _soft_clip(change: Column) -> Column:
    return DAMPING_SCALE * F.tanh(change / DAMPING_SCALE)


def _predict(coefficients: np.ndarray) -> Column:
    terms = F.zip_with(
        "features", F.lit(coefficients), lambda value, weight: value * weight
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def _fit_huber(training: DataFrame) -> tuple[np.ndarray, int]:
    """Fit a Huber regression by iteratively reweighted least squares (IRLS).

    The convex loss guarantees convergence. Spark aggregates the normal equations in each
    iteration, and only those are collected to the driver.
    """
    sums = [
        F.expr(f"sum(weight * value * x[{column}])")
        for column in range(_NUM_FEATURES + 1)
    ]
    coefficients = np.zeros(_NUM_FEATURES)
    moments = np.zeros((_NUM_FEATURES, _NUM_FEATURES + 1))
    for iteration in count(1):
        abs_error = F.abs(F.col("label") - _predict(coefficients))
        weighted = training.select(
            (HUBER_DELTA / F.greatest(abs_error, F.lit(HUBER_DELTA))).alias("weight"),
            F.array_append("features", F.col("label")).alias("x"),
            F.posexplode("features").alias("row", "value"),
        )
        for row, *totals in weighted.groupBy("row").agg(*sums).collect():
            moments[row] = totals
        updated = np.linalg.solve(
            moments[:, :-1] + RIDGE_PENALTY * np.eye(_NUM_FEATURES), moments[:, -1]
        )
        if np.abs(updated - coefficients).max() < TOLERANCE:
            return updated, iteration
        coefficients = updated
