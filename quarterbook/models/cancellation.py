"""Cancellation risk scoring based on each provider's filing history."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.periods import quarter_index
from quarterbook.models.fitting import MAX_ITERATIONS, require_convergence
from quarterbook.models.trends import log_run_rate
from quarterbook.operators.columns import union_by_name
from quarterbook.operators.facts import (
    provider_quarterly_totals,
    with_provider_attributes,
)
from quarterbook.schemas import ACTIVE, CANCELLED
from quarterbook.session import materialize, run_concurrently


class RiskScores(NamedTuple):
    """Provider risk scores and the number of iterations each fold's model took to converge."""

    scores: DataFrame
    iterations: list[int]


def score_providers(
    expenses: DataFrame, providers: DataFrame, folds: int = 3
) -> RiskScores:
    """Compute an out-of-fold logistic regression ``risk_score`` for each provider with filings.

    Providers are assigned to folds by a hash of their tax id, and each fold is scored by a model
    trained on the other folds. ``silent_quarters`` is included as a naive baseline.
    """
    examples = materialize(
        _build_examples(expenses, providers).withColumn(
            "fold", F.pmod(F.xxhash64("tax_id"), folds)
        )
    )
    fold_labels = examples.select("fold", "label").distinct().take(2 * folds)

    def score_fold(fold: int) -> tuple[DataFrame, int]:
        held_out = examples.filter(F.col("fold") == fold)
        train_labels = {row["label"] for row in fold_labels if row["fold"] != fold}
        if len(train_labels) < 2:
            return (
                held_out.withColumn(
                    "risk_score", F.lit(max(train_labels, default=0.5))
                ),
                0,
            )
        estimator = LogisticRegression(regParam=0.02, elasticNetParam=0.5, tol=1e-4)
        model = estimator.setMaxIter(MAX_ITERATIONS).fit(
            examples.filter(F.col("fold") != fold)
        )
        risk_score = vector_to_array(F.col("probability"))[1]
        iterations = require_convergence(model.summary.totalIterations, "cancellation")
        return (
            model.transform(held_out).withColumn("risk_score", risk_score),
            iterations,
        )

    results = run_concurrently(
        expenses.sparkSession, *(partial(score_fold, f) for f in range(folds))
    )
    scored_folds, iterations = zip(*results)
    columns = ("tax_id", "is_cancelled", "risk_score", "silent_quarters")
    return RiskScores(union_by_name(scored_folds).select(*columns), list(iterations))


def area_under_roc(scored: DataFrame, score: str) -> float:
    """Return the ROC AUC of the ``score`` column, with cancelled as the positive class."""
    scores_and_labels = scored.select(
        F.col(score).cast("double").alias("rawPrediction"),
        F.col("is_cancelled").cast("double").alias("label"),
    )
    return BinaryClassificationEvaluator(numBins=0).evaluate(scores_and_labels)


def _build_examples(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    latest_index = expenses.agg(F.max(quarter_index())).scalar()
    filing_stats = (
        provider_quarterly_totals(expenses)
        .withColumns({"index": quarter_index(), "rate": log_run_rate()})
        .groupBy("tax_id")
        .agg(
            F.max("index").alias("last_filed"),
            (F.count("*") / (F.max("index") - F.min("index") + 1)).alias("regularity"),
            (F.count("rate") / F.count("*")).alias("positive_share"),
            F.zeroifnull(F.avg("rate")).alias("size"),
            F.zeroifnull(F.tanh(F.regr_slope("rate", "index") * 10)).alias("trend"),
            F.zeroifnull(F.tanh(F.stddev_samp("rate"))).alias("volatility"),
        )
        .withColumn("silent_quarters", latest_index - F.col("last_filed"))
    )
    recency = {
        "silence": F.log1p("silent_quarters"),
        "missed_one": F.col("silent_quarters") >= 1,
        "missed_two": F.col("silent_quarters") >= 2,
    }
    is_cancelled = F.col("status") == CANCELLED
    labelled = (
        with_provider_attributes(
            filing_stats, providers, "category", "state_code", "status"
        )
        .filter(F.col("status").isin(ACTIVE, CANCELLED))
        .withColumns(
            {"is_cancelled": is_cancelled, "label": is_cancelled.cast("double")}
        )
        .withColumns(recency)
    )
    hasher = FeatureHasher(
        inputCols=["category", "state_code"], outputCol="kind", numFeatures=128
    )
    feature_cols = [
        "regularity",
        "positive_share",
        "size",
        "trend",
        "volatility",
        *recency,
        "kind",
    ]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    return assembler.transform(hasher.transform(labelled)).select(
        "tax_id", "is_cancelled", "silent_quarters", "label", "features"
    )
