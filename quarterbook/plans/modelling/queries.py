"""Queries for trend fitting, model scoring and entity resolution, with model evaluation metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterbook.jobs.reporting import write_metrics, write_report
from quarterbook.models import cancellation, descriptions, forecast, segments, trends
from quarterbook.operators.identity import resolve_identity_groups
from quarterbook.operators.registry import clean_entries
from quarterbook.operators.similarity import find_similar_names
from quarterbook.schemas import EXPENSES, LEDGER_LINES, PROVIDERS, REGISTRY_ROWS
from quarterbook.session import materialize, run_concurrently, new_work_folder
from quarterbook.sources.tables import read_table


def provider_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tax ids that are transitively linked by shared registration numbers."""
    return resolve_identity_groups(
        clean_entries(read_table(spark, data_dir, REGISTRY_ROWS))
    )


def similar_provider_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of providers with identical or near-duplicate names."""
    return find_similar_names(read_table(spark, data_dir, PROVIDERS))


def like_for_like_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly expense index from within-provider changes."""
    return trends.expense_index(read_table(spark, data_dir, EXPENSES))


def expense_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each provider's quarterly growth rate over its full history."""
    return trends.fit_provider_trends(read_table(spark, data_dir, EXPENSES))


def forecast_latest_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each provider's latest quarter from earlier ones; return forecasts and actuals."""
    backtest = forecast.backtest_latest_quarter(read_table(spark, data_dir, EXPENSES))
    forecasts = materialize(backtest.forecasts)
    fit_metrics = {"examples": backtest.examples, "iterations": backtest.iterations}
    metrics = {
        **forecast.forecast_errors(forecasts),
        **fit_metrics,
        "is_pro_rata": not backtest.examples,
    }
    write_metrics(spark, new_work_folder(spark, "forecast"), "forecast_errors", metrics)
    return forecasts.drop("pro_rata_amount")


def provider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers into five segments by expense size and volatility."""
    segmented = segments.segment_providers(read_table(spark, data_dir, EXPENSES))
    write_report(
        segments.segment_centres(segmented),
        new_work_folder(spark, "segments"),
        "centres",
    )
    return segmented


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how closely each provider's history resembles that of cancelled providers."""
    expenses, providers = (
        read_table(spark, data_dir, table) for table in (EXPENSES, PROVIDERS)
    )
    risks = cancellation.score_providers(expenses, providers)
    output_dir = new_work_folder(spark, "risk")
    scored = materialize(risks.scores)
    score_columns = ("risk_score", "silent_quarters")
    aucs = run_concurrently(
        spark, *(partial(cancellation.area_under_roc, scored, c) for c in score_columns)
    )
    write_metrics(spark, output_dir, "area_under_roc", dict(zip(score_columns, aucs)))
    write_metrics(spark, output_dir, "fit", {"iterations": risks.iterations})
    return scored.drop("silent_quarters")


def classify_account_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify account descriptions as claims or not by code, by keyword and by trained model."""
    lines = read_table(spark, data_dir, LEDGER_LINES)
    classified = materialize(descriptions.classify_descriptions(lines))
    accuracies = descriptions.compute_accuracies(classified)
    write_metrics(spark, new_work_folder(spark, "wordings"), "accuracy", accuracies)
    return classified
