"""Test models against closed-form solutions, naive baselines and synthetic ground truth."""

import json
import math
from random import Random
from statistics import median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarterbook.errors import ConvergenceError
from quarterbook.functions.periods import period_key
from quarterbook.models import (
    cancellation,
    descriptions,
    fitting,
    forecast,
    segments,
    trends,
)
from quarterbook.plans.modelling import queries
from quarterbook.schemas import EXPENSES, PROVIDERS, REGISTRY_ROWS
from quarterbook.sources.tables import read_table
from tests.brute_force import table
from tests.builders import facts, make_df, ledger_lines
from tests.compare import assert_rows, collect_rows, run_sql


def provider_totals(data_dir: str) -> pd.DataFrame:
    return run_sql("provider_totals", data_dir).to_pandas().astype({"amount": float})


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    differences = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def test_index_matches_full_least_squares_fit(spark, data_dir):
    totals = provider_totals(data_dir).query("amount > 0")
    periods = pd.get_dummies(totals["period_key"], dtype=float)
    design = np.hstack(
        [periods.iloc[:, 1:], pd.get_dummies(totals["tax_id"], dtype=float)]
    )
    effects = np.linalg.solve(design.T @ design, design.T @ np.log(totals["amount"]))
    expected = [
        (key // 10, key % 10, int(periods[key].sum()), 100 * math.exp(effect))
        for key, effect in zip(periods, [0.0, *effects])
    ]
    assert_rows(queries.like_for_like_index(spark, data_dir), expected)


def test_index_chains_linked_quarters_and_is_null_for_disconnected_quarters(spark):
    rows = [
        ("a", 2024, 1, 10),
        ("a", 2024, 3, 20),
        ("b", 2024, 3, 500),
        ("b", 2024, 4, 750),
    ]
    rows += [("c", 2024, 2, 1), ("c", 2025, 1, 2), ("a", 2025, 1, -5)]
    index = trends.expense_index(facts(spark, rows)).select(
        period_key(), "expense_index"
    )
    expected = [
        (20241, 100.0),
        (20242, None),
        (20243, 200.0),
        (20244, 300.0),
        (20251, None),
    ]
    assert_rows(index, expected)


def test_forecast_outperforms_pro_rata_baseline(spark, sample_dir, left_behind):
    rows = collect_rows(queries.forecast_latest_quarter(spark, sample_dir))
    previous = provider_totals(sample_dir).query("period_key == 20252 and amount > 0")
    assert sorted(row[0] for row in rows) == sorted(previous["tax_id"])
    eval_rows = [tuple(map(float, row[1:])) for row in rows if row[2] and row[2] > 0]
    model_error = median(
        abs(predicted / actual - 1) for _, actual, predicted in eval_rows
    )
    pro_rata_error = median(
        abs(prior * 3 / 2 / actual - 1) for prior, actual, _ in eval_rows
    )
    assert model_error < 0.8 * pro_rata_error

    history = provider_totals(sample_dir).query("period_key < 20253 and amount > 0")
    training_pairs = history.merge(
        history.assign(step=history["step"] + 1), on=["tax_id", "step"]
    )
    report = json.loads(
        left_behind("forecast", "reports/forecast_errors.json").read_text()
    )
    assert report["examples"] == len(training_pairs) and not report["is_pro_rata"]
    assert report["forecast_error"] == pytest.approx(model_error, rel=0.05)
    assert report["pro_rata_error"] == pytest.approx(pro_rata_error, rel=0.05)


def test_forecast_has_no_target_leakage(spark, sample_dir):
    expenses = read_table(spark, sample_dir, EXPENSES)
    tripled = F.when(period_key() == 20253, F.col("amount") * 3).otherwise(
        F.col("amount")
    )
    original, perturbed = (
        forecast.backtest_latest_quarter(df).forecasts.select(
            "tax_id", "forecast_amount"
        )
        for df in (expenses, expenses.withColumn("amount", tripled))
    )
    assert_rows(perturbed, collect_rows(original))


def test_forecast_falls_back_to_pro_rata_only_without_training_examples(spark):
    latest = [("a", 2024, 4, 440), ("b", 2025, 1, 1)]
    untrained = forecast.backtest_latest_quarter(facts(spark, latest))
    assert untrained.examples == 0
    assert_rows(
        untrained.forecasts.select("actual_amount", "forecast_amount"), [(None, 110.0)]
    )

    training_rows = [("c", 2023, 4, 400), ("c", 2024, 1, 120)]
    trained = forecast.backtest_latest_quarter(facts(spark, latest + training_rows))
    assert trained.examples == 1
    assert 120 < trained.forecasts.first()["forecast_amount"] < 110 * 1.2


def test_forecast_learns_strong_seasonality_despite_outliers(spark):
    ytd_factors = {1: 1, 2: 6, 3: 6.5, 4: 20}
    rng = Random(5)
    rows = [
        (
            str(size),
            year,
            quarter,
            size * ytd_factors[quarter] * (100 if rng.random() < 0.02 else 1),
        )
        for size in range(100, 130)
        for year in (2023, 2024, 2025)
        for quarter in ytd_factors
    ]
    backtest = forecast.backtest_latest_quarter(facts(spark, rows))
    errors = forecast.forecast_errors(backtest.forecasts)
    assert errors["pro_rata_error"] > 0.5 and errors["forecast_error"] < 0.02


def test_segments_are_compact_and_numbered_by_size_score(
    spark, sample_dir, left_behind
):
    result = queries.provider_segments(spark, sample_dir).sort("tax_id").toPandas()
    totals = provider_totals(sample_dir).query("amount > 0")
    log_rates = np.log(totals["amount"] / totals["fiscal_quarter"]).groupby(
        totals["tax_id"]
    )
    features = result[list(segments.FEATURES)]
    assert np.allclose(features, log_rates.agg(["mean", "std"])[log_rates.size() >= 4])

    points = (features - features.mean()) / features.std()
    centres = points.groupby(result["segment_no"]).mean()
    distances = ((points.to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(axis=2)
    labels = result["segment_no"].to_numpy() - 1
    assert (
        list(centres.index) == [1, 2, 3, 4, 5]
        and centres["size_score"].is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        distances[np.arange(len(labels)), labels].sum()
        <= 0.35 * (points**2).to_numpy().sum()
    )
    reported = pd.read_parquet(left_behind("segments", "reports/centres")).sort_values(
        "segment_no"
    )
    assert np.allclose(
        reported[features.columns], features.groupby(result["segment_no"]).mean()
    )


def test_identical_providers_form_one_segment(spark):
    rows = [
        (tax_id, 2024, quarter, 10 * quarter)
        for tax_id in "abc"
        for quarter in (1, 2, 3, 4)
    ]
    assert_rows(
        segments.segment_providers(facts(spark, rows)).select("segment_no"), [(1,)] * 3
    )


def test_risk_auc_is_near_or_above_inactivity_baseline(spark, sample_dir, left_behind):
    scored = queries.cancellation_risk(spark, sample_dir).toPandas().set_index("tax_id")
    inactivity = -provider_totals(sample_dir).groupby("tax_id")["step"].max()
    providers = table(sample_dir, "providers")
    labelled = {
        tax_id for tax_id, *_, status in providers if status in ("ATIVA", "CANCELADA")
    }
    assert sorted(scored.index) == sorted(labelled & set(inactivity.index))
    assert scored["risk_score"].between(0, 1).all()
    baseline_auc = area_under_roc(scored["is_cancelled"], inactivity[scored.index])
    model_auc = area_under_roc(scored["is_cancelled"], scored["risk_score"])
    assert model_auc >= baseline_auc - 0.05
    auc_report = json.loads(
        left_behind("risk", "reports/area_under_roc.json").read_text()
    )
    assert auc_report == pytest.approx(
        {"risk_score": model_auc, "silent_quarters": baseline_auc}
    )
    fit = json.loads(left_behind("risk", "reports/fit.json").read_text())
    assert (
        len(fit["iterations"]) == 3 and max(fit["iterations"]) < fitting.MAX_ITERATIONS
    )


def test_fit_raises_convergence_error_at_max_iterations(spark, sample_dir, monkeypatch):
    for module in (fitting, cancellation):
        monkeypatch.setattr(module, "MAX_ITERATIONS", 2)
    with pytest.raises(ConvergenceError, match="cancellation"):
        queries.cancellation_risk(spark, sample_dir)


def test_risk_score_has_no_label_leakage(spark, odd_dir):
    expenses, providers = (
        read_table(spark, odd_dir, name) for name in (EXPENSES, PROVIDERS)
    )
    is_target = F.col("tax_id") == table(odd_dir, "providers")[0][0]
    scores = []
    for status in ("ATIVA", "CANCELADA"):
        label = F.when(is_target, status).otherwise(F.col("status"))
        relabelled = providers.withColumn("status", label)
        scored = cancellation.score_providers(expenses, relabelled, folds=2).scores
        scores.append(scored.where(is_target).first()["risk_score"])
    assert scores[0] == pytest.approx(scores[1])


def test_description_classifier_meets_or_exceeds_keyword_baseline(
    spark, sample_dir, left_behind
):
    result = (
        queries.classify_account_descriptions(spark, sample_dir).toPandas().dropna()
    )
    accuracy = (result["predicted_claim"] == result["is_claim"]).mean()
    assert accuracy >= max(0.93, (result["keyword_match"] == result["is_claim"]).mean())
    report = json.loads(left_behind("wordings", "reports/accuracy.json").read_text())
    assert pytest.approx(accuracy) in report.values()


def test_descriptions_are_labelled_by_majority_vote_of_account_codes(spark, odd_dir):
    votes_by_description = {}
    for line in run_sql("parsed_lines", odd_dir).to_pylist():
        if description := (line["description"] or "").strip(" "):
            votes = votes_by_description.setdefault(
                (description, line["is_expense"]), []
            )
            votes += [line["code"].startswith("41")] if line["code"] else []
    expected = [
        (
            description,
            len(votes),
            sum(votes) * 2 > len(votes) if votes else None,
            keyword_match,
        )
        for (description, keyword_match), votes in votes_by_description.items()
    ]
    classified = queries.classify_account_descriptions(spark, odd_dir)
    assert_rows(
        classified.dropna(subset="predicted_claim").drop("predicted_claim"), expected
    )


def test_description_classifier_has_no_label_leakage(spark):
    labelled = [("411", f"consulta tipo {letter}") for letter in "abcde"]
    labelled += [("31", f"renda {letter}") for letter in "abcde"]
    for code in ("411", "31", None):
        examples = [*labelled, (code, "Consulta única e rara"), (code, "123")]
        lines = ledger_lines(spark, [("a.csv", "1", *line, "1") for line in examples])
        classified = descriptions.classify_descriptions(lines).select(
            "description", "predicted_claim"
        )
        predictions = dict(collect_rows(classified))
        assert (
            predictions["Consulta única e rara"] is True
            and predictions["123"] is not None
        )


def test_models_accept_empty_input(spark):
    empty_df = facts(spark, [])
    assert trends.expense_index(empty_df).isEmpty()
    assert forecast.backtest_latest_quarter(empty_df).forecasts.isEmpty()
    assert segments.segment_providers(empty_df).isEmpty()
    assert cancellation.score_providers(
        empty_df, make_df(spark, PROVIDERS, [])
    ).scores.isEmpty()
