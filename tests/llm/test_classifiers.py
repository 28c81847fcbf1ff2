"""Tests for the quality and toxicity classifiers and their training samples, on synthetic text."""

import math
from random import Random

import numpy as np
import pytest

from quarterbook.llm.examples import sample_labelled_examples
from quarterbook.llm.quality_classifier import Ftrl, FeatureHashing, train_quality_model
from quarterbook.llm.toxicity import train_toxicity_model
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_sliced_array,
    documents,
    make_random_text,
)

# Made-up insults, and a harmless word that shares a stem with one of them.
INSULTS = ["grubnik", "snarfle", "dolt"]
LOOKALIKE = "snarfing"


def make_labelled_docs(spark, texts):
    """Return document and label DataFrames, with labels alternating between 0 and 1."""
    labels_df = make_df(
        spark, "doc_id bigint, label int", [(n, n % 2) for n in range(len(texts))]
    )
    return documents(spark, enumerate(texts)), labels_df


def test_sampling_excludes_invalid_or_conflicting_labels_and_deduplicates(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "z"),
        (2, "b"),
        (3, "c"),
        (4, None),
        (None, "e"),
        (6, "a"),
    ]
    docs_df = documents(spark, rows)
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (3, 7),
        (4, 0),
        (None, 1),
        (6, 1),
        (9, 1),
    ]
    examples_df = sample_labelled_examples(
        docs_df, make_df(spark, "doc_id bigint, label int", labels), 100
    )
    assert_rows(examples_df, [("a", 1), ("", 0)])


def test_training_sample_size_is_bounded(spark):
    assert (
        60
        < sample_labelled_examples(
            *make_labelled_docs(spark, list(map(str, range(2000)))), 100
        ).count()
        < 140
    )


def test_ftrl_matches_published_update_rule():
    learner = Ftrl(alpha=0.5, beta=1.0, l1=0.3, l2=0.1)
    rng = Random(1)
    state = np.zeros((2, 5))
    z, grad_sq_sums = [0.0] * 5, [0.0] * 5

    def compute_weight(i: int) -> float:
        if abs(z[i]) <= 0.3:
            return 0.0
        return -(z[i] - math.copysign(0.3, z[i])) / (
            (1 + grad_sq_sums[i] ** 0.5) / 0.5 + 0.1
        )

    for _ in range(50):
        features = {i: rng.random() for i in rng.sample(range(5), 3)}
        label = rng.randrange(2)
        learner.learn(
            state, np.array(list(features)), np.array(list(features.values())), label
        )
        margin = sum(compute_weight(i) * value for i, value in features.items())
        error = 1 / (1 + math.exp(-margin)) - label
        for i, value in features.items():
            new_sq_sum = grad_sq_sums[i] + (error * value) ** 2
            z[i] += error * value - (
                new_sq_sum**0.5 - grad_sq_sums[i] ** 0.5
            ) / 0.5 * compute_weight(i)
            grad_sq_sums[i] = new_sq_sum
    assert list(learner.weights(*state)) == pytest.approx(
        [compute_weight(i) for i in range(5)]
    )


def test_quality_model_learns_word_order_and_repetition(spark, monkeypatch):
    monkeypatch.setattr("quarterbook.llm.quality_classifier._SHARD_BYTES", 20_000)
    rng = Random(2)

    def make_text(index: int) -> str:
        if index % 4 == 0:
            return f"{make_random_text(rng, 8)} well put " * 3
        phrase = "well put" if index % 2 else "put well"
        return " ".join(f"{make_random_text(rng, 8)} {phrase}" for _ in range(3))

    texts = list(map(make_text, range(500)))
    model = train_quality_model(
        *make_labelled_docs(spark, texts[:400]), hashing=FeatureHashing(bits=16)
    )
    scores = model.scores(make_sliced_array(texts[400:]))
    assert list(scores >= 0.5) == [False, True] * 50
    assert model.scores(make_sliced_array([*EDGE_CASE_TEXTS, texts[400]]))[
        -1
    ] == pytest.approx(scores[0])


def test_toxicity_model_learns_sparse_toxic_words_and_ignores_lookalikes(spark):
    rng = Random(3)

    def make_text(index: int) -> str:
        words = [*make_random_text(rng, 90, 300).split(" "), LOOKALIKE]
        words += rng.sample(INSULTS, 2 * (index % 2))
        return " ".join(rng.sample(words, len(words)))

    texts = list(map(make_text, range(400)))
    model = train_toxicity_model(*make_labelled_docs(spark, texts[:300]))
    scores, windows = model.scores(make_sliced_array(texts[300:]))
    assert np.mean((scores >= 0.5) == [False, True] * 50) >= 0.97
    assert all(insult.encode() in model.dictionaries.toxic for insult in INSULTS)
    assert LOOKALIKE.encode() in model.dictionaries.ordinary

    long_text = make_random_text(rng, 50_000, 300)
    scores, windows = model.scores(
        make_sliced_array([None, "", long_text, f"{long_text} GRUBNIK!"])
    )
    assert (
        scores[0] == scores[1] <= scores[2] < scores[3] and windows[3] == windows[2] + 1
    )
