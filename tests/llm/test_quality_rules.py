"""Tests for the quality metrics, and for rule ordering and short-circuiting in the cascade."""

from random import Random

import pytest

from quarterbook.llm import quality_rules
from quarterbook.llm.quality_rules import (
    DEFAULT_RULES,
    METRICS,
    Rule,
    order_rules,
    run_cascade,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_sliced_array,
    documents,
    make_random_text,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
PLAIN_WORDS = [
    f"word{first}{second}" for first in "abcdefghij" for second in "abcdefghij"
]

# Synthetic low-quality texts, each keyed by the only rule it fails.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(PLAIN_WORDS[:49]),
    "repetitive": " ".join(PLAIN_WORDS[:74] + PLAIN_WORDS[:26]),
    "odd_word_length": " ".join(word * 3 for word in PLAIN_WORDS),
    "symbols": " ".join(PLAIN_WORDS) + "#" * 11,
    "shouting": " ".join(PLAIN_WORDS).upper(),
    "numbers": " ".join(map(str, range(100, 200))),
    "duplicate_lines": " ".join(PLAIN_WORDS) + "\nmenu" * 4,
}
BOUNDARY_TEXTS = [
    " ".join(PLAIN_WORDS[:50]),
    " ".join(PLAIN_WORDS[:75] + PLAIN_WORDS[:25]),
    " ".join(PLAIN_WORDS) + "#" * 10,
]


def test_metrics_match_brute_force():
    rng = Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n\n a\na\na\r\n \n \n<#>|",
        "a a a",
        "a a a a",
        "x y",
        "z x y z",
    ]
    texts += [make_random_text(rng, rng.randrange(40), 4) for _ in range(50)]
    metrics = run_cascade([], METRIC_COLUMNS, make_sliced_array(texts))[:-2]
    assert list(zip(*metrics)) == list(map(brute_force.quality_measures, texts))


@pytest.mark.parametrize("seed", range(5))
def test_rule_order_does_not_affect_results(seed):
    rules = Random(seed).sample(DEFAULT_RULES, len(DEFAULT_RULES))
    keep_mask, rejected_by = run_cascade(
        rules, [], make_sliced_array([*LOW_QUALITY_TEXTS.values(), *BOUNDARY_TEXTS])
    )
    assert list(rejected_by) == [*LOW_QUALITY_TEXTS, None, None, None]
    assert list(keep_mask) == [reason is None for reason in rejected_by]
    assert not run_cascade(rules, [], make_sliced_array(EDGE_CASE_TEXTS))[0].any()


def test_cascade_skips_remaining_metrics_for_rejected_texts(monkeypatch):
    evaluated_texts = []
    original_metric = METRICS["n_repeat_words"]

    def spy(texts):
        evaluated_texts.extend(texts.to_pylist())
        return original_metric(texts)

    monkeypatch.setitem(METRICS, "n_repeat_words", spy)
    run_cascade(
        DEFAULT_RULES,
        [],
        make_sliced_array(
            [LOW_QUALITY_TEXTS["too_short"], LOW_QUALITY_TEXTS["symbols"]]
        ),
    )
    assert evaluated_texts == [LOW_QUALITY_TEXTS["symbols"]]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    metric_by_rule = {
        "slow": "n_lines",
        "quick": "n_words",
        "twin": "n_digits",
        "free": "n_words",
    }
    rules = [Rule(name, metric) for name, metric in metric_by_rule.items()]
    metric_seconds = {"n_lines": 10.0, "n_words": 1.0, "n_digits": 2.0}
    failure_counts = {
        frozenset(["slow"]): 50,
        frozenset(["quick", "twin"]): 20,
        frozenset(): 900,
    }
    names = [rule.name for rule in order_rules(rules, metric_seconds, failure_counts)]
    assert names == ["quick", "free", "slow", "twin"]
    assert (
        order_rules(rules, metric_seconds, failure_counts, known=["n_lines"])[0].name
        == "slow"
    )


def test_profiling_reports_metric_costs_and_rule_failure_counts(spark):
    rows = list(enumerate([LOW_QUALITY_TEXTS["shouting"]] * 30 + BOUNDARY_TEXTS))
    metric_seconds, failure_counts = quality_rules.profile_rules(
        documents(spark, rows), DEFAULT_RULES, 100
    )
    assert failure_counts == {frozenset(["shouting"]): 30, frozenset(): 3}
    assert metric_seconds.keys() == METRICS.keys() and min(metric_seconds.values()) > 0
    assert (
        order_rules(DEFAULT_RULES, metric_seconds, failure_counts)[0].name == "shouting"
    )
