"""Tests for patience alignment and for detecting license text embedded in synthetic documents."""

from itertools import combinations, pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.llm.license_scan import find_licenses
from quarterbook.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from quarterbook.llm.patience import align, longest_increasing
from tests.llm.corpora import mutate_text, documents, make_random_text

MIT = DEFAULT_TEMPLATES[0].text


def scan_license_texts(spark, texts, **options) -> list[list]:
    rows = find_licenses(documents(spark, enumerate(texts)), **options).collect()
    return [row["licenses"] for row in sorted(rows)]


@settings(deadline=None)
@given(st.permutations(range(7)))
def test_finds_longest_increasing_subsequence(values):
    subsequences = (seq for size in range(8) for seq in combinations(values, size))
    increasing = [seq for seq in subsequences if list(seq) == sorted(seq)]
    actual = tuple(value for _, value in longest_increasing(list(enumerate(values))))
    assert actual in increasing and len(actual) == len(increasing[-1])


@settings(deadline=None)
@given(st.text("abcdef", max_size=25), st.text("abcdef", max_size=25))
def test_alignment_pairs_equal_words_in_order_and_is_maximal(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    for (i, j), (next_i, next_j) in pairwise(
        [(-1, -1), *pairs, (len(text), len(template))]
    ):
        assert i < next_i and j < next_j
        assert not set(text[i + 1 : next_i]) & set(template[j + 1 : next_j])
    assert len(align(text, text)) == len(text)


def test_alignment_anchors_on_unique_words_and_matches_repeats_in_gaps():
    assert align("aXaYa", "aYaXa") in (
        [(0, 0), (3, 1), (4, 2)],
        [(0, 0), (1, 3), (2, 4)],
    )
    assert align("aaaX", "Xaaa") == [(3, 0)]


def test_detects_each_template_with_correct_license_and_offsets(spark):
    rng = Random(8)
    prefixes = [
        make_random_text(rng, rng.randrange(200)) + "\n" for _ in DEFAULT_TEMPLATES
    ]
    texts = [
        f"{prefix}{t.text}\n{make_random_text(rng, 9)}"
        for prefix, t in zip(prefixes, DEFAULT_TEMPLATES)
    ]
    for matches, prefix, template in zip(
        scan_license_texts(spark, texts), prefixes, DEFAULT_TEMPLATES
    ):
        end = len(prefix) + len(template.text.rstrip("./"))
        assert matches == [(template.license, 1.0, len(prefix), end)]


def test_edits_reduce_coverage_and_lookalikes_do_not_match(spark):
    rng, words = Random(9), MIT.split()
    expected_by_text = {
        mutate_text(rng, " ".join(words), 6): ["MIT"],
        " * ".join(words).upper(): ["MIT"],
        f"{MIT}\n{MIT}\n{MIT}": ["MIT"] * 3,
        "All rights reserved. " * 4: ["Proprietary"] * 4,
        "Under the MIT License or under the Apache License 2.0": ["MIT", "Apache-2.0"],
        " ".join(words[:40]): [],
        " ".join(rng.sample(words, len(words))): [],
        " so far apart ".join(words): [],
        "under the GNU General Public License, version 9": [],
    }
    actual = scan_license_texts(spark, expected_by_text)
    assert [[match["license"] for match in matches] for matches in actual] == list(
        expected_by_text.values()
    )
    assert actual[0][0]["coverage"] == pytest.approx(0.93, abs=0.02)


def test_custom_templates_and_min_coverage(spark):
    custom_templates = [
        *(LicenseTemplate(name, "do as you like") for name in ("first", "tied")),
        LicenseTemplate("blank", ""),
    ]
    texts = ["Do as you wish", "do as", "you like"]
    actual = scan_license_texts(
        spark, texts, templates=custom_templates, min_coverage=0.75
    )
    assert actual == [[("first", 0.75, 0, 9)], [], []]
