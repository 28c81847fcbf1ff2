"""Tests for the FM-index and benchmark decontamination against brute-force references."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterbook.llm import decontamination
from quarterbook.llm.decontamination import find_contamination
from quarterbook.llm.fm_index import FmIndex, suffix_array
from quarterbook.llm.tables import BENCHMARK
from quarterbook.session import materialize, get_materialized_size
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_random_text

SEQUENCES = st.lists(st.sampled_from([1, 2, 3, 300]), min_size=1, max_size=200)


@settings(deadline=None)
@given(SEQUENCES)
def test_suffix_array_matches_naive_sort(symbols):
    text = [*symbols, 0]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.array(text)).tolist() == expected


@settings(deadline=None)
@given(SEQUENCES, st.integers(1, 70), st.data())
def test_fm_index_locates_every_occurrence(symbols, sample_rate, data):
    pattern = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=4))
    index = FmIndex(np.array(symbols), sample_rate)
    row_ranges = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(*row_ranges[:, 0]))) == expected


def test_spans_merge_within_but_not_across_documents(spark):
    benchmark_df = make_df(
        spark, BENCHMARK, [(10, "One, two; THREE four!"), (9, "five"), (None, "né")]
    )
    rows = [
        (1, "é one two-three four five x"),
        (2, "x one two"),
        (3, "three NÉ né"),
        (4, "five"),
    ]
    result_df = find_contamination(
        documents(spark, rows).coalesce(1).sort("doc_id"), benchmark_df, window=3
    )
    expected = [
        (1, 7, 5, [(1, 6)], [(2, 25)], ["10", "9"], True),
        (2, 3, 0, [], [], [], False),
        (3, 3, 1, [(2, 3)], [(9, 11)], [], True),
        (4, 1, 1, [(0, 1)], [(0, 4)], ["9"], True),
    ]
    assert_rows(result_df.drop("text"), expected)


@pytest.mark.parametrize(("count", "block_bytes"), [(0, 1), (40, 1200), (40, 1 << 20)])
def test_contamination_matches_brute_force_for_any_block_count(
    spark, count, block_bytes
):
    rng = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(rng, rng.randrange(3, 9), 6) for _ in range(32)),
    ][:count]
    items = [(i % 30, text) for i, text in enumerate(texts)]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(make_random_text(rng, 60, 6) for _ in range(30))]
        )
    )
    benchmark_df = make_df(spark, BENCHMARK, items)
    result_df = find_contamination(documents(spark, rows), benchmark_df, 5, block_bytes)
    expected = brute_force.contamination(rows, items, 5)
    assert_rows(result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_materializes_only_distinct_matching_texts_between_blocks(
    spark, as_if_large, monkeypatch
):
    sizes = []

    def materialize_spy(df):
        sizes.append(get_materialized_size(materialized_df := materialize(df)))
        return materialized_df

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    rng = Random(4)
    items = [(item_id, make_random_text(rng, 12)) for item_id in range(12)]
    contaminated_text = " ".join(text for _, text in items)
    rows = [(None, contaminated_text)] * 50 + [
        (1, None),
        *((1, make_random_text(rng, 200)) for _ in range(100)),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"_found": F.lit(1), "Word_Spans": F.lit(2)}
    )

    result_df = find_contamination(
        docs_df, make_df(spark, BENCHMARK, items), block_bytes=600
    )
    expected = [(*row, 1) for row in brute_force.contamination(rows, items, 10)]
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "_found"), expected
    )
    assert [size.rows for size in sizes] == [len(items), 1, 1]
