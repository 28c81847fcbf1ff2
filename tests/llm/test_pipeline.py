"""Tests for the corpus pipeline stages, and for column name conflicts in stages and operators."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarterbook.errors import InvalidArgumentError
from quarterbook.llm.decontamination import find_contamination
from quarterbook.llm.license_scan import find_licenses
from quarterbook.llm.line_dedup import drop_repeated_lines
from quarterbook.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from quarterbook.llm.quality_classifier import (
    FeatureHashing,
    QualityModel,
    score_quality,
)
from quarterbook.llm.quality_rules import Rule, apply_quality_rules
from quarterbook.llm.secret_scan import find_secrets
from quarterbook.llm.substring_dedup import remove_repeated_passages
from quarterbook.llm.tables import BENCHMARK, DOCUMENTS
from quarterbook.llm.tokenization import encode_texts, load_tokenizer
from quarterbook.llm.toxicity import Dictionaries, ToxicityModel, score_toxicity
from quarterbook.sources.tables import read_table
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import mutate_text, documents, stored, write_corpus

# Output and temporary column names in mixed case, plus one name that requires quoting.
CONFLICTING_COLUMNS = [
    *"KEPT n_words N_lines spans word_spans item_ids score secrets licenses token_ids".split(),
    *"kept_text n_dropped contaminated decoded_text component_id count best label line".split(),
    *"text_key row_id _results _Found _lines _state _salt _sieve _doc_id _text_key a.b".split(),
]


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def map_concurrently(func, cases) -> list:
    with ThreadPoolExecutor(6) as pool:
        return list(pool.map(func, cases))


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, library):
    rng = Random(1)

    def make_text(num_words: int) -> str:
        return " ".join(
            "".join(rng.choices("aeioukmnst", k=5)) for _ in range(num_words)
        )

    clean_text, body, last_body, footer, question = map(
        make_text, (200, 200, 200, 60, 12)
    )
    docs = [
        (1, clean_text),
        # Documents 2 and 3 are near-duplicates only after the footer is removed.
        (2, f"{body}\n{footer}"),
        (3, mutate_text(rng, body, 1)),
        (4, f"{make_text(100)} {question}\n{footer}"),
        (5, f"{last_body}\n{footer}"),
        # Filtered out before line deduplication, so document 5 retains the footer instead.
        (6, f"{'# ' * 99}\n{footer}"),
    ]
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, docs, [(1, question)], [])
    )
    expected = [
        (
            doc_id,
            None,
            None,
            len(kept_text),
            len(token_ids := library.encode(kept_text).ids),
            token_ids,
            True,
        )
        for doc_id, kept_text in [docs[0], (2, body), docs[4]]
    ]
    assert_rows(result_df, expected)


def test_stages_handle_edge_cases_and_empty_input(spark, odd_corpus, empty_corpus):
    def run_stage(case):
        (name, stage), corpus_dir = case
        result_df = stage(
            spark,
            with_conflicting_columns(read_table(spark, corpus_dir, DOCUMENTS)),
            corpus_dir,
        )
        assert (
            name == "bpe"
            or result_df.dtypes == read_table(spark, corpus_dir, DOCUMENTS).dtypes
        )
        return result_df.collect()

    cases = [
        (stage, path)
        for path in (odd_corpus, empty_corpus)
        for stage in corpus_pipeline.STAGES
    ]
    filtered, line_deduped, near_deduped, decontaminated, tokenized, *empty_results = (
        map_concurrently(run_stage, cases)
    )
    docs = stored(odd_corpus, "documents", "doc_id", "text")
    doc_ids = [doc_id for doc_id, _ in docs]

    assert empty_results == [[]] * 5
    assert all(len(row["text"].split()) >= 50 for row in filtered)
    line_results = zip(docs, brute_force.line_removal(docs))
    expected = [
        (i, kept_text if n_dropped else text)
        for (i, text), (*_, n_dropped, kept_text) in line_results
    ]
    assert_rows([row[:2] for row in line_deduped], expected)
    canonical_ids = {
        i for i, *_, is_kept in brute_force.find_near_duplicates(docs, 5) if is_kept
    } - {None}
    assert_rows(
        [row[:1] for row in near_deduped], zip([*canonical_ids, None, None, None])
    )
    assert_rows(
        [row[:1] for row in decontaminated],
        [(i,) for i in doc_ids if i not in (4, 22, 40)],
    )
    assert_rows(
        [(row["doc_id"], row["round_trips"]) for row in tokenized],
        [(i, True) for i in doc_ids],
    )


def test_operators_overwrite_output_columns_and_preserve_others(spark, as_if_large):
    text = "token=made-up under the MIT License"
    docs_df = documents(
        spark, [(1, text), (1, text), (2, text), (3, text), (4, "other")]
    )
    dictionaries = Dictionaries(b"toxic words", b"other words", window=6)
    operators = [
        apply_quality_rules,
        drop_near_duplicates,
        drop_repeated_lines,
        find_licenses,
        find_secrets,
        lambda df: encode_texts(df, load_tokenizer(), round_trip=True),
        lambda df: find_contamination(
            df, with_conflicting_columns(make_df(spark, BENCHMARK, [(1, "mit")]))
        ),
        lambda df: remove_repeated_passages(df, window=3),
        lambda df: score_quality(
            df, QualityModel(FeatureHashing(), np.zeros(FeatureHashing().width))
        ),
        lambda df: score_toxicity(df, ToxicityModel(dictionaries, 0, 0.0, 1.0)),
    ]

    def check_operator(operator) -> None:
        inputs = [docs_df, with_conflicting_columns(docs_df)]
        baseline, with_conflicts = map_concurrently(
            lambda df: operator(df).toArrow(), inputs
        )
        passthrough_cols = [
            name
            for name in CONFLICTING_COLUMNS
            if name.lower() not in baseline.column_names
        ]
        assert with_conflicts.column_names == [
            "doc_id",
            "text",
            *passthrough_cols,
            *baseline.column_names[2:],
        ]
        assert_rows(with_conflicts.select(baseline.column_names), baseline.to_pylist())
        assert_rows(
            with_conflicts.select(passthrough_cols),
            [["mine"] * len(passthrough_cols)] * len(baseline),
        )

    map_concurrently(check_operator, operators)


@pytest.mark.parametrize(
    "call",
    [
        lambda df: apply_quality_rules(df, [Rule("rule", "no_such_measure")]),
        lambda df: drop_repeated_lines(df, min_documents=1),
        lambda df: find_contamination(df, df, window=0),
        lambda df: find_licenses(df, min_coverage=0),
        lambda df: group_near_duplicates(df, min_percent=0),
        lambda df: remove_repeated_passages(df, window=0),
    ],
)
def test_invalid_arguments_fail_fast(call):
    with pytest.raises(InvalidArgumentError):
        call(None)
