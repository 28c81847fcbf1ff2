"""Test every corpus query against sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import duckdb
import pytest

from quarterbook.llm import queries
from quarterbook.llm.expected import expected_sql
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpora import stored

SCHEMAS = {
    "near_duplicate_groups": "n_shingles:bigint,component_id:bigint,kept:boolean",
    "license_findings": "n_matches:bigint,license_ids:string,best_coverage:double,spans:string",
    "quality_rule_verdicts": "n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    "secret_findings": "n_assign:bigint,n_access:bigint,n_hex:bigint,"
    "base_sha256:string,spans:string",
    "token_round_trips": "n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    "benchmark_contamination": "n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean",
    "repeated_passage_removal": "n_words:bigint,n_removed:bigint,kept_sha256:string",
    "repeated_line_removal": "n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    "quality_scores": "held_out:boolean,score:double,predicted:int",
    "toxicity_scores": "held_out:boolean,score:double,predicted:int",
}
LICENSE_NOTICES = {
    "Apache-2.0": "under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "under CC BY-NC 4.0",
    "GPL-3.0": "under the GNU General Public License, version 3",
    "MIT": "under the MIT License",
    "Proprietary": "All rights reserved",
}


@pytest.fixture
def runs(spark, sample_dir, odd_corpus, empty_corpus):
    """Run a query on the three corpora concurrently, returning (rows, documents, path) for each."""

    def run_query(name: str):
        def run_on_corpus(corpus_dir: str) -> tuple:
            result_df = getattr(queries, name)(spark, corpus_dir)
            assert (
                result_df.schema.simpleString()
                == f"struct<doc_id:bigint,{SCHEMAS[name]}>"
            )
            return (
                result_df.collect(),
                stored(corpus_dir, "documents", "doc_id", "text"),
                corpus_dir,
            )

        with ThreadPoolExecutor() as pool:
            return list(pool.map(run_on_corpus, [sample_dir, odd_corpus, empty_corpus]))

    return run_query


def test_near_duplicate_groups(runs):
    for rows, docs, _ in runs("near_duplicate_groups"):
        assert_rows(rows, brute_force.find_near_duplicates(docs, 2))


def test_license_findings(runs):
    for rows, docs, _ in runs("license_findings"):
        expected = [
            (
                doc_id,
                ",".join(
                    n
                    for n in LICENSE_NOTICES
                    if LICENSE_NOTICES[n].lower() in (text or "").lower()
                ),
            )
            for doc_id, text in docs
        ]
        assert_rows([(row["doc_id"], row["license_ids"]) for row in rows], expected)


def test_quality_rule_verdicts(runs):
    results = runs("quality_rule_verdicts")
    for rows, docs, _ in results:
        metrics = [
            (doc_id, *brute_force.quality_measures(text)) for doc_id, text in docs
        ]
        expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in metrics]
        assert_rows([row[:-1] for row in rows], expected)
        assert not any(row["base_failed"] and row["kept"] for row in rows)
    rows, _, corpus_dir = results[0]
    labels = dict(stored(corpus_dir, "labels", "doc_id", "quality"))
    eval_rows = [
        row for row in rows if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(row["kept"] == labels[row["doc_id"]] for row in eval_rows) >= 0.99 * len(
        eval_rows
    )


def test_secret_findings(runs):
    for rows, docs, _ in runs("secret_findings"):
        expected = []
        for doc_id, text in docs:
            findings = brute_force.find_plaintext_secrets(text)
            spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
            counts = (spans.count(kind) for kind in ("assign", "access", "hex"))
            expected.append((doc_id, *counts, sha256(spans), spans))
        assert_rows(rows, expected)


def test_token_round_trips(runs, library):
    for rows, docs, _ in runs("token_round_trips"):
        encodings = library.encode_batch(
            [text or "" for _, text in docs], add_special_tokens=False
        )
        expected = [
            (
                doc_id,
                len(encoding.ids),
                sha256(",".join(map(str, encoding.ids))),
                sha256(text or ""),
            )
            for (doc_id, text), encoding in zip(docs, encodings)
        ]
        assert_rows(rows, expected)


def test_benchmark_contamination(runs):
    for rows, docs, corpus_dir in runs("benchmark_contamination"):
        overlaps = brute_force.contamination(
            docs, stored(corpus_dir, "benchmark", "item_id", "text"), 10
        )
        expected = [
            (*row, len(ids), sha256(",".join(ids)), row[2] > 0)
            for *row, ids in overlaps
        ]
        assert_rows(rows, expected)


@pytest.mark.parametrize(
    ("name", "plainly"),
    [
        (
            "repeated_passage_removal",
            lambda docs: brute_force.remove_duplicate_passages(docs, 35),
        ),
        ("repeated_line_removal", brute_force.line_removal),
    ],
)
def test_deduplication_matches_brute_force_and_reference_sql(runs, name, plainly):
    for rows, docs, corpus_dir in runs(name):
        assert_rows(
            rows, [(*row, sha256(kept_text)) for *row, kept_text in plainly(docs)]
        )
        with duckdb.connect() as conn:
            conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
                "documents"
            )
            assert_rows(rows, conn.sql(expected_sql(name)).fetchall())


@pytest.mark.parametrize(
    ("name", "label", "threshold"),
    [("quality_scores", "quality", 0.3), ("toxicity_scores", "toxic", 0.5)],
)
def test_scores_cover_every_row_and_predict_held_out_labels(
    runs, name, label, threshold
):
    results = runs(name)
    for rows, docs, _ in results:
        expected_split = [
            (i, None if i is None else crc32(str(i).encode()) % 5 == 0) for i, _ in docs
        ]
        assert_rows([row[:2] for row in rows], expected_split)
        assert all(
            0 <= score <= 1 and pred == (score >= threshold) for *_, score, pred in rows
        )
    rows, _, corpus_dir = results[0]
    labels = dict(stored(corpus_dir, "labels", "doc_id", label))
    correct = [
        pred == labels[i] for i, held_out, _, pred in rows if held_out and i in labels
    ]
    assert sum(correct) >= 0.95 * len(correct)
