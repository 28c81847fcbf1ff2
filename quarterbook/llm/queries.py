"""Queries that run each operator on a corpus directory and hash large outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm.decontamination import find_contamination
from quarterbook.llm.examples import is_held_out
from quarterbook.llm.license_scan import find_licenses
from quarterbook.llm.line_dedup import drop_repeated_lines
from quarterbook.llm.near_duplicates import group_near_duplicates
from quarterbook.llm.quality_classifier import score_quality, train_quality_model
from quarterbook.llm.quality_rules import REPETITIVE, TOO_SHORT, apply_quality_rules
from quarterbook.llm.secret_scan import PATTERNS, find_secrets
from quarterbook.llm.substring_dedup import remove_repeated_passages
from quarterbook.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from quarterbook.llm.tokenization import encode_texts, load_tokenizer
from quarterbook.llm.toxicity import score_toxicity, train_toxicity_model
from quarterbook.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams and flag which are kept."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=2, min_percent=80
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, their spans and the highest match coverage."""
    licenses = F.col("licenses")
    return find_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.size(licenses).cast("long").alias("n_matches"),
        F.array_join(F.array_sort(F.array_distinct(licenses["license"])), ",").alias(
            "license_ids"
        ),
        F.coalesce(F.array_max(licenses["coverage"]), F.lit(0.0)).alias(
            "best_coverage"
        ),
        F.array_join(_format_spans(licenses, "license"), ",").alias("spans"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, a too-short-or-repetitive flag and the ``kept`` flag."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = apply_quality_rules(_read_texts(spark, data_dir), report=metrics)
    base_failed = TOO_SHORT.rejects(evaluated_df) | REPETITIVE.rejects(evaluated_df)
    return evaluated_df.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts and digest, and the spans of all secrets."""
    plaintext_secrets = F.filter(
        "secrets", lambda secret: F.size(secret["layers"]) == 0
    )

    def count_secrets(kind: str) -> Column:
        return F.size(
            F.filter(plaintext_secrets, lambda secret: secret["kind"] == kind)
        ).cast("long")

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(count_secrets(kind).alias(f"n_{kind}") for kind in PATTERNS),
        _hash_array(_format_spans(plaintext_secrets, "kind")).alias("base_sha256"),
        F.array_join(_format_spans(F.col("secrets"), "kind"), ",").alias("spans"),
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return encode_texts(
        _read_texts(spark, data_dir), load_tokenizer(), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        _hash_array(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and the items they match."""
    contamination_df = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, BENCHMARK)
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _hash_array(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model and score each document, predicting toxic at 0.5 or above."""
    docs = _read_texts(spark, data_dir)
    model = train_toxicity_model(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, model), 0.5)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages; return word counts and a digest of the remaining text."""
    cleaned_df = remove_repeated_passages(_read_texts(spark, data_dir))
    return cleaned_df.select("doc_id", "n_words", "n_removed", _hash_kept_text())


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines; return line counts and a digest of the remaining text."""
    cleaned_df = drop_repeated_lines(_read_texts(spark, data_dir))
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", _hash_kept_text())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score each document. A 0.3 threshold keeps borderline texts."""
    docs = _read_texts(spark, data_dir)
    model = train_quality_model(docs, _read_training_labels(spark, data_dir, "quality"))
    return _select_predictions(score_quality(docs, model), 0.3)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = read_table(spark, data_dir, LABELS).filter(~is_held_out())
    return labels.select("doc_id", F.col(label_column).alias("label"))


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def _format_spans(spans: Column, name: str) -> Column:
    return F.transform(
        spans, lambda span: F.concat_ws(":", span[name], span["start"], span["end"])
    )


def _hash_array(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def _hash_kept_text() -> Column:
    return F.sha2("kept_text", 256).alias("kept_sha256")
