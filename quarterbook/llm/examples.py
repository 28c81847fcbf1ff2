"""Labelled examples for the classifiers: the held-out fold and a bounded training sample."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.batches import require, text_or_empty
from quarterbook.operators.relational import lookup_join
from quarterbook.session import materialize, get_materialized_size


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% evaluation split, or null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Materialize distinct (``text``, ``label``) pairs for up to roughly ``max_examples`` ids.

    Ids are sampled by hash. Labels other than 0 or 1 are ignored, and ids with conflicting labels
    are dropped. If an id has multiple texts, the lexicographically smallest is used.
    """
    require(max_examples >= 1, "Training needs room for at least one example.")
    valid_labels = materialize(
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.min("label").cast("int").alias("lowest"), F.max("label").alias("highest")
        )
        .filter("lowest = highest")
        .select("doc_id", F.col("lowest").alias("label"))
    )
    if (count := get_materialized_size(valid_labels).rows) > max_examples:
        valid_labels = valid_labels.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(count)) < max_examples
        )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    grouped = lookup_join(texts, valid_labels, "doc_id", "inner").groupBy(
        "doc_id", "label"
    )
    return materialize(
        grouped.agg(F.min("text").alias("text")).select("text", "label").distinct()
    )


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities using an overflow-safe sigmoid."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
