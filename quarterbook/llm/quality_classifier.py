"""Quality classifier using logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Training runs on shards in parallel, and their optimizer states are averaged after each epoch.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.arrays import offsets_to_parent_indices, find_run_offsets
from quarterbook.llm.batches import append_kernel_columns, apply_per_group, require
from quarterbook.llm.examples import sample_labelled_examples, probability
from quarterbook.llm.words import Words, hash_ngrams
from quarterbook.session import get_materialized_size

_SHARD_BYTES = 3 << 20

# Number of log2 bins for n-gram frequency within a text (1, 2-3, 4-7, ...).
_REPEAT_CLASSES = 8


class SparseRows(NamedTuple):
    """A sparse COO matrix with one row per text. Entries are unordered and duplicates are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class FeatureHashing:
    """Hashes verbatim n-grams of up to ``longest`` words into ``2**bits`` feature columns."""

    longest: int = 2
    bits: int = 18

    @property
    def width(self) -> int:
        """The number of features: hashed n-grams, frequency bins and the intercept."""
        return 2**self.bits + self.longest * _REPEAT_CLASSES + 1

    def features(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalized n-gram counts and the fraction of n-grams in each frequency bin.

        Without the frequency bins, a good text repeated ten times would score like the original.
        """
        words, n_texts = Words(texts), len(texts)
        hashes = words.hashes()
        row_shift = 63 - n_texts.bit_length()
        blocks = [
            (np.arange(n_texts), np.full(n_texts, self.width - 1), np.ones(n_texts))
        ]
        for size in range(1, self.longest + 1):
            positions, offsets = words.windows(size)
            ngrams = hash_ngrams(hashes, size).take(positions).view(np.int64) & (
                2**row_shift - 1
            )
            keys = np.sort(offsets_to_parent_indices(offsets) << row_shift | ngrams)
            run_offsets = find_run_offsets(keys)
            keys = keys.take(run_offsets[:-1])
            counts = np.diff(run_offsets)
            rows = keys >> row_shift
            norms = np.sqrt(np.bincount(rows, counts**2, n_texts))
            blocks.append((rows, keys & (2**self.bits - 1), counts / norms.take(rows)))

            bins = np.minimum(np.log2(counts).astype(np.int64), _REPEAT_CLASSES - 1)
            totals = np.bincount(rows * _REPEAT_CLASSES + bins, counts)
            rows, bins = np.divmod(np.flatnonzero(totals), _REPEAT_CLASSES)
            columns = 2**self.bits + (size - 1) * _REPEAT_CLASSES + bins
            blocks.append((rows, columns, totals[totals > 0] / np.diff(offsets)[rows]))
        return SparseRows(*map(np.concatenate, zip(*blocks)))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with L1 and L2 regularization.

    ``alpha`` and ``beta`` control the per-coordinate learning rates. As in the paper, the state
    consists of ``z`` (accumulated adjusted gradients) and ``n`` (accumulated squared gradients).
    """

    alpha: float = 6.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularized, linearized cumulative loss."""
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, columns: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one example, whose ``columns`` must be distinct."""
        z = state[0].take(columns)
        n = state[1].take(columns)
        weights = self.weights(z, n)
        gradient = (probability((weights * values).sum()) - label) * values
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        state[0][columns], state[1][columns] = z + gradient - sigma * weights, new_n


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A logistic regression model with one weight per feature of ``hashing``."""

    hashing: FeatureHashing
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, using a sparse dot product."""
        rows, columns, values = self.hashing.features(texts)
        return probability(
            np.bincount(rows, self.weights.take(columns) * values, len(texts))
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    epochs: int = 3,
    hashing: FeatureHashing = FeatureHashing(),
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Train on up to roughly ``max_examples`` texts, given a ``label`` (0 or 1) per ``doc_id``.

    Null and conflicting labels are excluded, and examples are deduplicated. With no training
    examples, the model scores every text 0.5.
    """
    require(
        hashing.longest >= 1 and 1 <= hashing.bits <= 22,
        "Use n-grams and 1 to 22 hash bits.",
    )
    examples = sample_labelled_examples(docs, labels, max_examples)
    n_shards = get_materialized_size(examples).bytes // _SHARD_BYTES + 1
    state = np.zeros((2, hashing.width))
    for epoch in range(epochs):
        shuffle_key = F.xxhash64(F.lit(epoch), "text", "label")
        sharded = examples.withColumns(
            {"turn": shuffle_key, "shard": F.pmod(shuffle_key, F.lit(n_shards))}
        )
        broadcast_state = docs.sparkSession.sparkContext.broadcast(state)
        train_fn = partial(_train_on_shard, hashing, optimizer, broadcast_state)
        deltas = apply_per_group(
            sharded, ["shard"], train_fn, "feature long, pull double, squares double"
        )
        features, *totals = (
            deltas.groupBy("feature").sum("pull", "squares").toArrow().columns
        )
        broadcast_state.unpersist()
        state[:, features.to_numpy()] += np.array(totals) / n_shards
    return QualityModel(hashing, optimizer.weights(*state))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Append a quality ``score`` between 0 and 1, computed only from each row's full text.

    Null texts and texts with no words get the intercept-only score. Identical texts get identical
    scores. Other columns pass through. Empty input returns an empty DataFrame.
    """
    return append_kernel_columns(
        docs, lambda texts: [model.scores(texts)], "score double"
    )


def _train_on_shard(
    hashing: FeatureHashing, optimizer: Ftrl, start: Broadcast, shard: pa.Table
) -> list:
    """Run one training pass over a shard and return the state delta for each feature it contains."""
    shard = shard.sort_by("turn")
    state = start.value.copy()
    rows, columns, values = hashing.features(shard["text"])
    flat_indices, inverse = np.unique(
        rows * hashing.width + columns, return_inverse=True
    )
    (rows, columns), values = np.divmod(flat_indices, hashing.width), np.bincount(
        inverse, values
    )
    offsets = rows.searchsorted(np.arange(len(shard) + 1))
    for row_start, row_end, label in zip(
        offsets, offsets[1:], shard["label"].to_pylist()
    ):
        optimizer.learn(
            state, columns[row_start:row_end], values[row_start:row_end], label
        )
    active_features = np.flatnonzero(np.bincount(columns))
    return [active_features, *(state - start.value)[:, active_features]]
