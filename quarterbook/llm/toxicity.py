"""Classify toxicity by comparing the compressed size of text windows under two dictionaries.

Each class has a zstandard dictionary. If trained on raw text, both would be dominated by the same
common words, and random differences would outweigh the few informative ones. Instead, Spark counts
words and stems per class, and each dictionary is built from its class's discriminative fragments.
The savings threshold and the mapping from evidence to probability are calibrated on separate texts.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    sums,
)
from quarterbook.llm.batches import append_kernel_columns, flat_map_batches, require
from quarterbook.llm.examples import sample_labelled_examples, probability
from quarterbook.llm.words import LOWER_CASED_NO_PUNCTUATION, Texts, Words
from quarterbook.session import materialize

# Candidate thresholds for calibration, in bytes saved per window.
THRESHOLDS = range(7)

# Each word is prefixed with two spaces, so a minimum-length match corresponds to a word stem.
_MIN_MATCH, _BLANKS = 6, b"  "
_STEM_BYTES = (4, 6)

# Zstandard stores a short window raw unless compression shrinks it, which this padding ensures.
_PADDING = bytes(20)

# Minimum class frequency ratio and G statistic for a fragment to count as discriminative.
_MIN_RATIO, _MIN_SURPRISE = 4, 20
_VOTES_PER_TEXT = 3
_FRAGMENTS, _EVERYDAY_WORDS = 2_000, 30_000


@dataclass(frozen=True)
class Dictionaries:
    """The toxic and non-toxic compression dictionaries, and the window size in words."""

    toxic: bytes
    ordinary: bytes
    window: int

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's ordinary minus toxic compressed size, and per-text offsets."""
        words = Words(texts, LOWER_CASED_NO_PUNCTUATION)
        n_windows = -(-words.counts // self.window)
        starts = words.bounds[:-1].repeat(n_windows) + self.window * concat_ranges(
            0 * n_windows, n_windows
        )
        window_offsets = np.append(starts, len(words))
        window_words = pa.LargeListArray.from_arrays(
            window_offsets, words.vocabulary.take(words.ids)
        )
        separator, padding = (
            pa.scalar(value, pa.large_binary()) for value in (_BLANKS, _PADDING)
        )
        joined = pc.binary_join(window_words, separator)
        windows = Texts(
            pc.binary_join_element_wise(padding, joined, padding, separator)
        )
        sizes = [
            _compressed_sizes(windows, content)
            for content in (self.ordinary, self.toxic)
        ]
        return sizes[0] - sizes[1], lengths_to_offsets(n_windows)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, a per-window savings threshold and Platt scaling coefficients."""

    dictionaries: Dictionaries
    threshold: int
    intercept: float
    slope: float

    def scores(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's toxicity probability and number of windows above the threshold."""
        savings, text_offsets = self.dictionaries.savings(texts)
        log_odds = self.intercept + self.slope * _compute_evidence(
            savings, text_offsets, self.threshold
        )
        return [probability(log_odds), sums(savings > self.threshold, text_offsets)]


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8_000, window: int = 6
) -> ToxicityModel:
    """Train on up to roughly ``max_examples`` texts, given a ``label`` (1 = toxic) per ``doc_id``.

    A third of the examples is held out to calibrate dictionaries trained on the rest. The final
    dictionaries are trained on all examples. Keep ``window`` to a few words: at 64 bytes or more,
    zstandard also entropy-codes literals, which adds enough noise to mask a single match.

    Null and conflicting labels are dropped, and examples are deduplicated. With no examples, the
    model scores every text 0.5.
    """
    require(window >= 1, "A window has at least one word.")
    examples = sample_labelled_examples(docs, labels, max_examples)
    examples = examples.withColumn("spare", F.xxhash64("text") % 3 == 0)
    counts = _count_fragments(examples)
    trial_dictionaries = _build_dictionaries(
        counts.select("fragment", "trial.*"), window
    )
    ddl = "label int, evidence array<double>"
    calibration_rows = flat_map_batches(
        examples.filter("spare"),
        partial(_compute_batch_evidence, trial_dictionaries),
        ddl,
    ).collect()
    calibration_matrix = np.array(
        sorted([label, *evidence] for label, evidence in calibration_rows)
    )
    y_true, *evidence = calibration_matrix.reshape(-1, 1 + len(THRESHOLDS)).T
    _, threshold, coefficients = min(
        _fit_platt_scaling(evidence[candidate], y_true, candidate)
        for candidate in THRESHOLDS
    )
    final_dictionaries = _build_dictionaries(counts.select("fragment", "all.*"), window)
    return ToxicityModel(final_dictionaries, threshold, *coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Append ``score`` (0 to 1) and ``n_toxic_windows``, computed over all windows of each text.

    Null texts and texts without words get the lowest score. Identical texts get the same score,
    and other columns are preserved. Empty input produces empty output.
    """
    return append_kernel_columns(
        docs, model.scores, "score double, n_toxic_windows long"
    )


def _count_fragments(examples: DataFrame) -> DataFrame:
    """Count each fragment's distinct contexts per class, so duplicated text counts only once."""
    occurrences = flat_map_batches(
        examples,
        _extract_fragments,
        "fragment binary, setting int, label int, spare boolean",
    )
    contexts = occurrences.groupBy("fragment", "setting", "label").agg(
        F.min("spare").alias("spare")
    )
    class_filters = {"ordinary": F.col("label") == 0, "toxic": F.col("label") == 1}
    aggregations = (
        F.struct(
            *(
                F.count_if(in_split & in_class).alias(name)
                for name, in_class in class_filters.items()
            )
        ).alias(split)
        for split, in_split in {"all": F.lit(True), "trial": ~F.col("spare")}.items()
    )
    return materialize(contexts.groupBy("fragment").agg(*aggregations))


def _extract_fragments(batch: pa.RecordBatch) -> list:
    """Extract words (with a trailing space) and stems, each with a hash of its adjacent words."""
    words = Words(batch["text"], LOWER_CASED_NO_PUNCTUATION)
    hashes = words.hashes()
    text_indices = words.owners()
    contexts = (np.roll(hashes, 1) * GOLDEN_GAMMA + np.roll(hashes, -1)).astype(
        np.int32
    )
    text_offsets = find_run_offsets(text_indices)
    contexts[text_offsets[:-1]] = contexts[text_offsets[1:] - 1] = 0

    full_words = [word + b" " for word in words.vocabulary.to_pylist()]
    stems = [
        word[:size] if size < len(word) else None
        for size in _STEM_BYTES
        for word in full_words
    ]
    fragments = pa.array(full_words + stems, pa.binary()).dictionary_encode()
    fragment_ids = (
        fragments.indices.fill_null(-1).to_numpy().reshape(1 + len(_STEM_BYTES), -1)
    )
    kinds, positions = np.nonzero(fragment_ids[:, words.ids] >= 0)
    fragment_ids = fragment_ids[kinds, words.ids[positions]]
    order = np.argsort(
        text_indices[positions] * len(fragments) + fragment_ids, kind="stable"
    )
    run_offsets = find_run_offsets(text_indices[positions[order]], fragment_ids[order])
    selected = order[
        concat_ranges(
            run_offsets[:-1], np.minimum(np.diff(run_offsets), _VOTES_PER_TEXT)
        )
    ]
    metadata = [
        batch[name].take(text_indices[positions[selected]])
        for name in ("label", "spare")
    ]
    return [
        fragments.dictionary.take(fragment_ids[selected]),
        contexts[positions[selected]],
        *metadata,
    ]


def _build_dictionaries(counts: DataFrame, window: int) -> Dictionaries:
    totals = counts.agg(
        *(F.sum(name).alias(name) for name in ("toxic", "ordinary"))
    ).first()
    class_sizes = {name: (total or 0) + 1 for name, total in totals.asDict().items()}
    rates = {name: F.col(name) / size for name, size in class_sizes.items()}
    pooled_rate = (F.col("toxic") + F.col("ordinary")) / sum(class_sizes.values())
    terms = (
        F.col(name) * F.log(F.try_divide(rate, pooled_rate))
        for name, rate in rates.items()
    )
    g_statistic = 2 * sum(map(F.zeroifnull, terms))

    def select_top_fragments(
        condition: Column, score: Column, top_k: int
    ) -> list[bytes]:
        top_rows = (
            counts.filter(condition)
            .orderBy(score.desc(), "fragment")
            .limit(top_k)
            .toArrow()
        )
        return [_BLANKS + fragment for fragment in top_rows["fragment"].to_pylist()]

    def select_class_fragments(target_class: str, other_class: str) -> list[bytes]:
        is_overrepresented = rates[target_class] >= _MIN_RATIO * rates[other_class]
        return select_top_fragments(
            is_overrepresented & (g_statistic >= _MIN_SURPRISE), g_statistic, _FRAGMENTS
        )

    toxic_fragments = select_class_fragments("toxic", "ordinary")
    # Add common words that resemble toxic ones to both dictionaries so they bias neither class.
    is_benign = rates["toxic"] < _MIN_RATIO * rates["ordinary"]
    common_words = select_top_fragments(is_benign, rates["ordinary"], _EVERYDAY_WORDS)
    toxic_ngrams = {
        ngram for fragment in toxic_fragments for ngram in _byte_ngrams(fragment)
    }
    overlapping_words = [
        word for word in common_words if toxic_ngrams & _byte_ngrams(word)
    ]
    contents = [
        _pack_dictionary(fragments)
        for fragments in (toxic_fragments, select_class_fragments("ordinary", "toxic"))
    ]
    # Pad to equal length so back-references to the shared prefix cost the same in both.
    shared_prefix = _pack_dictionary(overlapping_words[:_FRAGMENTS])
    max_length = max(map(len, contents))
    return Dictionaries(
        *(shared_prefix + content.rjust(max_length, b"\x01") for content in contents),
        window,
    )


def _byte_ngrams(fragment: bytes) -> set[bytes]:
    return {fragment[i : i + _MIN_MATCH] for i in range(len(fragment) - _MIN_MATCH + 1)}


def _pack_dictionary(ranked_fragments: Iterable[bytes]) -> bytes:
    """Pack fragments in reverse so the top-ranked come last, where back-references are shortest."""
    return b"\x01" * 8 + b"".join(
        fragment + b"\x01" for fragment in list(ranked_fragments)[::-1]
    )


def _compressed_sizes(windows: Texts, dictionary_content: bytes) -> np.ndarray:
    if not len(windows):
        return np.zeros(0, np.int64)
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=_MIN_MATCH,
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    segments = np.column_stack([windows.bounds[:-1], np.diff(windows.bounds)]).tobytes()
    buffer = zstandard.BufferWithSegments(windows.data, segments)
    frames = compressor.multi_compress_to_buffer(buffer)
    return np.fromiter(map(len, frames), np.int64, len(windows))


def _compute_evidence(
    savings: np.ndarray, text_offsets: np.ndarray, threshold: int
) -> np.ndarray:
    """Return the square root of mean window savings above the threshold, smoothed for short texts."""
    return np.sqrt(
        sums(np.maximum(savings - threshold, 0), text_offsets)
        / (np.diff(text_offsets) + 8)
    )


def _compute_batch_evidence(dictionaries: Dictionaries, batch: pa.RecordBatch) -> list:
    savings, text_offsets = dictionaries.savings(batch["text"])
    evidence = [
        _compute_evidence(savings, text_offsets, threshold) for threshold in THRESHOLDS
    ]
    return [batch["label"], list(np.column_stack(evidence))]


def _fit_platt_scaling(
    evidence: np.ndarray, y_true: np.ndarray, threshold: int
) -> tuple:
    """Fit Platt scaling with damped Newton steps; return (loss, threshold, [intercept, slope])."""
    n_toxic = y_true.sum()
    n_ordinary = len(y_true) - y_true.sum()
    targets = np.where(y_true == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    features = np.column_stack([np.ones(len(y_true)), evidence])
    coefficients = intercept_only = np.array(
        [np.log((n_toxic + 1) / (n_ordinary + 1)), 0.0]
    )
    for _ in range(100):
        y_prob = probability(features @ coefficients)
        hessian = (features.T * y_prob * (1 - y_prob)) @ features + 1e-4 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - y_prob))
        coefficients = coefficients + step / max(1.0, np.abs(step).max())
    coefficients = coefficients if coefficients[1] > 0 else intercept_only
    loss = (
        np.logaddexp(0, features @ coefficients) - targets * (features @ coefficients)
    ).sum()
    return loss, threshold, coefficients.tolist()
