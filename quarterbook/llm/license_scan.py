"""Detect exact and reworded license texts and notices by patience alignment against templates.

Each text is split into overlapping windows a few times the template length, so a word only has to
be locally unique to serve as an anchor. A word-count prefilter skips alignment for windows that
are missing too many template words to reach the minimum coverage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarterbook.llm.arrays import build_list_array, concat_ranges
from quarterbook.llm.batches import append_kernel_columns, require
from quarterbook.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from quarterbook.llm.patience import align
from quarterbook.llm.words import LOWER_CASED_NO_PUNCTUATION, Words


class _Match(NamedTuple):
    """A template match spanning words ``start:end`` of a batch.

    ``merit`` is the match score: aligned words minus penalties for missing and inserted words.
    """

    merit: float
    license: str
    coverage: float
    start: int
    end: int


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Append ``licenses``, an array of (license, coverage, start, end) structs in text order.

    Coverage is the fraction of a template's words that align, in order, with a span at most twice
    its length. Matching ignores punctuation and ASCII case, and offsets are in code points.
    When matches overlap, the highest score wins, with ties broken by template order.

    Null text is treated as empty and has no matches. Long texts are not truncated. Rows are
    scanned independently, regardless of other columns. Empty input returns an empty DataFrame.
    """
    require(0 < min_coverage <= 1, "The coverage must be above 0 and at most 1.")
    ddl = "licenses array<struct<license: string, coverage: double, start: long, end: long>>"
    return append_kernel_columns(
        docs, partial(_scan_batch, templates, min_coverage), ddl
    )


def _scan_batch(
    templates: Sequence[LicenseTemplate], min_coverage: float, texts: pa.Array
) -> list:
    words = Words(texts, LOWER_CASED_NO_PUNCTUATION)
    template_strings = [
        value for template in templates for value in (template.text, template.name)
    ]
    template_words = Words(
        pa.array(template_strings, pa.string()), LOWER_CASED_NO_PUNCTUATION
    )
    ids = (
        pc.index_in(words.vocabulary, template_words.vocabulary)
        .fill_null(-1)
        .to_numpy()
        .take(words.ids)
    )
    postings = np.flatnonzero(ids >= 0)
    postings = postings[np.argsort(ids[postings])]
    offsets = ids[postings].searchsorted(np.arange(len(template_words.vocabulary) + 1))

    matches = []
    encoded = np.split(template_words.ids, template_words.bounds[1:-1])
    for template, template_ids, name_ids in zip(templates, encoded[::2], encoded[1::2]):
        min_aligned = max(1, math.ceil(min_coverage * len(template_ids) - 1e-9))
        if np.diff(offsets)[name_ids].all():
            for start, end in _find_candidate_windows(
                words, postings, offsets, template_ids, min_aligned
            ):
                for rel_start, rel_end, n_aligned in _find_window_matches(
                    ids[start:end], template_ids, name_ids, min_aligned
                ):
                    score = (
                        2 * n_aligned
                        - len(template_ids)
                        - (rel_end - rel_start - n_aligned) / 2
                    )
                    span = start + rel_start, start + rel_end
                    matches.append(
                        _Match(
                            score,
                            template.license,
                            n_aligned / len(template_ids),
                            *span,
                        )
                    )
    return [_matches_to_list_array(words, _select_non_overlapping(matches, len(words)))]


def _find_candidate_windows(
    words: Words,
    postings: np.ndarray,
    offsets: np.ndarray,
    template_ids: np.ndarray,
    min_aligned: int,
) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) of each window with at least ``min_aligned`` template words.

    Each word's count is capped at its count in the template. Windows overlap by the maximum match
    length, so every match is fully contained in at least one window.
    """
    terms, max_counts = np.unique(template_ids, return_counts=True)
    counts = np.diff(offsets)[terms]
    stride = 2 * len(template_ids)
    if np.minimum(counts, max_counts).sum() < min_aligned:
        return
    positions = postings[concat_ranges(offsets[terms], counts)]
    rel_positions = positions - words.bounds[words.owners(positions)]
    keys = (positions - rel_positions % stride) * len(terms) + np.arange(
        len(terms)
    ).repeat(counts)
    keys = np.append(keys, keys[rel_positions >= stride] - stride * len(terms))
    keys, counts = np.unique(keys, return_counts=True)
    starts, window_ids = np.unique(keys // len(terms), return_inverse=True)
    starts = starts[
        np.bincount(window_ids, np.minimum(counts, max_counts[keys % len(terms)]))
        >= min_aligned
    ]
    ends = np.minimum(starts + 2 * stride, words.bounds[words.owners(starts) + 1])
    yield from zip(starts.tolist(), ends.tolist())


def _find_window_matches(
    window: np.ndarray, template_ids: np.ndarray, name_ids: np.ndarray, min_aligned: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, end and aligned word count of each match in a window.

    Adjacent copies of a license make each other's anchors non-unique, so the two halves and the
    middle of the window are also aligned separately.
    """
    template, name_ids, max_span = (
        template_ids.tolist(),
        name_ids.tolist(),
        2 * len(template_ids),
    )
    subwindows = [
        (i, i + max_span)
        for i in range(0, len(window) - min_aligned + 1, len(template_ids))
    ]
    for start, end in [(0, len(window)), *subwindows[:3]]:
        text = window[start:end].tolist()
        positions = np.array([position for position, _ in align(text, template)])
        if len(positions) >= min_aligned:
            aligned_counts = positions.searchsorted(positions + max_span) - np.arange(
                len(positions)
            )
            best = aligned_counts.argmax()
            rel_start, rel_end = (
                positions[best],
                positions[best + aligned_counts[best] - 1] + 1,
            )
            has_name = any(
                text[i : i + len(name_ids)] == name_ids
                for i in range(rel_start, rel_end)
            )
            if has_name and aligned_counts[best] >= min_aligned:
                yield start + rel_start, start + rel_end, aligned_counts[best]


def _select_non_overlapping(matches: list[_Match], word_count: int) -> list[_Match]:
    covered, selected = np.zeros(word_count, bool), []
    for match in sorted(matches, key=lambda match: -match.merit):
        if not covered[match.start : match.end].any():
            covered[match.start : match.end] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)


def _matches_to_list_array(words: Words, matches: list[_Match]) -> pa.Array:
    starts, ends = (
        np.array([match[-2:] for match in matches], np.int64).reshape(-1, 2).T
    )
    row_indices = words.owners(starts)
    fields = {
        "license": pa.array([match.license for match in matches], pa.string()),
        "coverage": pa.array([match.coverage for match in matches], pa.float64()),
        "start": words.texts.code_points(words.starts[starts], row_indices),
        "end": words.texts.code_points(words.ends[ends - 1], row_indices),
    }
    return build_list_array(
        pa.record_batch(fields).to_struct_array(), row_indices, len(words.counts)
    )
