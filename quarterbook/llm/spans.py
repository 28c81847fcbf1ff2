"""Utilities for merging, measuring and removing text spans."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.llm.arrays import build_list_array, find_run_offsets
from quarterbook.llm.batches import text_or_empty
from quarterbook.llm.words import Words

SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_spans(spans: Column) -> Column:
    """Replace each span of ``text`` with a newline. ``spans`` must be sorted code point ranges."""
    text = text_or_empty()
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text)))
    kept_segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.array_join(kept_segments, "\n")


def flatten_spans(words: Words, spans: pa.ListArray) -> np.ndarray:
    """Flatten per-text word spans into batch-level start and end word indices."""
    text_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(spans).fill_null(0)
    )
    return text_offsets + np.array(
        [spans.flatten().field(name) for name in ("start", "end")], np.int64
    )


def merge_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent word spans per text; return starts, ends and text indices."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_indices = words.owners(starts)
    run_offsets = find_run_offsets(
        text_indices, np.cumsum(starts > np.roll(max_ends, 1))
    )
    return (
        starts[run_offsets[:-1]],
        max_ends[run_offsets[1:] - 1],
        text_indices[run_offsets[:-1]],
    )


def describe_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> list:
    """Return each text's covered word count and its merged spans in words and code points."""
    starts, ends, text_indices = merge_spans(words, starts, ends)
    n_texts = len(words.counts)

    def build_span_lists(*endpoints: np.ndarray) -> pa.Array:
        return build_list_array(
            pa.StructArray.from_arrays(endpoints, ["start", "end"]),
            text_indices,
            n_texts,
        )

    byte_offsets = words.starts[starts], words.ends[ends - 1]
    return [
        np.bincount(text_indices, ends - starts, n_texts).astype(np.int64),
        build_span_lists(
            starts - words.bounds[text_indices], ends - words.bounds[text_indices]
        ),
        build_span_lists(
            *(
                words.texts.code_points(offsets, text_indices)
                for offsets in byte_offsets
            )
        ),
    ]
