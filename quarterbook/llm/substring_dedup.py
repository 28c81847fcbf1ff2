"""Corpus-wide substring deduplication using sharded Aho-Corasick automata.

A window is a fixed number of consecutive words. Its anchor (minimizer) is the shorter n-gram in it
with the lowest hash. Identical windows have the same anchor, and adjacent windows usually do too.

1. Count anchors, about one per twelve words. Then stream each text and route the segments around
   repeated anchors to the only shard whose patterns they can match. The work therefore scales with
   corpus size rather than corpus size times the number of shards.
2. In each shard, confirm which windows are duplicates and select just enough of them as search
   patterns to cover the rest. A shard too large for one task is split into partitions, whose
   partial counts are summed.
3. In each partition, compile the patterns into an automaton and locate every occurrence.
"""

from __future__ import annotations

from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    build_list_array,
    concat_ranges,
    find_run_offsets,
    sums,
)
from quarterbook.llm.batches import (
    append_kernel_columns,
    join_as_struct,
    assign_shards,
    flat_map_batches,
    fingerprint,
    apply_per_group,
    require,
    text_or_empty,
)
from quarterbook.llm.spans import SPANS_TYPE, describe_spans, flatten_spans, merge_spans
from quarterbook.llm.words import Words, hash_ngrams
from quarterbook.operators.relational import lookup_join, salted_join
from quarterbook.session import materialize, scratch_table

_PARTITION_KEYS = ["shard", "part"]

# The automata encode each word as one code point, so a partition must stay well below 1.1M words.
_MAX_PARTITION_WORDS = 500_000
_SEGMENT_WINDOWS = 5_000


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, partition_words: int = 300_000
) -> DataFrame:
    """Append a copy of each text with all words in duplicate windows removed.

    A window of ``window`` words is a duplicate if the same sequence starts anywhere else in the
    input, including in the same text. Every occurrence is removed. The appended columns are
    ``n_words``, ``n_removed``, the removed spans in words (``word_spans``) and code points
    (``spans``), and ``kept_text``, the remaining words joined by spaces. Each task holds about
    ``partition_words`` words at a time.

    Null texts are treated as empty, texts shorter than the window lose no words, and long texts
    are not truncated. Each row is a separate document regardless of its id, so repeated rows count
    as duplicates. Other columns are preserved. Empty input produces empty output.
    """
    require(window >= 1, "A window has at least one word.")
    require(
        1 <= partition_words <= _MAX_PARTITION_WORDS,
        f"A part has 1 to {_MAX_PARTITION_WORDS} words.",
    )
    join_key = {"text_key": fingerprint(text_or_empty())}
    texts = docs.select("text").withColumns(join_key)
    with scratch_table(_find_candidate_segments(texts, window)) as segments:
        sharded_df = assign_shards(
            segments, "owner", "n_words", "stretch", partition_words
        )
        joined_df, struct_column = join_as_struct(
            docs, join_key, _find_repeated_spans(sharded_df, window)
        )
    joined_df = joined_df.withColumn(
        struct_column, F.struct("text", F.col(struct_column)["spans"].alias("spans"))
    )
    ddl = f"n_words long, n_removed long, word_spans {SPANS_TYPE}, spans {SPANS_TYPE}, kept_text string"
    return append_kernel_columns(
        joined_df, _remove_spans_from_batch, ddl, struct_column
    ).drop(struct_column)


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the text of each run of windows with repeated anchors, and its shard key ``owner``.

    ``owner`` is the lowest hash of any text with the anchor, so a copied passage stays in one run.
    """
    ddl = "text_key binary, anchor long, first int, after int, times int"
    with scratch_table(
        flat_map_batches(texts, partial(_compute_anchors, window), ddl)
    ) as anchors:
        runs = materialize(_find_repeated_runs(anchors))
    ddl = "text_key binary, owner int, first long, n_words long, text binary"
    segments = flat_map_batches(
        lookup_join(texts, runs, "text_key", "inner"),
        partial(_extract_segments, window),
        ddl,
    )
    return segments.withColumn("stretch", F.monotonically_increasing_id())


def _find_repeated_runs(anchors: DataFrame) -> DataFrame:
    """Return each text's runs as flattened (start window, exclusive end, shard key) triples."""
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("times").alias("total"), F.min(F.hash("text_key")).alias("owner"))
        .filter("total > 1")
    )
    starts = F.collect_set("first")
    ends = F.collect_set("after")
    return (
        salted_join(anchors, repeated_anchors, ["anchor"], "inner", counted_by="total")
        .groupBy("text_key", "owner")
        .agg(
            F.sort_array(F.array_except(starts, ends)).alias("first"),
            F.sort_array(F.array_except(ends, starts)).alias("after"),
        )
        .select("text_key", "owner", F.inline(F.arrays_zip("first", "after")))
        .groupBy("text_key")
        .agg(
            F.flatten(F.collect_list(F.array("first", "after", "owner"))).alias("runs")
        )
    )


def _find_repeated_spans(segments: DataFrame, window: int) -> DataFrame:
    combined_df = segments.unionByName(
        _select_search_patterns(segments, window), allowMissingColumns=True
    )
    ddl = "text_key binary, start long, end long"
    matches = apply_per_group(
        combined_df, _PARTITION_KEYS, partial(_locate_patterns, window), ddl
    )
    return matches.groupBy("text_key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _select_search_patterns(segments: DataFrame, window: int) -> DataFrame:
    """Return one position (``place``) for each window that a partition's automaton must match."""
    ddl = (
        "shard long, part long, place long, hash long,"
        " times long, offset long, context long, ragged boolean"
    )
    partial_counts = apply_per_group(
        segments, _PARTITION_KEYS, partial(_count_windows, window), ddl
    )
    # A window has at most one row per partition, regardless of how often it occurs.
    by_hash = Window.partitionBy("shard", "hash")
    context_differs = F.min("context").over(by_hash) != F.max("context").over(by_hash)
    is_boundary = F.max("ragged").over(by_hash) | context_differs
    is_pattern = _is_search_pattern(
        F.sum("times").over(by_hash), is_boundary, F.min("offset").over(by_hash), window
    )
    return (
        partial_counts.withColumn("chosen", is_pattern)
        .filter("chosen")
        .select(*_PARTITION_KEYS, "place")
    )


def _is_search_pattern(count, is_boundary, min_offset, window: int):
    """Flag a subset of windows that covers all duplicates. Accepts arrays or Spark columns.

    A window is a boundary (``ragged``) if its occurrences differ in the preceding or following
    word, or one is at either end of a segment. Every run of duplicate windows starts and ends with
    a boundary. In between, all occurrences advance together, so their minimum offset selects one
    window per window length.
    """
    return (count > 1) & (is_boundary | (min_offset % window == 0))


def _compute_anchors(window: int, batch: pa.RecordBatch) -> list:
    """Return each run of windows sharing an anchor, with the anchor's occurrence count in it."""
    words = Words(batch["text"])
    ngram_size = window // 3 + 1
    ngram_hashes = hash_ngrams(words.hashes(), ngram_size)
    ngrams_per_window = window - ngram_size + 1
    min_hashes, n_covered = ngram_hashes, 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        min_hashes = np.minimum(min_hashes, np.roll(min_hashes, -step))
        n_covered = n_covered + step
    positions, _ = words.windows(window)
    run_offsets = find_run_offsets(
        min_hashes.take(positions), words.owners().take(positions)
    )
    starts = positions[run_offsets[:-1]]
    lengths = np.diff(run_offsets)
    text_indices = words.owners(starts)
    anchors = min_hashes[starts]
    n_ngrams = lengths + ngrams_per_window - 1
    counts = sums(
        ngram_hashes.take(concat_ranges(starts, n_ngrams)) == anchors.repeat(n_ngrams),
        lengths_to_offsets(n_ngrams),
    )
    starts = starts - words.bounds[text_indices]
    return [
        batch["text_key"].take(text_indices),
        anchors.view(np.int64),
        starts,
        starts + lengths,
        counts,
    ]


def _extract_segments(window: int, batch: pa.RecordBatch) -> list:
    words = Words(batch["text"])
    starts, ends, shard_keys = batch["runs"].flatten().to_numpy().reshape(-1, 3).T
    n_segments = (ends - starts - 1) // _SEGMENT_WINDOWS + 1
    run_indices = np.repeat(np.arange(len(n_segments)), n_segments)
    starts = (
        starts[run_indices]
        + concat_ranges(np.zeros_like(n_segments), n_segments) * _SEGMENT_WINDOWS
    )
    lengths = np.minimum(ends[run_indices] - starts, _SEGMENT_WINDOWS) + window - 1
    text_indices = pc.list_parent_indices(batch["runs"]).to_numpy()[3 * run_indices]
    positions = words.bounds[text_indices] + starts
    byte_ranges = zip(words.starts[positions], words.ends[positions + lengths - 1])
    texts = [words.texts.data[start:end].tobytes() for start, end in byte_ranges]
    return [
        batch["text_key"].take(text_indices),
        shard_keys[run_indices],
        starts,
        lengths,
        texts,
    ]


def _count_windows(window: int, part: pa.Table) -> list:
    part = part.sort_by("stretch")
    words = Words(part["text"])
    word_hashes, (positions, bounds) = words.hashes(), words.windows(window)
    is_segment_edge = np.zeros(len(words), bool)
    is_segment_edge[positions[bounds[:-1]]] = is_segment_edge[
        positions[bounds[1:] - 1]
    ] = True
    contexts = np.roll(word_hashes, 1) * GOLDEN_GAMMA + np.roll(word_hashes, -window)
    offsets = concat_ranges(part["first"].to_numpy(), words.counts)
    window_hashes = hash_ngrams(word_hashes, window)

    positions = positions.take(np.argsort(window_hashes.take(positions)))
    bounds = find_run_offsets(window_hashes.take(positions))
    representatives, counts = positions.take(bounds[:-1]), np.diff(bounds)
    boundary_mask = is_segment_edge.take(positions) | (
        contexts.take(positions) != contexts.take(representatives).repeat(counts)
    )
    is_boundary = sums(boundary_mask, bounds) > 0
    min_offsets = np.minimum.reduceat(offsets.take(positions), bounds[:-1])
    # Counts for a single-partition shard are final, so only its search patterns need to be emitted.
    should_emit = _is_search_pattern(counts, is_boundary, min_offsets, window) | (
        part["parts"][0].as_py() > 1
    )
    representatives = representatives[should_emit]
    return [
        *(pa.repeat(part[name][0], len(representatives)) for name in _PARTITION_KEYS),
        representatives,
        window_hashes[representatives].view(np.int64),
        counts[should_emit],
        min_offsets[should_emit],
        contexts[representatives].view(np.int64),
        is_boundary[should_emit],
    ]


def _locate_patterns(window: int, rows: pa.Table) -> list:
    """Find a partition's patterns in its segments with Aho-Corasick. ``rows`` contains both."""
    positions = rows["place"].drop_null().to_numpy()
    if not len(positions):
        return [[], [], []]
    segments = rows.filter(rows["place"].is_null()).sort_by("stretch")
    words = Words(segments["text"])
    stream = (
        words.symbols().astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for start in (positions + words.owners(positions)).tolist():
        automaton.add_word(stream[start : start + window])
    automaton.make_automaton()
    ends = (
        words.places_of_symbols(
            np.fromiter((end for end, _ in automaton.iter(stream)), int)
        )
        + 1
    )
    starts, ends, segment_indices = merge_spans(words, ends - window, ends)
    shift = (segments["first"].to_numpy() - words.bounds[:-1])[segment_indices]
    return [segments["text_key"].take(segment_indices), starts + shift, ends + shift]


def _remove_spans_from_batch(batch: pa.StructArray) -> list:
    words = Words(batch.field("text"))
    starts, ends = flatten_spans(words, batch.field("spans"))
    keep_mask = np.ones(len(words), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    kept_words = build_list_array(
        words.vocabulary.take(words.ids[keep_mask]),
        words.owners()[keep_mask],
        len(batch),
    )
    kept_text = pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary()))
    return [words.counts, *describe_spans(words, starts, ends), kept_text]
