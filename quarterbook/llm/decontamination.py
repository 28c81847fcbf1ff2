"""Detect benchmark contamination in training texts, using one FM-index per corpus shard.

A shard is a few megabytes of the rows a task already reads, so indexing needs no shuffle.
Benchmark n-grams are sent to the shards in size-based blocks. With multiple blocks, only the hits
from earlier blocks are materialized, then joined to the texts before searching the last block.
That join shuffles the corpus once if the hits are too large to broadcast.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.arrays import build_list_array, concat_ranges
from quarterbook.llm.batches import (
    append_kernel_columns,
    append_results,
    join_as_struct,
    fingerprint,
    require,
    text_or_empty,
)
from quarterbook.llm.fm_index import FmIndex
from quarterbook.llm.spans import SPANS_TYPE, describe_spans, flatten_spans
from quarterbook.llm.words import FIRST_SYMBOL, LOWER_CASED_NO_PUNCTUATION, Words
from quarterbook.operators.relational import get_unique_column_name
from quarterbook.session import materialize, get_materialized_size

_RESULT_SCHEMA = f"n_words long, n_hit long, word_spans {SPANS_TYPE}, spans {SPANS_TYPE}, item_ids array<string>"

# Result columns accumulated across benchmark blocks, and their types.
_HIT_COLUMN_TYPES = {"word_spans": SPANS_TYPE, "item_ids": "array<string>"}


class BenchmarkNgrams:
    """The distinct n-grams of a benchmark block. N-gram ``i`` spans words ``starts[i]:ends[i]``.

    ``holders[i]`` lists the items that contain it, as indices into ``item_ids``.
    """

    def __init__(self, block: pa.Table, window: int) -> None:
        words = Words(block["text"], LOWER_CASED_NO_PUNCTUATION)
        lengths = np.minimum(words.counts, window)
        ngram_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        items = np.arange(len(block)).repeat(ngram_counts)
        starts = concat_ranges(words.bounds[:-1], ngram_counts)
        offsets = np.arange(window)
        ngrams = words.ids.take(starts[:, None] + offsets, mode="clip")
        ngrams[offsets >= lengths[items, None]] = -1
        ngram_bytes = ngrams.view(f"V{ngrams.itemsize * window}")[:, 0]
        _, first_indices, ngram_ids = np.unique(
            ngram_bytes, return_index=True, return_inverse=True
        )
        pairs = np.unique(ngram_ids << 32 | items)
        self.ids = words.ids
        self.vocabulary = words.vocabulary
        self.starts = starts[first_indices]
        self.ends = starts[first_indices] + lengths[items[first_indices]]
        self.holders = build_list_array(pairs % 2**32, pairs >> 32, len(first_indices))
        self.item_ids = block["item_id"].combine_chunks()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 4 << 20
) -> DataFrame:
    """Append columns describing each text's overlap with a benchmark (``item_id``, ``text``).

    Words are also split on ASCII punctuation, and A-Z are lowercased. A word is a hit if it is part
    of a match with ``window`` consecutive words of an item, or with all of a shorter item. Adds
    ``n_words``, ``n_hit``, the merged spans to remove in words (``word_spans``) and in code points
    (``spans``), the distinct ``item_ids`` as sorted strings, and ``contaminated``. The corpus is
    scanned once per ``block_bytes`` of benchmark data and is never materialized.

    Null and empty texts in either input have no words, and long texts are not truncated. Items
    that share an id count once; an item with a null id produces hits but is not listed. Each row is
    searched independently, regardless of its other columns. An empty benchmark produces no hits.
    """
    require(
        window >= 1 and block_bytes >= 1,
        "The window and the block size must be positive.",
    )
    *earlier_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    if earlier_blocks:
        key = {"text_key": fingerprint(text_or_empty())}
        joined_df, hits_col = join_as_struct(
            docs, key, _materialize_hits(docs, key, earlier_blocks, window)
        )
        result_df = _search_block(joined_df, last_block, window, F.col(hits_col)).drop(
            hits_col
        )
    else:
        result_df = _search_block(docs, last_block, window)
    item_ids = F.array_sort(F.array_distinct(F.array_compact("item_ids")))
    return append_results(
        result_df.withColumn("item_ids", item_ids), {"contaminated": F.col("n_hit") > 0}
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = materialize(
        benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    )
    num_blocks = get_materialized_size(items).bytes // block_bytes + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), num_blocks)
    return [items.filter(block_id == i) for i in range(num_blocks)]


def _materialize_hits(
    docs: DataFrame, key: dict[str, Column], blocks: list[DataFrame], window: int
) -> DataFrame:
    """Materialize each block's deduplicated hits and aggregate to one row per matched text."""

    def materialize_block_hits(block: DataFrame) -> DataFrame:
        hits_df = _search_block(docs.select("text"), block, window).filter("n_hit > 0")
        return materialize(
            hits_df.withColumns(key).select(*key, *_HIT_COLUMN_TYPES).distinct()
        )

    agg_exprs = (
        F.flatten(F.collect_list(name)).alias(name) for name in _HIT_COLUMN_TYPES
    )
    return (
        reduce(DataFrame.union, map(materialize_block_hits, blocks))
        .groupBy(*key)
        .agg(*agg_exprs)
    )


def _search_block(
    docs: DataFrame, block: DataFrame, window: int, known: Column | None = None
) -> DataFrame:
    """Append the results for one block, merged with any previous hits in ``known``."""
    prior_hits = {
        name: F.array().cast(data_type) for name, data_type in _HIT_COLUMN_TYPES.items()
    }
    if known is not None:
        prior_hits = {
            name: F.coalesce(known[name], empty) for name, empty in prior_hits.items()
        }
    state_col = get_unique_column_name("_state", docs)
    fields = F.struct(
        "text", *(value.alias(name) for name, value in prior_hits.items())
    )
    kernel = partial(_search_shard, BenchmarkNgrams(block.toArrow(), window))
    return append_kernel_columns(
        docs.withColumn(state_col, fields), kernel, _RESULT_SCHEMA, state_col
    ).drop(state_col)


def _search_shard(ngrams: BenchmarkNgrams, shard: pa.StructArray) -> list:
    words = Words(shard.field("text"), LOWER_CASED_NO_PUNCTUATION)
    matched_ids, starts = _find_ngram_occurrences(words, ngrams)
    ends = starts + ngrams.ends[matched_ids] - ngrams.starts[matched_ids]

    text_indices, ngram_ids = np.divmod(
        np.unique(words.owners(starts) << 32 | matched_ids), 2**32
    )
    items = ngrams.holders.take(ngram_ids)
    text_indices = text_indices.repeat(pc.list_value_length(items))
    text_indices, items = np.divmod(
        np.unique(text_indices << 32 | items.flatten().to_numpy()), 2**32
    )
    new_item_ids = build_list_array(
        ngrams.item_ids.take(items), text_indices, len(shard)
    )
    item_ids = map(
        list.__add__, shard.field("item_ids").to_pylist(), new_item_ids.to_pylist()
    )

    hit_spans = np.append(
        [starts, ends], flatten_spans(words, shard.field("word_spans")), axis=1
    )
    return [words.counts, *describe_spans(words, *hit_spans), list(item_ids)]


def _find_ngram_occurrences(
    words: Words, ngrams: BenchmarkNgrams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram id and starting word index of every match in the shard."""
    word_ids = (
        pc.index_in(ngrams.vocabulary, words.vocabulary)
        .fill_null(-1)
        .to_numpy()[ngrams.ids]
    )
    unknown_cumsum = np.insert(np.cumsum(word_ids < 0), 0, 0)
    candidates = np.flatnonzero(
        unknown_cumsum[ngrams.starts] == unknown_cumsum[ngrams.ends]
    )

    index = FmIndex(words.symbols())
    starts = ngrams.starts[candidates]
    ends = ngrams.ends[candidates]
    row_starts, row_ends = index.search(word_ids + FIRST_SYMBOL, starts, ends)
    positions = index.locate(concat_ranges(row_starts, row_ends - row_starts))
    return np.repeat(candidates, row_ends - row_starts), words.places_of_symbols(
        positions
    )
