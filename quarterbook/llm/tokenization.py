"""Byte-level BPE tokenization: lexicon lookups for frequent words, exact merges for the rest.

Spark computes word frequencies across the corpus. The most frequent words and their token ids are
compiled into one file in the shared directory, which each executor fetches once and memory-maps.
The lexicon is only a cache: token ids match the ``tokenizers`` library regardless of its contents.
"""

from __future__ import annotations

import json
import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.batches import append_kernel_columns, flat_map_batches, require
from quarterbook.llm.byte_bpe import (
    SHORT_WORD_LENGTH,
    ByteBpe,
    interleave_by_mask,
    is_supported,
)
from quarterbook.llm.lexicon import Lexicon, compile_lexicon
from quarterbook.session import materialize, new_work_folder
from quarterbook.sources.filesystem import Folder


def load_tokenizer(
    filename: str = "byte_bpe_50k.json", folder: str | None = None
) -> ByteBpe:
    """Load a tokenizer file from a local directory, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    require(bool(folder), "Name the tokenizer's folder, or set TOKENIZER_DIR.")
    spec = json.loads(Path(folder, filename).read_bytes())
    require(
        is_supported(spec), "Use a byte-level BPE without a normalizer or word affixes."
    )
    return ByteBpe(spec)


def encode_texts(
    docs: DataFrame,
    tokenizer: ByteBpe,
    lexicon_size: int = 100_000,
    round_trip: bool = False,
) -> DataFrame:
    """Append ``token_ids`` and ``n_tokens``, plus ``decoded_text`` if ``round_trip`` is set.

    No special tokens are inserted, but added tokens that appear in the text map to their ids.
    ``lexicon_size`` caps the words in the lexicon, and therefore the data collected to the driver.

    Null texts are treated as empty, and long texts are not truncated. Rows are encoded
    independently, regardless of their other columns. Empty input produces empty output.
    """
    require(lexicon_size >= 0, "The size of the lexicon cannot be negative.")
    words = find_frequent_words(docs, tokenizer, lexicon_size)
    lexicon = compile_lexicon(
        dict(zip(words.to_pylist(), tokenizer.merge(words).to_pylist()))
    )
    folder, _, filename = new_work_folder(docs.sparkSession, "lexicon").rpartition("/")
    Folder(docs.sparkSession, folder).create(filename, lexicon)
    docs.sparkSession.sparkContext.addFile(f"{folder}/{filename}")

    ddl = "token_ids array<int>, n_tokens long" + ", decoded_text string" * round_trip
    return append_kernel_columns(
        docs, partial(_encode_batch, tokenizer, filename, round_trip), ddl
    )


def decode_tokens(
    df: DataFrame, tokenizer: ByteBpe, column: str = "token_ids"
) -> DataFrame:
    """Append ``decoded_text`` by decoding each list of token ids, including added tokens.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    return append_kernel_columns(
        df, lambda ids: [tokenizer.decode(ids)], "decoded_text string", column
    )


def find_frequent_words(docs: DataFrame, tokenizer: ByteBpe, top_k: int) -> pa.Array:
    """Return the ``top_k`` most frequent words seen at least twice, breaking ties in byte order."""
    partial_counts = flat_map_batches(
        docs.select("text"), partial(_count_words, tokenizer), "word binary, times long"
    )
    word_counts = (
        partial_counts.groupBy("word")
        .agg(F.sum("times").alias("times"))
        .filter("times > 1")
    )
    word_counts = materialize(word_counts)
    # A naive top-k would send k words from every partition to a single task. There are few
    # distinct frequencies, so use their histogram to find the minimum qualifying frequency first.
    histogram = (
        word_counts.groupBy("times")
        .count()
        .orderBy(F.desc("times"))
        .limit(top_k)
        .toArrow()
    )
    remaining_slots = (
        top_k - np.cumsum(histogram["count"]) + histogram["count"].to_numpy()
    )
    min_frequency = min(
        histogram["times"].filter(remaining_slots > 0).to_pylist(), default=0
    )
    top_words = (
        word_counts.filter(F.col("times") >= min_frequency)
        .orderBy(F.desc("times"), "word")
        .limit(top_k)
    )
    return top_words.toArrow()["word"].combine_chunks()


def _count_words(tokenizer: ByteBpe, batch: pa.RecordBatch) -> list:
    word_ids, words, _ = tokenizer.split(batch["text"])
    is_short = pc.binary_length(words).to_numpy() <= SHORT_WORD_LENGTH
    return [words.filter(is_short), np.bincount(word_ids)[is_short]]


def _encode_batch(
    tokenizer: ByteBpe, lexicon_name: str, round_trip: bool, texts: pa.Array
) -> list:
    word_ids, words, text_offsets = tokenizer.split(texts)
    is_cached, cached_tokens = Lexicon(SparkFiles.get(lexicon_name)).look_up(words)
    word_tokens = interleave_by_mask(
        cached_tokens, tokenizer.merge(words.filter(~is_cached)), ~is_cached
    ).take(word_ids)
    token_ids = pa.ListArray.from_arrays(
        word_tokens.offsets.take(text_offsets), word_tokens.values
    )
    results = [token_ids, pc.list_value_length(token_ids)]
    return [*results, tokenizer.decode(token_ids)] if round_trip else results
