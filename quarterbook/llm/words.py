"""Flat byte and word arrays for vectorized processing of text batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from quarterbook.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
FIRST_SYMBOL = 2

_ASCII_NON_ALPHANUMERIC = "".join(c for c in map(chr, range(128)) if not c.isalnum())
_SPACE_BYTE = ord(" ")


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    table = bytes(
        _SPACE_BYTE if chr(byte) in separators else byte for byte in range(256)
    )
    return table.lower() if lower_case else table


# Byte translation tables that map word separators to spaces. Lowercasing applies only to A-Z.
CASE_SENSITIVE = _build_translation_table(WHITE_SPACE, lower_case=False)
LOWER_CASED = _build_translation_table(WHITE_SPACE, lower_case=True)
LOWER_CASED_NO_PUNCTUATION = _build_translation_table(
    _ASCII_NON_ALPHANUMERIC, lower_case=True
)


class Texts:
    """Texts stored in one UTF-8 byte array. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def translated(self, table: bytes) -> np.ndarray:
        """Return the bytes mapped through the translation ``table``."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def code_points(self, offsets: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within each text."""
        if not len(offsets):
            return offsets
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.bounds[text_indices]
        return (
            offsets
            - starts
            - (
                continuation_offsets.searchsorted(offsets)
                - continuation_offsets.searchsorted(starts)
            )
        )


class Words:
    """Dictionary-encoded words of a batch. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    Word ``j`` is ``vocabulary[ids[j]]`` and is located at ``texts.data[starts[j]:ends[j]]``.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        translation_table: bytes = CASE_SENSITIVE,
    ) -> None:
        self.texts = Texts(texts)
        normalized = self.texts.translated(translation_table)
        self.starts, self.ends = word_offsets(
            normalized != _SPACE_BYTE, self.texts.bounds
        )
        self.bounds = self.starts.searchsorted(self.texts.bounds)
        self.counts = np.diff(self.bounds)
        self.ids, self.vocabulary = dictionary_encode_slices(
            normalized, self.starts, self.ends
        )

    def __len__(self) -> int:
        return len(self.ids)

    def owners(self, positions: np.ndarray | None = None) -> np.ndarray:
        """Return the text index of every word, or only of the words at ``positions``."""
        if positions is None:
            return offsets_to_parent_indices(self.bounds)
        return self.bounds.searchsorted(positions, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike ``ids``, hashes are stable across batches."""
        digests = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(self.vocabulary)).take(self.ids)

    def symbols(self) -> np.ndarray:
        """Return ``ids`` offset by ``FIRST_SYMBOL``, with a lower separator id after each text."""
        return np.insert(self.ids + FIRST_SYMBOL, self.bounds[1:], FIRST_SYMBOL - 1)

    def places_of_symbols(self, positions: np.ndarray) -> np.ndarray:
        """Convert positions in ``symbols()`` to word indices."""
        separators = self.bounds[1:] + np.arange(len(self.counts))
        return positions - separators.searchsorted(positions)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts of all ``size``-word sliding windows in each text, and per-text offsets."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)


def word_offsets(
    is_word_byte: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of word bytes, splitting runs at ``bounds``."""
    word_after = np.append(is_word_byte, False)
    word_before = np.insert(is_word_byte, 0, False)
    is_mid_word = word_after & word_before
    is_mid_word[bounds] = False
    return np.flatnonzero(word_after ^ is_mid_word), np.flatnonzero(
        word_before ^ is_mid_word
    )


def pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the byte slices for the given ranges, which must be sorted and non-overlapping."""
    offsets = np.zeros(2 * len(starts) + 1, np.int64)
    offsets[1::2], offsets[2::2] = starts, ends
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    with_gaps = pa.Array.from_buffers(pa.large_binary(), 2 * len(starts), buffers)
    return with_gaps.take(np.arange(1, len(offsets), 2))


def dictionary_encode_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the byte slices and return the indices and distinct values."""
    encoded = pieces(data, starts, ends).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each word, ignoring text boundaries."""
    if size == 1:
        return hashes
    half_hashes = hash_ngrams(hashes, (size + 1) // 2)
    return mix64(half_hashes * GOLDEN_GAMMA + np.roll(half_hashes, -(size // 2)))
