"""A byte-level BPE tokenizer, vectorized over batches of texts or words."""

from __future__ import annotations

import heapq
import re
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from quarterbook.llm.arrays import (
    build_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from quarterbook.llm.words import Texts, dictionary_encode_slices

# Contraction suffixes that form a single word with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Words up to this many bytes are merged in a vectorized batch; longer ones are merged individually.
SHORT_WORD_LENGTH = 48

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_NO_MERGE = np.iinfo(np.int32).max
_NO_SYMBOL = -1
_BLANK, _APOSTROPHE = b" '"


class ByteBpe:
    """A byte-level BPE tokenizer built from a ``tokenizers`` spec, without truncation or padding."""

    def __init__(self, spec: dict) -> None:
        vocabulary = spec["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        self.added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {token_id: text for text, token_id in self.added.items()}
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._byte_ids = np.array([vocabulary[char] for char in char_to_byte])

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        pairs = [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        self._merged = np.array([vocabulary[left + right] for left, right in merges])
        self._rank_of = dict(zip(pairs, count()))
        sorted_pair_ranks = sorted(
            {**self._rank_of, np.iinfo(np.int64).max: _NO_MERGE}.items()
        )
        self._pairs, self._ranks = np.array(sorted_pair_ranks).T.copy()
        self._classes: dict[int, int] = {}

    def split(self, column: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Pre-tokenize texts, returning dictionary indices, distinct words and per-text offsets.

        A word is a run of letters, digits or other symbols with an optional leading space, a run
        of whitespace, a contraction, or an added token.
        """
        texts = Texts(column)
        data, classes = texts.data, self._kinds(texts)
        added_starts, added_ends = self._added_tokens(texts)
        forced_split = np.zeros(len(data) + 3, bool)
        forced_split[texts.bounds] = forced_split[added_starts] = forced_split[
            added_ends
        ] = True

        is_start = forced_split.copy()
        is_start[1 : len(data)] |= (classes[1:] != classes[:-1]) & (data[:-1] != _BLANK)
        # Split the last whitespace character before a word from its run. It may be multi-byte.
        last_spaces = np.flatnonzero(
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~forced_split[1:-3]
        )
        while (is_continuation := data.take(last_spaces) & 0xC0 == 0x80).any():
            last_spaces -= is_continuation
        is_start[last_spaces] = True
        apostrophes = np.flatnonzero(data == _APOSTROPHE)
        apostrophes = apostrophes[is_start[apostrophes]]
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                is_match = data.take(matches + offset, mode="clip") == byte
                matches = matches[is_match & ~forced_split[matches + offset]]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        is_start[concat_ranges(added_starts + 1, added_ends - added_starts - 1)] = False

        offsets = np.flatnonzero(is_start)
        return *dictionary_encode_slices(
            data, offsets[:-1], offsets[1:]
        ), offsets.searchsorted(texts.bounds)

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token ids, applying BPE merges lowest rank and leftmost first."""
        is_added = pc.is_in(words, pa.array(self.added, words.type))
        use_scalar = pc.or_(
            is_added, pc.greater(pc.binary_length(words), SHORT_WORD_LENGTH)
        )
        batch_ids = self._merge_together(Texts(words.filter(pc.invert(use_scalar))))
        scalar_ids = pa.array(
            map(self._merge_one, words.filter(use_scalar).to_pylist()), batch_ids.type
        )
        return interleave_by_mask(
            batch_ids, scalar_ids, use_scalar.to_numpy(zero_copy_only=False)
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode ids to text. Null or unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(self._spellings))
        tokens = Texts(self._spellings.take(pa.array(ids, mask=is_unknown)))
        lengths = pc.list_value_length(id_lists).fill_null(0)
        offsets = [0, *tokens.bounds[np.cumsum(lengths)]]
        return [str(tokens.data[a:b], "utf-8", "replace") for a, b in pairwise(offsets)]

    def _kinds(self, texts: Texts) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        byte_classes = texts.translated(
            bytes(map(self._class_of, range(128))).ljust(256)
        ).copy()
        non_ascii = np.flatnonzero(texts.data >= 0x80)
        non_ascii_bytes = texts.data[non_ascii]
        code_points = np.frombuffer(
            str(non_ascii_bytes, "utf-8").encode("utf-32-le"), "<u4"
        )
        distinct, inverse = np.unique(code_points, return_inverse=True)
        classes = np.fromiter(map(self._class_of, distinct.tolist()), np.uint8)
        byte_classes[non_ascii] = classes[inverse][
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
        return byte_classes

    def _class_of(self, code_point: int) -> int:
        """Classify a code point via ``tokenizers``, whose Unicode tables may differ from Python's."""
        if code_point not in self._classes:
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
            matches = (
                kind
                for kind, sample in samples.items()
                if len(pre_tokenize(sample + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _SPACE)
        return self._classes[code_point]

    def _added_tokens(self, texts: Texts) -> np.ndarray:
        spans = []
        if self.added:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self.added, key=len)[::-1]))
            )
            for bounds in pairwise(texts.bounds.tolist()):
                spans += [
                    match.span() for match in pattern.finditer(texts.data, *bounds)
                ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _pair_ranks(
        self, ids: np.ndarray, word_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return each adjacent pair's merge rank, or ``_NO_MERGE`` if none applies within a word."""
        pairs = ids[positions] << 32 | ids[positions + 1]
        pair_indices = self._pairs.searchsorted(pairs)
        can_merge = (self._pairs[pair_indices] == pairs) & (
            word_indices[positions] == word_indices[positions + 1]
        )
        return np.where(can_merge, self._ranks[pair_indices], _NO_MERGE)

    def _merge_together(self, words: Texts) -> pa.ListArray:
        """Encode a batch of words, applying one merge per unfinished word in each pass."""
        # Append a sentinel that belongs to no word, so every real symbol has a right neighbour.
        ids = np.append(self._byte_ids[words.data], 0)
        word_indices = np.append(offsets_to_parent_indices(words.bounds), len(words))
        ranks = self._pair_ranks(ids, word_indices, np.arange(len(ids) - 1))
        finished = [np.zeros((2, 0), np.int64)]
        while len(ranks):
            offsets = find_run_offsets(word_indices[:-1])
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> 32 != _NO_MERGE
            is_active = np.append(has_merge.repeat(np.diff(offsets)), True)
            positions = best[has_merge] % 2**32
            finished.append(np.array([word_indices[~is_active], ids[~is_active]]))
            ids[positions] = self._merged[ranks[positions]]
            ranks[positions] = ranks[positions - 1] = -1
            is_active[positions + 1] = False
            active = np.flatnonzero(is_active)
            ids = ids.take(active)
            word_indices = word_indices.take(active)
            ranks = ranks.take(active[:-1])
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._pair_ranks(ids, word_indices, stale)
        word_indices, ids = np.concatenate(finished, axis=1)
        order = np.argsort(word_indices, kind="stable")
        return build_list_array(
            ids[order].astype(np.int32), word_indices[order], len(words)
        )

    def _merge_one(self, word: bytes) -> list[int]:
        """Encode one word using a heap and a linked list, so megabyte-long words take O(n log n).

        The list is array-backed. Each heap entry packs the rank and position into one integer.
        """
        if word in self.added:
            return [self.added[word]]
        symbols = np.full(len(word) + 2, _NO_SYMBOL, np.int32)
        symbols[1:-1] = self._byte_ids[np.frombuffer(word, np.uint8)]
        positions = np.arange(len(symbols), dtype=np.int32)
        ids, prev_pos, next_pos = map(
            memoryview, (symbols, positions - 1, positions + 1)
        )

        def get_rank(pos: int) -> int | None:
            return self._rank_of.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = [
            rank << 32 | i
            for i in range(1, len(word))
            if (rank := get_rank(i)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 2**32)
            if get_rank(pos) == rank:
                removed = next_pos[pos]
                ids[pos], ids[removed] = self._merged[rank], _NO_SYMBOL
                next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
                for neighbour in (prev_pos[pos], pos):
                    if (rank := get_rank(neighbour)) is not None:
                        heapq.heappush(heap, rank << 32 | neighbour)
        return symbols[symbols != _NO_SYMBOL].tolist()


def interleave_by_mask(first: pa.Array, second: pa.Array, mask: np.ndarray) -> pa.Array:
    """Recombine two arrays split by ``mask``, taking from ``second`` where it is true."""
    true_counts = np.cumsum(mask)
    indices = np.where(
        mask, len(first) + true_counts - 1, np.arange(len(true_counts)) - true_counts
    )
    return pa.concat_arrays([first, second]).take(indices)


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Space and non-printable bytes use U+0100 onwards."""
    placeholders = map(chr, count(256))
    is_visible = [chr(byte).isprintable() and byte != _BLANK for byte in range(256)]
    return {
        chr(byte) if is_visible[byte] else next(placeholders): byte
        for byte in range(256)
    }


def is_supported(spec: dict) -> bool:
    """Return whether the spec has no options that would make its ids differ from ``ByteBpe``'s."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not spec.get("normalizer")
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )
