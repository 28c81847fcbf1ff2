"""A minimal acyclic transducer from words to token ids, stored in a flat, memory-mappable format.

Ids are emitted on the earliest arc that determines them, so words with a common suffix can share
states (Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential
Transducers", 2000).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, groupby, takewhile

import numpy as np
import pyarrow as pa

from quarterbook.llm.arrays import lengths_to_offsets, build_list_array, concat_ranges
from quarterbook.llm.words import Texts

# Label of the end-of-word arc. This byte never occurs in valid UTF-8.
_END_LABEL = 0xFF

_ONE = np.uint32(1)


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize a transducer that maps exactly the given words to their token ids."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        words: list[tuple[bytes, tuple]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(words, lambda entry: entry[0][depth]):
            branch = list(group)
            output = _common_prefix([ids[num_emitted:] for _, ids in branch])
            target = (
                0
                if label == _END_LABEL
                else build_state(branch, depth + 1, num_emitted + len(output))
            )
            arcs.append((label, output, target))
        return states.setdefault(tuple(arcs), len(states))

    build_state(
        sorted(
            (word + bytes([_END_LABEL]), tuple(ids)) for word, ids in entries.items()
        ),
        0,
        0,
    )

    bit_indices = np.fromiter(
        (n * 256 + arc[0] for n, arcs in enumerate(states) for arc in arcs), int
    )
    labels = np.zeros(len(states) * 8, np.uint32)
    np.bitwise_or.at(
        labels, bit_indices >> 5, _ONE << (bit_indices & 31).astype(np.uint32)
    )
    outputs = [output for _, output, _ in chain.from_iterable(states)]
    sections = [
        labels,
        lengths_to_offsets(np.bitwise_count(labels)),
        [target for _, _, target in chain.from_iterable(states)],
        lengths_to_offsets(np.fromiter(map(len, outputs), int)),
        list(chain.from_iterable(outputs)),
    ]
    header = [len(sections), *map(len, sections)]
    return b"".join(
        np.asarray(section, "<u4").tobytes() for section in (header, *sections)
    )


class Lexicon:
    """A compiled transducer, memory-mapped so that all workers on a machine share one copy.

    Each state is a 256-bit label bitmap. An arc's index is the number of set bits before its own.
    """

    def __init__(self, path: str) -> None:
        data = np.asarray(np.memmap(path, "<u4", "r"))
        sizes, body = np.split(data[1:], [data[0]])
        sections = np.split(body, np.cumsum(sizes)[:-1])
        (
            self._labels,
            self._arcs_before,
            self._targets,
            self._output_bounds,
            self._ids,
        ) = sections
        self.states = len(self._labels) // 8

    def look_up(self, column: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found and their token ids, using a vectorized traversal."""
        words = Texts(column)
        data = np.insert(words.data, words.bounds[1:], _END_LABEL)
        word_indices = np.arange(len(words))
        positions = words.bounds[:-1] + word_indices
        states = np.full(len(words), self.states - 1)
        found = np.zeros(len(words), bool)
        transitions = [np.zeros((2, 0), np.int64)]
        while len(word_indices):
            label = data.take(positions)
            bitmap_indices = states * 8 + (label >> 5)
            mask = _ONE << (label & 31)
            bitmaps = self._labels.take(bitmap_indices)
            arcs = self._arcs_before.take(bitmap_indices) + np.bitwise_count(
                bitmaps & (mask - _ONE)
            )
            transitions.append(np.array([word_indices, arcs]))
            has_arc = bitmaps & mask != 0
            is_end = label == _END_LABEL
            found[word_indices[has_arc & is_end]] = True
            active = np.flatnonzero(has_arc & ~is_end)
            word_indices = word_indices[active]
            positions = positions[active] + 1
            states = self._targets.take(arcs[active])

        word_indices, arcs = np.concatenate(transitions, axis=1)
        word_indices, arcs = (
            word_indices[found[word_indices]],
            arcs[found[word_indices]],
        )
        order = np.argsort(word_indices, kind="stable")
        word_indices = (np.cumsum(found) - 1)[word_indices[order]]
        arcs = arcs[order]
        starts = self._output_bounds[arcs].astype(np.int64)
        lengths = self._output_bounds[arcs + 1] - starts
        ids = self._ids[concat_ranges(starts, lengths)].astype(np.int32)
        return found, build_list_array(ids, word_indices.repeat(lengths), found.sum())


def _common_prefix(outputs: list[tuple]) -> tuple:
    if len(outputs) == 1:
        return outputs[0]
    pairs = zip(min(outputs), max(outputs))
    return tuple(
        token_id for token_id, _ in takewhile(lambda pair: pair[0] == pair[1], pairs)
    )
