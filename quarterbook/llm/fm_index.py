"""An FM-index over the word ids of one shard, with batched phrase queries.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet
tree uses the pointerless layout of Claude and Navarro, "The Wavelet Matrix" (2012).
"""

from __future__ import annotations

import numpy as np

from quarterbook.llm.arrays import lengths_to_offsets, find_run_offsets

_ONE = np.uint64(1)


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        words = self._words[positions >> 6]
        mask = _ONE << (positions & 63).astype(np.uint64)
        ranks = self._ones_before[positions >> 6] + np.bitwise_count(
            words & (mask - _ONE)
        )
        return words & mask != 0, ranks


class WaveletTree:
    """A wavelet tree with one bit vector per symbol bit, LSB first so the leaves are sorted."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each symbol's count before its position plus the total count of smaller symbols.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bits in enumerate(self._levels):
            stored_bits, ranks = bits.at(positions)
            branch_bits = stored_bits if symbols is None else symbols >> level & 1
            positions = np.where(branch_bits, bits.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """An FM-index over positive integers that samples every ``sample_rate``-th position.

    Rows correspond to the sorted suffixes of the sequence.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self._rows = len(text)
        self._preceding = WaveletTree(text.take(suffixes - 1))
        self._sampled = RankBitVector(is_sampled)
        self._positions = suffixes.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Find the half-open row range of each phrase ``symbols[start:end]`` by backward search.

        Every symbol in a phrase must occur in the indexed sequence.
        """
        rows = np.tile([[0], [self._rows]], len(starts))
        active, step = np.arange(len(starts)), 0
        while len(active):
            step += 1
            rows[:, active] = self._preceding.rank(
                rows[:, active], symbols[ends[active] - step]
            )
            active = active[
                (rows[0, active] < rows[1, active])
                & (ends[active] - step > starts[active])
            ]
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix position by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        active, steps = np.arange(len(rows)), 0
        while len(active):
            done, sample_indices = self._sampled.at(rows)
            positions[active[done]] = self._positions[sample_indices[done]] + steps
            active = active[~done]
            rows = self._preceding.rank(rows[~done])
            steps = steps + 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The text must end in a unique 0 sentinel.

    Each pass sorts only the suffixes that are still tied.
    """
    suffixes = np.arange(len(text))
    ranks = text.astype(np.int64)
    base = max(len(text), ranks.max() + 1)
    tied, prefix_length = np.arange(len(text)), 1
    while len(tied):
        starts = suffixes.take(tied)
        keys = ranks.take(starts) * base + ranks.take(
            starts + prefix_length, mode="clip"
        )
        order = np.argsort(keys)
        suffixes[tied] = starts = starts.take(order)
        offsets = find_run_offsets(keys.take(order))
        run_lengths = np.diff(offsets)
        ranks[starts] = np.repeat(tied.take(offsets[:-1]), run_lengths)
        tied = tied.compress(np.repeat(run_lengths > 1, run_lengths))
        prefix_length = 2 * prefix_length
    return suffixes
