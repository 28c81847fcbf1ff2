"""Patience alignment of two word sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence, template: Sequence) -> list[Pair]:
    """Return the (text index, template index) pairs of aligned words in ascending order.

    Words that occur exactly once in each sequence are candidate anchors, and their longest common
    subsequence is kept. The gaps between anchors are aligned the same way, since more words are
    unique within a gap. A gap with no unique shared words falls back to a matching first or last
    word, then to its rarest shared word.
    """
    pairs = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        lower, upper = gaps.pop()
        left, right = text[lower[0] + 1 : upper[0]], template[lower[1] + 1 : upper[1]]
        anchors = [
            (lower[0] + 1 + i, lower[1] + 1 + j) for i, j in _find_anchors(left, right)
        ]
        pairs += anchors
        if anchors:
            intervals = pairwise([lower, *anchors, upper])
            gaps += [
                (a, b) for a, b in intervals if b[0] - a[0] > 1 and b[1] - a[1] > 1
            ]
    return sorted(pairs)


def longest_increasing(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest increasing subsequence by second element, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(left: Sequence, right: Sequence) -> list[Pair]:
    left_counts = Counter(left)
    right_counts = Counter(right)
    right_positions = {word: position for position, word in enumerate(right)}
    unique_pairs = [
        (i, right_positions[w])
        for i, w in enumerate(left)
        if left_counts[w] == right_counts.get(w) == 1
    ]
    if unique_pairs:
        return longest_increasing(unique_pairs)
    shared_words = [word for word in right_counts if word in left_counts]
    if not shared_words:
        return []
    if left[0] == right[0]:
        return [(0, 0)]
    if left[-1] == right[-1]:
        return [(len(left) - 1, len(right) - 1)]
    rarest = min(shared_words, key=lambda word: left_counts[word] * right_counts[word])
    return [(left.index(rarest), right.index(rarest))]
