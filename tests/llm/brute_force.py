"""Brute-force reference implementations of the corpus operators, over (id, text) pairs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
UNPUNCTUATED_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(words: list[str], size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def find_covered_positions(words: list[str], size: int, predicate) -> set[int]:
    starts = [
        start for start, window in enumerate(windows(words, size)) if predicate(window)
    ]
    return {start + offset for start in starts for offset in range(size)}


def shingles(text: str | None, size: int) -> set[tuple]:
    words = WORD_PATTERN.findall(lowercase_ascii(text))
    return set(windows(words, min(size, len(words)))) if words else set()


def find_near_duplicates(docs, size: int, min_percent: int = 80) -> list[tuple]:
    doc_shingles = [(doc_id, shingles(text, size)) for doc_id, text in docs]
    components = {doc_id: {doc_id} for doc_id, _ in docs}
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if doc_id is not None and shingle_set
    ]
    candidates.sort(key=lambda row: len(row[1]))
    for (left_id, smaller), (right_id, larger) in combinations(candidates, 2):
        if (
            100 * len(smaller) >= min_percent * len(larger)
            and components[left_id] is not components[right_id]
        ):
            overlap = len(smaller & larger)
            if 100 * overlap >= min_percent * (len(smaller) + len(larger) - overlap):
                merged = components[left_id] | components[right_id]
                components.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingle_set), min(components[i]), i == min(components[i]))
        for i, shingle_set in doc_shingles
    ]


def quality_measures(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigram_counts = Counter(windows(words, 3))
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(
            find_covered_positions(words, 3, lambda window: trigram_counts[window] > 1)
        ),
    )


def contamination(docs, items, size: int) -> list[tuple]:
    """Return each document's id, word count, matched word count and sorted benchmark item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := UNPUNCTUATED_WORD_PATTERN.findall(lowercase_ascii(text)):
            for window in windows(words, min(size, len(words))):
                ngram_index[window].add(item_id)
    rows, sizes = [], set(map(len, ngram_index))
    for doc_id, text in docs:
        words = UNPUNCTUATED_WORD_PATTERN.findall(lowercase_ascii(text))
        matched_positions = set().union(
            *(
                find_covered_positions(words, length, ngram_index.get)
                for length in sizes
            )
        )
        matched_ids = {
            i
            for length in sizes
            for w in windows(words, length)
            for i in ngram_index.get(w, ())
        }
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return rows


def remove_duplicate_passages(docs, size: int) -> list[tuple]:
    """Return each document's id, word count, removed word count and deduplicated text."""
    doc_words = [(doc_id, WORD_PATTERN.findall(text or "")) for doc_id, text in docs]
    ngram_counts = Counter(
        window for _, words in doc_words for window in windows(words, size)
    )
    rows = []
    for doc_id, words in doc_words:
        removed_positions = find_covered_positions(
            words, size, lambda window: ngram_counts[window] > 1
        )
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        rows.append((doc_id, len(words), len(removed_positions), kept_text))
    return rows


def line_removal(docs, min_length: int = 20, min_documents: int = 3) -> list[tuple]:
    """Return each document's id, line count, dropped line count and deduplicated text."""

    def normalize_line(line: str) -> str:
        return lowercase_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in docs]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_ids = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_length and len(ids) >= min_documents
    }
    rows = []
    for doc_id, lines in doc_lines:
        kept_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        rows.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return rows


def find_plaintext_secrets(text: str | None) -> list[tuple]:
    """Return ``(kind, start, end)`` for each plaintext secret. Encoded secrets are not decoded."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.ASCII | re.IGNORECASE), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    secrets = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])
