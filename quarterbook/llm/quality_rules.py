"""Heuristic quality rules, applied as a cascade that short-circuits on a text's first failure.

Each rule's cost and rejections are profiled on a sample. Rules then run in descending order of
rejections per second, so expensive rules only process texts that passed the cheap ones.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.arrays import find_run_offsets, sums
from quarterbook.llm.batches import append_kernel_columns, flat_map_batches, require
from quarterbook.llm.words import WHITE_SPACE, Texts, Words, word_offsets

SYMBOLS = "#*$%&|<>"


def _byte_mask(texts: Texts, charset: bytes) -> np.ndarray:
    return texts.translated(bytes(byte in charset for byte in range(256))).view(bool)


def _count_bytes(charset: bytes, column: pa.Array) -> np.ndarray:
    texts = Texts(column)
    return sums(_byte_mask(texts, charset), texts.bounds)


def _count_words(column: pa.Array) -> np.ndarray:
    texts = Texts(column)
    starts, _ = word_offsets(~_byte_mask(texts, WHITE_SPACE.encode()), texts.bounds)
    return np.diff(starts.searchsorted(texts.bounds))


def _count_word_characters(column: pa.Array) -> np.ndarray:
    return pc.utf8_length(column).to_numpy() - _count_bytes(
        WHITE_SPACE.encode(), column
    )


def _split_non_blank_lines(column: pa.Array) -> list[list[bytes]]:
    texts = column.cast(pa.large_binary()).to_pylist()
    return [[line for line in text.split(b"\n") if line.strip()] for text in texts]


def _count_lines(column: pa.Array) -> list[int]:
    return [len(lines) for lines in _split_non_blank_lines(column)]


def _count_duplicate_lines(column: pa.Array) -> list[int]:
    return [len(lines) - len(set(lines)) for lines in _split_non_blank_lines(column)]


def _count_repeated_words(column: pa.Array, size: int = 3) -> np.ndarray:
    """Count the words covered by n-grams of length ``size`` that repeat within the same text."""
    words = Words(column)
    positions, _ = words.windows(size)
    groups = words.owners()[positions]
    # Refine the n-gram groups one word at a time, discarding singletons at each step.
    for step in range(size):
        keys = groups * len(words.vocabulary) + words.ids[positions + step]
        order = np.argsort(keys)
        group_sizes = np.diff(find_run_offsets(keys[order]))
        positions = positions[order[np.repeat(group_sizes > 1, group_sizes)]]
        groups = np.repeat(
            np.flatnonzero(group_sizes > 1), group_sizes[group_sizes > 1]
        )
    covered = np.zeros(len(words), bool)
    covered[positions[:, None] + np.arange(size)] = True
    return sums(covered, words.bounds)


METRICS = {
    "n_words": _count_words,
    "word_chars": _count_word_characters,
    "n_symbols": partial(_count_bytes, SYMBOLS.encode()),
    "n_capitals": partial(_count_bytes, ascii_uppercase.encode()),
    "n_digits": partial(_count_bytes, digits.encode()),
    "n_lines": _count_lines,
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """Thresholds on one of the ``METRICS``, as an absolute count or a ``percent_of`` another metric."""

    name: str
    measure: str
    at_least: int = 0
    at_most: int | None = None
    percent_of: str | None = None

    @property
    def needs(self) -> set[str]:
        """The names of the metrics this rule requires."""
        return {self.measure, self.percent_of} - {None}

    def rejects(self, metrics):
        """Return a mask of texts that violate the thresholds, given metrics as arrays or Spark columns."""
        value, scale = metrics[self.measure], 1
        if self.percent_of:
            value = 100 * value
            scale = metrics[self.percent_of]
        too_low = value < self.at_least * scale
        return (
            too_low
            if self.at_most is None
            else too_low | (value > self.at_most * scale)
        )


TOO_SHORT = Rule("too_short", "n_words", at_least=50)
REPETITIVE = Rule("repetitive", "n_repeat_words", at_most=50, percent_of="n_words")
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "odd_word_length",
        "word_chars",
        at_least=200,
        at_most=1200,
        percent_of="n_words",
    ),
    Rule("symbols", "n_symbols", at_most=10, percent_of="n_words"),
    Rule("shouting", "n_capitals", at_most=50, percent_of="word_chars"),
    Rule("numbers", "n_digits", at_most=50, percent_of="word_chars"),
    Rule("duplicate_lines", "n_dup_lines", at_most=50, percent_of="n_lines"),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Append the metrics listed in ``report``, followed by ``kept`` and ``rejected_by``.

    A text is kept if it passes every rule, and thresholds are inclusive. Rule order is chosen from
    a sample of about ``sample_rows`` texts. It affects performance and which failing rule is
    reported in ``rejected_by``, but never ``kept``.

    Null text is treated as empty, so all its metrics are 0. Long texts are not truncated. Rows are
    evaluated independently, regardless of other columns. Empty input returns an empty DataFrame.
    """
    required_metrics = set(report).union(*(rule.needs for rule in rules))
    require(required_metrics <= set(METRICS), f"The measures are {', '.join(METRICS)}.")
    ordered = order_rules(rules, *profile_rules(docs, rules, sample_rows), known=report)
    ddl = (
        "".join(f"{name} long, " for name in report)
        + "kept boolean, rejected_by string"
    )
    return append_kernel_columns(docs, partial(run_cascade, ordered, report), ddl)


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int
) -> tuple[dict[str, float], dict[frozenset[str], int]]:
    """Profile a sample, returning CPU seconds per metric and text counts per set of failed rules."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    # Use few partitions, because timing a handful of rows per task would measure only overhead.
    sample = (
        docs.select("text").sample(fraction, seed=0).repartition(1 + sample_rows // 500)
    )
    profiled = flat_map_batches(
        sample,
        partial(_profile_batch, rules),
        "failed array<string>, seconds array<double>",
    )
    totals = [F.sum(F.col("seconds")[i]).alias(name) for i, name in enumerate(METRICS)]
    stats = (
        profiled.groupBy("failed").agg(F.count("*").alias("texts"), *totals).collect()
    )
    cpu_seconds = {name: sum(row[name] for row in stats) for name in METRICS}
    return cpu_seconds, {frozenset(row["failed"]): row["texts"] for row in stats}


def order_rules(
    rules: Sequence[Rule],
    cpu_seconds: Mapping[str, float],
    failure_counts: Mapping[frozenset[str], int],
    known: Sequence[str] = (),
) -> list[Rule]:
    """Order rules greedily by rejections in the remaining sample per additional CPU second.

    A metric adds no cost if an earlier rule computed it, or if it is listed in ``known`` as
    already computed for every text.
    """
    ordered, remaining, computed = [], list(rules), set(known)

    def get_priority(rule: Rule) -> tuple[float, float]:
        cost = sum(cpu_seconds[name] for name in rule.needs - computed)
        n_rejected = sum(
            count for failed, count in failure_counts.items() if rule.name in failed
        )
        return n_rejected / cost if cost else np.inf, -cost

    while remaining:
        best = max(remaining, key=get_priority)
        remaining.remove(best)
        ordered.append(best)
        computed |= best.needs
        failure_counts = {
            failed: count
            for failed, count in failure_counts.items()
            if best.name not in failed
        }
    return ordered


def run_cascade(rules: Sequence[Rule], report: Sequence[str], texts: pa.Array) -> list:
    """Apply rules in order, computing metrics not in ``report`` only for texts not yet rejected."""
    texts = texts.fill_null("")
    metrics = {name: np.asarray(METRICS[name](texts), np.int64) for name in report}
    passed = np.ones(len(texts), bool)
    rejected_by = np.full(len(texts), None)
    for rule in rules:
        for name in rule.needs - metrics.keys():
            metrics[name] = np.zeros(len(texts), np.int64)
            metrics[name][passed] = METRICS[name](texts.filter(passed))
        rejected = passed & rule.rejects(metrics)
        rejected_by[rejected] = rule.name
        passed &= ~rejected
    return [*(metrics[name] for name in report), passed, rejected_by]


def _profile_batch(rules: Sequence[Rule], batch: pa.RecordBatch) -> list:
    texts = batch["text"].fill_null("")
    metrics = {}
    cpu_seconds = []
    for name, metric_fn in METRICS.items():
        start_time = time.thread_time()
        metrics[name] = np.asarray(metric_fn(texts), np.int64)
        cpu_seconds.append((time.thread_time() - start_time) / len(texts))
    rejection_masks = {rule.name: rule.rejects(metrics) for rule in rules}
    failed = [
        [name for name in rejection_masks if rejection_masks[name][row]]
        for row in range(len(texts))
    ]
    return [failed, [cpu_seconds] * len(texts)]
