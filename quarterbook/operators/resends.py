"""Handle ledger files that were resent under another name, either unchanged or amended.

The standard totals include every accepted file, so they double-count these.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.amounts import sum_or_zero
from quarterbook.operators import ledger
from quarterbook.operators.ledger import LINE_CONTENT_COLUMNS
from quarterbook.operators.records import ledger_lines_to_records
from quarterbook.operators.relational import lookup_join
from quarterbook.schemas import PERIOD
from quarterbook.session import materialize

# Suffix that filers append to the name of a resent file.
RESEND_SUFFIX = "_reenvio"


def compute_latest_version_totals(
    lines: DataFrame, resend_suffix: str = RESEND_SUFFIX
) -> DataFrame:
    """Compute quarterly totals from the latest accepted version of each file, in one pass.

    Files are versions of each other if their paths match after removing the extension and any
    ``resend_suffix``, regardless of content. The latest is chosen by each file's first arrival
    time, then by greatest path. ``superseded_amount`` is what the rest add to the standard totals.
    """
    first_received_at = F.min("received_at").alias("received_at")
    file_aggregates = materialize(
        ledger.aggregate_file_records(
            ledger_lines_to_records(lines), extra=[first_received_at]
        )
    )
    accepted = ledger.drop_rejected_files(
        file_aggregates, ledger.validate_files(file_aggregates)
    )
    stem = F.regexp_replace(
        "source_file", rf"(?:{re.escape(resend_suffix)})*(?:\.[^./]*)?\z", ""
    )
    latest_files = (
        accepted.groupBy("source_file")
        .agg(first_received_at)
        .groupBy(stem)
        .agg(F.max(F.struct("received_at", "source_file")).alias("latest"))
        .select("latest.source_file", F.lit(True).alias("is_latest"))
    )
    is_latest = F.col("is_latest").isNotNull()
    amount = F.col("amount")
    return (
        lookup_join(ledger.select_filer_expenses(accepted), latest_files, "source_file")
        .groupBy("reg_id", *PERIOD)
        .agg(
            sum_or_zero(F.when(is_latest, amount)).alias("amount"),
            sum_or_zero(F.when(~is_latest, amount)).alias("superseded_amount"),
        )
    )


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Find files with the same lines, in any order, as an earlier ``original_file``.

    Fingerprints identify candidate duplicates. Only their lines are shuffled for an exact
    comparison with the original.
    """
    candidates = _find_fingerprint_matches(lines)
    line_counts = materialize(
        lookup_join(lines, candidates, "source_file", "inner")
        .groupBy(*candidates.columns, F.struct(*LINE_CONTENT_COLUMNS).alias("line"))
        .count()
    )
    is_original = F.col("source_file") == F.col("original_file")
    join_keys = ["original_file", "line", "count"]
    original_lines = line_counts.filter(is_original).select(
        *join_keys, F.lit(True).alias("found")
    )
    return (
        lookup_join(line_counts.filter(~is_original), original_lines, join_keys)
        .groupBy(*candidates.columns)
        .agg(F.bool_and(F.col("found").isNotNull()).alias("is_equal"))
        .filter("is_equal")
        .drop("is_equal")
    )


def _find_fingerprint_matches(lines: DataFrame) -> DataFrame:
    """Find files that share a line count and fingerprint, and map each to its group's earliest.

    A fingerprint is the sum of the line hashes, so it ignores order and allows partial aggregation.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    line_hash = F.xxhash64(*LINE_CONTENT_COLUMNS, *map(F.isnull, LINE_CONTENT_COLUMNS))
    fingerprints = materialize(
        lines.groupBy("source_file").agg(
            F.sum(line_hash.cast("decimal(20,0)")).alias("fingerprint"),
            F.count("*").alias("line_count"),
            F.min("received_at").alias("received_at"),
        )
    )
    match_keys = ["fingerprint", "line_count"]
    original_file = F.min(F.struct("received_at", "source_file"))["source_file"]
    duplicate_groups = (
        fingerprints.groupBy(*match_keys)
        .agg(original_file.alias("original_file"), F.count("*").alias("files"))
        .filter(F.col("files") > 1)
    )
    matches = lookup_join(fingerprints, duplicate_groups, match_keys, "inner")
    return matches.select("source_file", "original_file", "line_count")
