"""Deduplicate boilerplate lines across documents, keeping each in a single document.

Uses only built-in Spark functions. Line hashes are counted with map-side partial aggregation, so
even a line found in a third of all documents does not cause skew. The positions to drop are then
joined back to the texts.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.batches import (
    append_results,
    join_as_struct,
    require,
    text_or_empty,
)
from quarterbook.llm.words import WHITE_SPACE
from quarterbook.operators.relational import (
    lookup_join,
    get_unique_column_name,
    with_columns_computed_once,
)
from quarterbook.session import scratch_table

_LINE_HASH_COLUMNS = ["hash_a", "hash_b"]


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Append ``n_lines``, ``n_dropped`` and ``kept_text`` (the remaining lines in original order).

    Lines are split on ``\\n`` and compared after trimming whitespace and ASCII lowercasing. A line
    of at least ``min_length`` code points that appears in at least ``min_documents`` documents is
    dropped from all of them except the one with the largest ``doc_id``.

    Null or empty text counts as one empty line, and there is no length limit. Rows with the same
    ``doc_id`` count as one document, but each is rebuilt from its own text. The same applies to
    null ids, which sort lowest. Other columns pass through. Empty input returns an empty DataFrame.
    """
    require(
        min_documents >= 2, "A line must be in at least two documents to be repeated."
    )
    # The text hash distinguishes rows with duplicate or null ids.
    row_key = {
        "row_id": F.coalesce(F.col("doc_id"), F.lit(0)),
        "row_hash": F.xxhash64(F.col("doc_id").isNull(), "text"),
    }
    with scratch_table(_hash_lines(docs, row_key, min_length)) as lines:
        drops_by_row = _find_lines_to_drop(lines, min_documents).groupBy(*row_key)
        joined, struct_col = join_as_struct(
            docs, row_key, drops_by_row.agg(F.collect_set("position").alias("at"))
        )
    return _rebuild_documents(joined, F.col(struct_col)["at"]).drop(struct_col)


def _find_lines_to_drop(lines: DataFrame, min_documents: int) -> DataFrame:
    repeated = (
        lines.groupBy(*_LINE_HASH_COLUMNS, "doc_id")
        .agg(F.count("*").alias("lines"))
        .groupBy(*_LINE_HASH_COLUMNS)
        .agg(
            F.count("*").alias("documents"),
            F.sum("lines").alias("lines"),
            F.max("doc_id").alias("keeper"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    occurrences = lookup_join(
        lines,
        repeated.drop("documents"),
        _LINE_HASH_COLUMNS,
        "inner",
        counted_by="lines",
    )
    return occurrences.filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))


def _hash_lines(
    docs: DataFrame, row_key: dict[str, Column], min_length: int
) -> DataFrame:
    """Return the row key, position and 128-bit hash of each line that meets ``min_length``."""
    lines = docs.select(
        "doc_id",
        *(value.alias(name) for name, value in row_key.items()),
        F.posexplode(F.split(text_or_empty(), "\n")).alias("position", "line"),
    ).withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
    lines = with_columns_computed_once(lines, {"length": F.length("line")})
    # lower() is much faster but also changes non-ASCII letters, so use it only for ASCII lines.
    normalized_line = F.when(
        F.col("length") == F.octet_length("line"), F.lower("line")
    ).otherwise(F.translate("line", ascii_uppercase, ascii_lowercase))
    return (
        lines.filter(F.col("length") >= min_length)
        .withColumn("key", normalized_line)
        .withColumns(
            {"hash_a": F.xxhash64("key"), "hash_b": F.xxhash64(F.lit(1), "key")}
        )
        .select("doc_id", *row_key, "position", *_LINE_HASH_COLUMNS)
    )


def _rebuild_documents(docs: DataFrame, dropped_positions: Column) -> DataFrame:
    lines_col = get_unique_column_name("_lines", docs)
    lines = F.col(lines_col)
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    kept_text = F.array_join(
        F.transform(kept_positions, lambda position: lines[position]), "\n"
    )
    results = {
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.array_size(dropped_positions), F.lit(0)).cast("long"),
        "kept_text": F.when(dropped_positions.isNull(), text_or_empty()).otherwise(
            kept_text
        ),
    }
    return append_results(
        docs.withColumn(lines_col, F.split(text_or_empty(), "\n")), results
    ).drop(lines_col)
