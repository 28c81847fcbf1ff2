"""Ledger *records*: the common schema for rows read from any file format.

A record has the columns that identify its source file, plus:

``file_format``    delimited, workbook, or null for any other file
``header``         the file's column names
``defect``         ignored_type, unreadable or missing_columns; null for a usable file
``is_data``        false for a placeholder that keeps a file without data rows in the reports
``row_no``         the sheet's row number, for workbooks
``reg_id``, ``description``, ``amount_text``    the raw values of the three required fields
``is_number``      whether the amount was a numeric cell, and so is not in Brazilian notation
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.amounts import brazilian_amount, is_malformed, plain_amount

# Required ledger file headers. Names must match exactly.
LEDGER_HEADERS = {
    "reg_id": "REG_ANS",
    "description": "DESCRICAO",
    "amount_text": "VL_SALDO_FINAL",
}


def ledger_lines_to_records(lines: DataFrame) -> DataFrame:
    """Add the record columns to ledger lines that are already split into fields."""
    return lines.withColumns(
        {
            "amount_text": F.col("closing_amount"),
            "is_number": F.lit(False),
            "defect": F.lit(None).cast("string"),
            "is_data": F.lit(True),
        }
    )


def filter_usable_rows(records: DataFrame) -> DataFrame:
    """Return the data rows of files that have the required headers."""
    return records.filter(F.col("is_data") & F.col("defect").isNull())


def find_skipped_files(records: DataFrame) -> DataFrame:
    """Return each unusable file and the reason it was skipped."""
    return (
        records.filter(F.col("defect").isNotNull())
        .select("source_file", "defect")
        .distinct()
    )


def with_amounts(records: DataFrame) -> DataFrame:
    """Add the parsed ``amount`` and an ``is_malformed`` flag for unparseable text."""
    is_number = F.col("is_number")
    amount = F.when(is_number, plain_amount("amount_text")).otherwise(
        brazilian_amount("amount_text")
    )
    return records.withColumn("amount", amount).withColumn(
        "is_malformed", ~is_number & is_malformed("amount_text", "amount")
    )


def missing_headers() -> Column:
    """Return the required headers missing from the row's ``header``, in alphabetical order."""
    return F.array_except(F.lit(sorted(LEDGER_HEADERS.values())), "header")


def summarize_header_layouts(records: DataFrame) -> DataFrame:
    """Count the readable files and data rows for each distinct header layout."""
    return (
        records.filter(F.col("header").isNotNull())
        .groupBy("file_format", "header", "source_file")
        .agg(F.count_if("is_data").alias("data_rows"))
        .groupBy("file_format", F.array_join("header", ";").alias("header_names"))
        .agg(
            F.count("*").alias("file_count"),
            F.sum("data_rows").alias("data_rows"),
            F.min_by(F.array_join(missing_headers(), ";"), "source_file").alias(
                "missing_names"
            ),
            F.min("source_file").alias("first_path"),
        )
    )
