"""Aggregation of ledger lines into medical expenses per registration and quarter.

Each file is accepted or rejected as a whole. To validate files and sum their lines in a single
scan of the ledger, lines are pre-aggregated per file and filer. The file report and the
quarterly totals are both derived from these much smaller file aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.amounts import brazilian_amount, is_malformed, sum_or_zero
from quarterbook.functions.periods import (
    parse_file_period,
    is_calendar_quarter,
    period_key,
)
from quarterbook.functions.text import (
    ColumnOrName,
    blank_to_null,
    contains_any,
    first_matching_label,
)
from quarterbook.operators.records import with_amounts
from quarterbook.operators.relational import min_struct_by, lookup_join
from quarterbook.schemas import PERIOD

# Description keywords that identify an account as a medical expense.
EXPENSE_KEYWORDS = ("EVENTOS", "SINISTROS", "ASSISTENC")

ACCEPTED = "accepted"

# The business columns of a ledger line, excluding ingestion metadata.
LINE_CONTENT_COLUMNS = (
    "reg_id",
    "account_code",
    "description",
    "opening_amount",
    "closing_amount",
)

# Archive members need the last two columns because an archive may contain duplicate file names.
_FILE_KEY_COLUMNS = ("source_file", "delivery_id", "member_no")


def is_expense(
    description: ColumnOrName = "description",
    keywords: Sequence[str] = EXPENSE_KEYWORDS,
) -> Column:
    """Return whether the account description contains a medical expense keyword."""
    return contains_any(description, keywords)


def get_earliest_deliveries(archives: DataFrame) -> DataFrame:
    """Return the earliest ``delivery_id`` and the number of ``deliveries`` per archive name.

    Archive contents are not read; join on ``delivery_id`` to fetch them.
    """
    earliest = min_struct_by(["delivery_id"], order=["received_at", "delivery_id"])
    return archives.groupBy("archive_name").agg(
        earliest["delivery_id"].alias("delivery_id"), F.count("*").alias("deliveries")
    )


def aggregate_file_records(
    records: DataFrame,
    keywords: Sequence[str] = EXPENSE_KEYWORDS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate row counts and the expense ``amount`` per file and trimmed reg_id.

    Non-expense lines are only counted, under a null reg_id, and are never parsed.
    """
    expense_flag = F.col("is_expense")
    return (
        records.withColumn("is_expense", is_expense(keywords=keywords))
        .withColumns(
            {
                name: F.when(expense_flag, F.col(name))
                for name in ("reg_id", "amount_text")
            }
        )
        .withColumn("reg_id", blank_to_null("reg_id"))
        .transform(with_amounts)
        .groupBy(*_get_file_key_columns(records), "defect", "reg_id")
        .agg(
            F.count_if("is_data").alias("data_rows"),
            F.count_if(expense_flag).alias("expense_rows"),
            F.count_if(expense_flag & F.col("is_malformed")).alias("malformed_rows"),
            sum_or_zero(F.when(expense_flag, F.col("amount"))).alias("amount"),
            *extra,
        )
    )


def validate_files(aggregates: DataFrame) -> DataFrame:
    """Return each file's validation ``outcome`` and row counts before and after keyword filtering.

    A file is rejected if any expense line has a malformed amount or its name has no fiscal period.
    """
    outcome = first_matching_label(
        {
            "bad_amount": F.sum("malformed_rows") > 0,
            "no_period": parse_file_period("source_file")["fiscal_year"].isNull(),
        },
        otherwise=ACCEPTED,
    )
    is_readable = F.col("defect").isNull()
    return (
        aggregates.groupBy(*_get_file_key_columns(aggregates), "defect")
        .agg(
            F.coalesce("defect", outcome).alias("outcome"),
            F.when(is_readable, F.sum("data_rows")).alias("data_rows"),
            F.when(is_readable, F.sum("expense_rows")).alias("expense_rows"),
        )
        .drop("defect")
    )


def drop_rejected_files(df: DataFrame, file_report: DataFrame) -> DataFrame:
    """Drop the aggregates or ledger lines of files rejected by ``validate_files``."""
    join_keys = _get_file_key_columns(df)
    rejected = file_report.filter(F.col("outcome") != ACCEPTED).select(*join_keys)
    return lookup_join(df, rejected, join_keys, "left_anti")


def select_filer_expenses(aggregates: DataFrame) -> DataFrame:
    """Keep aggregates with a reg_id and at least one expense line, and add the file's period."""
    filer_expenses = aggregates.filter(
        F.col("reg_id").isNotNull() & (F.col("expense_rows") > 0)
    )
    return filer_expenses.withColumns(parse_file_period("source_file"))


def quarterly_totals(aggregates: DataFrame) -> DataFrame:
    """Sum the expense ``amount`` per registration and quarter across files."""
    by_quarter = select_filer_expenses(aggregates).groupBy("reg_id", *PERIOD)
    return by_quarter.agg(sum_or_zero("amount").alias("amount"))


def parse_expense_lines(
    lines: DataFrame, keywords: Sequence[str] = EXPENSE_KEYWORDS
) -> DataFrame:
    """Parse expense lines into typed columns, with the first validation error, if any, as ``fault``.

    Invalid lines also keep their ``raw`` values so that they can be corrected and resubmitted.
    """
    validation_error = first_matching_label(
        {
            "no_period": F.col("fiscal_year").isNull(),
            "bad_quarter": ~is_calendar_quarter(),
            "no_reg_id": F.col("reg_id").isNull(),
            "bad_amount": is_malformed("raw.closing_amount", "amount"),
            "no_amount": F.col("amount").isNull(),
        }
    )
    return (
        lines.filter(is_expense(keywords=keywords))
        .withColumns(parse_file_period("source_file"))
        .select(
            "source_file",
            blank_to_null("reg_id").alias("reg_id"),
            "account_code",
            *PERIOD,
            period_key().alias("period_key"),
            brazilian_amount("closing_amount").alias("amount"),
            F.struct(*lines.columns).alias("raw"),
        )
        .withColumn("fault", validation_error)
        .withColumn("raw", F.when(F.col("fault").isNotNull(), F.col("raw")))
    )


def _get_file_key_columns(df: DataFrame) -> list[str]:
    return [name for name in _FILE_KEY_COLUMNS if name in df.columns]
