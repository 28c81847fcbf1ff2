"""Reconcile the ledger with the warehouse to find dropped or changed rows and amounts."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.amounts import brazilian_amount, sum_or_zero
from quarterbook.functions.periods import in_periods, period_key
from quarterbook.functions.text import first_matching_label
from quarterbook.operators import ledger
from quarterbook.operators.accounts import dated_lines, filed_lines
from quarterbook.operators.columns import union_by_name
from quarterbook.operators.facts import collect_periods, totals_by
from quarterbook.operators.loading import (
    FILING_KEY,
    parse_fact_columns,
    is_attributable,
)
from quarterbook.operators.records import ledger_lines_to_records
from quarterbook.operators.registry import get_company_per_registration
from quarterbook.operators.relational import lookup_join, explode_records
from quarterbook.operators.validation import KEPT, judge_expenses
from quarterbook.session import materialize

STAGES = ("ledger", "expense_lines", "accepted_lines", "totals", "registered", "facts")


def compute_stage_counts(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the row count and amount after each stage from ledger to facts in one ledger scan."""
    ledger_amount = F.sum(brazilian_amount("closing_amount")).alias("ledger_amount")
    file_stats = materialize(
        ledger.aggregate_file_records(
            ledger_lines_to_records(lines), extra=[ledger_amount]
        )
    )
    accepted = ledger.drop_rejected_files(file_stats, ledger.validate_files(file_stats))
    companies = get_company_per_registration(entries).withColumn(
        "is_registered", F.lit(True)
    )
    totals = ledger.quarterly_totals(accepted).join(companies, "reg_id", "left")

    expense_measures = (F.col("expense_rows"), F.col("amount"))
    ledger_measures = (F.col("data_rows"), F.col("ledger_amount"))
    stage_conditions = {
        "totals": F.lit(True),
        "registered": F.col("is_registered"),
        "facts": is_attributable(),
    }
    stage_measures = {
        name: (F.when(c, 1), F.when(c, F.col("amount")))
        for name, c in stage_conditions.items()
    }
    return union_by_name(
        [
            _aggregate_by_stage(
                file_stats,
                {"ledger": ledger_measures, "expense_lines": expense_measures},
            ),
            _aggregate_by_stage(accepted, {"accepted_lines": expense_measures}),
            _aggregate_by_stage(totals, stage_measures),
        ]
    )


def _aggregate_by_stage(
    df: DataFrame, stage_measures: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Sum each stage's (count, amount) expressions and return one row per stage."""
    return df.agg(
        explode_records(
            {
                "stage_no": STAGES.index(name) + 1,
                "stage_name": name,
                "row_count": F.zeroifnull(F.sum(count)),
                "amount": sum_or_zero(amount),
            }
            for name, (count, amount) in stage_measures.items()
        )
    )


def compute_branch_overlap(staged: DataFrame) -> DataFrame:
    """Count and sum staged rows by destination: summary only, facts only, both or neither."""
    is_loadable = reduce(
        operator.and_, (value.isNotNull() for value in parse_fact_columns().values())
    )
    branch_totals = (
        judge_expenses(staged)
        .withColumns({"in_summary": F.col("outcome") == KEPT, "in_facts": is_loadable})
        .groupBy("in_summary", "in_facts")
        .agg(F.count("*").alias("rows"), F.sum("clean_amount").alias("amount"))
    )
    in_summary = F.col("in_summary")
    in_facts = F.col("in_facts")
    destinations = {
        "both": in_summary & in_facts,
        "summary_only": in_summary & ~in_facts,
        "facts_only": ~in_summary & in_facts,
        "neither": ~in_summary & ~in_facts,
    }
    return branch_totals.agg(
        explode_records(
            {
                "destination": name,
                "row_count": F.zeroifnull(F.sum(F.when(condition, F.col("rows")))),
                "amount": sum_or_zero(F.when(condition, F.col("amount"))),
            }
            for name, condition in destinations.items()
        )
    )


def find_unregistered_filers(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Return registrations with expense lines but no registry entry, which reports omit."""
    return (
        filed_lines(lines)
        .filter(ledger.is_expense())
        .groupBy("reg_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("source_file").alias("file_count"),
            sum_or_zero("amount").alias("amount"),
            F.max("received_at").alias("last_received_at"),
        )
        .join(entries.select("reg_id").distinct(), "reg_id", "left_anti")
    )


def reconcile_totals_with_facts(lines: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return filings whose quarterly ledger total does not match the live fact table.

    Every period for which any file has landed is audited, even if all its files were rejected.
    """
    file_stats = materialize(
        ledger.aggregate_file_records(ledger_lines_to_records(lines))
    )
    ledger_totals = ledger.quarterly_totals(
        ledger.drop_rejected_files(file_stats, ledger.validate_files(file_stats))
    )
    fact_totals = totals_by(
        expenses.filter(in_periods(collect_periods(dated_lines(file_stats)))),
        *FILING_KEY,
    )
    ledger_amount = F.col("ledger_amount")
    fact_amount = F.col("fact_amount")
    finding = first_matching_label(
        {"ledger_only": fact_amount.isNull(), "facts_only": ledger_amount.isNull()},
        otherwise="differs",
    )
    return (
        ledger_totals.withColumnRenamed("amount", "ledger_amount")
        .join(
            fact_totals.withColumnRenamed("amount", "fact_amount"),
            list(FILING_KEY),
            "full",
        )
        .filter(~ledger_amount.eqNullSafe(fact_amount))
        .select(*FILING_KEY, ledger_amount, fact_amount, finding.alias("finding"))
    )


def find_name_conflicts(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    """Return each legal name and its period range for tax ids that filed under multiple names."""
    names = materialize(
        expenses.filter(F.col("tax_id").isNotNull())
        .groupBy("tax_id", "legal_name")
        .agg(
            F.min(period_key()).alias("first_period"),
            F.max(period_key()).alias("last_period"),
            F.count("*").alias("fact_rows"),
        )
    )
    conflicts = (
        names.groupBy("tax_id")
        .agg(F.count("*").alias("name_count"))
        .filter(F.col("name_count") > 1)
        .join(
            providers.select("tax_id", F.col("legal_name").alias("current")),
            "tax_id",
            "left",
        )
    )
    return lookup_join(names, conflicts, "tax_id", "inner").select(
        *names.columns,
        "name_count",
        F.col("legal_name").eqNullSafe(F.col("current")).alias("is_current"),
    )
