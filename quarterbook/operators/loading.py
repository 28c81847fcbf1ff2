"""Parse string-typed staging data into warehouse rows and merge them into the live tables.

The fact table is intentionally more lenient than the summary: it keeps negative amounts and tax
ids with invalid check digits, so that it reflects what was filed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.amounts import (
    is_malformed,
    plain_amount,
    sum_or_null,
    sum_or_zero,
)
from quarterbook.functions.periods import parse_period_number
from quarterbook.functions.tax_ids import has_tax_id_length
from quarterbook.functions.text import (
    blank_to_null,
    digits_only,
    first_matching_label,
    two_letter_state,
)
from quarterbook.operators.columns import union_by_name, union_tagged
from quarterbook.operators.registry import join_provider_versions
from quarterbook.operators.relational import (
    min_struct_by,
    lookup_join,
    with_columns_computed_once,
)
from quarterbook.schemas import ACTIVE, NO_MATCH, PERIOD, PROVIDER_ATTRIBUTES, UNKNOWN

FACT_COLUMNS = ("reg_id", "tax_id", "legal_name", *PERIOD, "amount")

# Identifies a filing. A restatement replaces all rows with the same key.
FILING_KEY = ("reg_id", *PERIOD)


def parse_fact_columns() -> dict[str, Column]:
    """Return a parsing expression for each staged expense column; invalid values become null."""
    tax_id_digits = digits_only("tax_id")
    return {
        "reg_id": blank_to_null("reg_id"),
        "tax_id": F.when(has_tax_id_length(tax_id_digits), tax_id_digits),
        "legal_name": blank_to_null("legal_name"),
        "fiscal_year": parse_period_number("fiscal_year"),
        "fiscal_quarter": parse_period_number("fiscal_quarter"),
        "amount": plain_amount("amount"),
    }


def build_expense_facts(staged: DataFrame) -> DataFrame:
    """Parse staged expenses and drop rows with a missing or invalid fact column."""
    return (
        with_columns_computed_once(staged, parse_fact_columns())
        .select(*FACT_COLUMNS)
        .dropna()
    )


def is_attributable() -> Column:
    """Check that a consolidated total has the legal name and 14-digit tax id a fact requires."""
    return F.col("legal_name").isNotNull() & has_tax_id_length("tax_id")


def with_expense_ids(facts: DataFrame, after: int = 0) -> DataFrame:
    """Assign unique, non-consecutive ids greater than ``after`` to facts just before writing."""
    return facts.withColumn("expense_id", F.monotonically_increasing_id() + after + 1)


def parse_staged_summaries(staged: DataFrame) -> DataFrame:
    """Parse staged summaries, dropping rows with no name, no total or a malformed amount."""
    mean = plain_amount("mean_amount")
    stddev = plain_amount("stddev_amount")
    # Truncating the NO_MATCH placeholder to two letters would give SE, which is a real state.
    state_code = F.when(
        F.trim("state_code") != NO_MATCH, two_letter_state("state_code")
    )
    return (
        staged.filter(
            ~is_malformed("mean_amount", mean) & ~is_malformed("stddev_amount", stddev)
        )
        .select(
            blank_to_null("legal_name").alias("legal_name"),
            state_code.alias("state_code"),
            plain_amount("total_amount").alias("total_amount"),
            mean.alias("mean_amount"),
            stddev.alias("stddev_amount"),
        )
        .dropna(subset=["legal_name", "total_amount"])
    )


def find_unknown_companies(staged: DataFrame, providers: DataFrame) -> DataFrame:
    """Return staged 14-digit tax ids missing from the provider dimension, with a stub name."""
    legal_name = F.col("legal_name")
    stub = min_struct_by(
        [
            F.when(legal_name.isNotNull(), F.col("reg_id")).alias("stub_reg_id"),
            legal_name.alias("stub_name"),
        ],
        order=[legal_name.isNull(), "reg_id", legal_name],
    )
    return (
        staged.withColumns(parse_fact_columns())
        .filter(F.col("tax_id").isNotNull())
        .groupBy("tax_id")
        .agg(
            F.count("*").alias("staged_rows"),
            sum_or_zero("amount").alias("amount"),
            stub.alias("stub"),
        )
        .join(providers, "tax_id", "left_anti")
        .select("tax_id", "staged_rows", "amount", "stub.*")
    )


def with_stub_providers(providers: DataFrame, staged: DataFrame) -> DataFrame:
    """Add a stub row with unknown status for each named company found only in the expenses.

    Stubs and existing rows are deduplicated in one aggregation; existing rows take precedence.
    """
    stubs = (
        staged.withColumns(parse_fact_columns())
        .select("tax_id", "reg_id", "legal_name", F.lit(UNKNOWN).alias("status"))
        .dropna(subset=["tax_id", "legal_name"])
    )
    candidates = union_by_name(
        [
            providers.withColumn("is_stub", F.lit(False)),
            stubs.withColumn("is_stub", F.lit(True)),
        ]
    )
    preferred_row = min_struct_by(
        [*PROVIDER_ATTRIBUTES, "status"], order=["is_stub", "reg_id", "legal_name"]
    )
    return (
        candidates.groupBy("tax_id")
        .agg(preferred_row.alias("best"))
        .select("tax_id", "best.*")
    )


def merge_providers(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert one incoming row per tax id into the dimension and add a ``merge_action`` column.

    A null attribute never overwrites a stored value, and an active provider stays active.
    """
    old, new = F.col("old"), F.col("new")
    keep_old_status = new.isNull() | (old["status"] == ACTIVE)
    status = F.when(keep_old_status, old["status"]).otherwise(new["status"])
    merged = F.struct(
        *(F.coalesce(new[name], old[name]).alias(name) for name in PROVIDER_ATTRIBUTES),
        status.alias("status"),
    )
    action = first_matching_label(
        {"inserted": old.isNull(), "updated": F.col("merged") != old},
        otherwise="unchanged",
    )
    return (
        join_provider_versions(current, incoming)
        .withColumn("merged", merged)
        .select("tax_id", "merged.*", action.alias("merge_action"))
    )


def find_changed_filings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the keys of incoming filings that are new or differ from the stored rows."""
    sides = {
        "stored": stored.select(*FACT_COLUMNS),
        "incoming": incoming.select(*FACT_COLUMNS),
    }
    return (
        union_tagged("side", sides)
        .groupBy(*FACT_COLUMNS)
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in sides))
        .groupBy(*FILING_KEY)
        .agg(
            F.bool_or(F.col("incoming") > 0).alias("is_incoming"),
            F.bool_or(F.col("incoming") != F.col("stored")).alias("differs"),
        )
        .filter(F.col("is_incoming") & F.col("differs"))
        .select(*FILING_KEY)
    )


def replace_filings(
    stored: DataFrame, incoming: DataFrame, filing_keys: DataFrame
) -> DataFrame:
    """Return the stored facts with all rows of the given filings replaced from ``incoming``."""
    combined = union_tagged("side", {"stored": stored, "incoming": incoming})
    flagged = lookup_join(
        combined, filing_keys.withColumn("winner", F.lit("incoming")), FILING_KEY
    )
    is_selected_side = F.col("side") == F.coalesce("winner", F.lit("stored"))
    return flagged.filter(is_selected_side).drop("side", "winner")


def build_restatement_report(
    before: DataFrame, after: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Report each filing's post-merge row count and total, previous total and merge action."""
    sides = {"before": before, "after": after, "incoming": incoming}
    combined = union_tagged(
        "side",
        {side: facts.select(*FILING_KEY, "amount") for side, facts in sides.items()},
    )
    amount, previous_amount = (
        sum_or_null(F.when(F.col("side") == side, F.col("amount")))
        for side in ("after", "before")
    )
    action = first_matching_label(
        {
            "kept": F.count_if(F.col("side") == "incoming") == 0,
            "inserted": previous_amount.isNull(),
            "restated": amount != previous_amount,
        },
        otherwise="confirmed",
    )
    return combined.groupBy(*FILING_KEY).agg(
        F.count_if(F.col("side") == "after").alias("fact_rows"),
        amount.alias("amount"),
        previous_amount.alias("previous_amount"),
        action.alias("merge_action"),
    )
