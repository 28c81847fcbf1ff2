"""Look up provider details and histories for a single tax id or a batch of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.text import digits_only
from quarterbook.operators.facts import provider_quarterly_totals
from quarterbook.operators.ranking import with_row_numbers
from quarterbook.operators.relational import lookup_join
from quarterbook.schemas import PERIOD, PROVIDER_COLUMNS

HISTORY_ORDER = (*PERIOD, "reg_id", "expense_id")


def get_provider_detail(providers: DataFrame, tax_id: str) -> DataFrame:
    """Return the provider matching ``tax_id``, ignoring punctuation; empty if none matches."""
    return providers.filter(F.col("tax_id") == digits_only(F.lit(tax_id)))


def get_provider_history(expenses: DataFrame, tax_id: str) -> DataFrame:
    """Return one provider's facts in chronological order."""
    facts = expenses.filter(F.col("tax_id") == digits_only(F.lit(tax_id)))
    return facts.orderBy(*HISTORY_ORDER).select(*PERIOD, "amount")


def lookup_provider_details(requests: DataFrame, providers: DataFrame) -> DataFrame:
    """Return one row per request with the matching provider, if any, and an ``is_found`` flag."""
    normalized = requests.select("request_id", digits_only("tax_id").alias("tax_id"))
    return (
        lookup_join(normalized, providers.withColumn("is_found", F.lit(True)), "tax_id")
        .select("request_id", *PROVIDER_COLUMNS, "is_found")
        .fillna({"is_found": False})
    )


def lookup_provider_histories(requests: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return each requested provider's numbered facts, deduplicating requests by tax id."""
    request_counts = requests.groupBy(digits_only("tax_id").alias("tax_id")).agg(
        F.count("*").alias("request_count")
    )
    facts = expenses.select("tax_id", *HISTORY_ORDER, "amount")
    numbered = with_row_numbers(
        lookup_join(facts, request_counts, "tax_id", "inner"),
        ["tax_id"],
        HISTORY_ORDER,
        "entry_no",
    )
    return numbered.select("tax_id", "entry_no", *PERIOD, "amount", "request_count")


def build_provider_documents(providers: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return each provider's record with a nested ``history`` array of quarterly totals."""
    history = F.sort_array(F.collect_list(F.struct(*PERIOD, "amount"))).alias("history")
    histories = provider_quarterly_totals(expenses).groupBy("tax_id").agg(history)
    return providers.join(histories, "tax_id", "left").select(
        *PROVIDER_COLUMNS, F.coalesce("history", F.array()).alias("history")
    )
