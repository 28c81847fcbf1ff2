"""Clean and deduplicate the provider registry.

Each of the three consumers has its own deduplication rule. Consolidation needs one company per
registration, the summary prefers an entry with a state, and the warehouse prefers the
active entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.tax_ids import has_tax_id_length
from quarterbook.functions.text import (
    ColumnOrName,
    blank_to_null,
    digits_only,
    first_matching_label,
    repair_encoding,
    repair_and_trim,
    two_letter_state,
)
from quarterbook.operators.columns import conform_columns
from quarterbook.operators.relational import min_struct_by, deduplicate_by_key
from quarterbook.schemas import ACTIVE, PROVIDER_ATTRIBUTES, PROVIDER_COLUMNS


def clean_entries(entries: DataFrame) -> DataFrame:
    """Trim ids, reduce tax ids to digits, repair encoding, and normalize states to two capitals."""
    return entries.withColumns(
        {
            "reg_id": blank_to_null("reg_id"),
            "tax_id": blank_to_null(digits_only("tax_id")),
            "legal_name": repair_and_trim("legal_name"),
            "category": repair_and_trim("category"),
            "state_code": two_letter_state("state_code"),
        }
    )


def clean_entries_for_batch(entries: DataFrame) -> DataFrame:
    """Apply lighter cleaning for batch stages: states are repaired and trimmed, not truncated."""
    return entries.withColumns(
        {
            "tax_id": blank_to_null(digits_only("tax_id")),
            **{name: repair_and_trim(name) for name in PROVIDER_ATTRIBUTES},
        }
    )


def needs_encoding_repair() -> Column:
    """Check whether a raw entry's name or category contains incorrectly decoded characters."""
    name_ok, category_ok = (
        repair_encoding(c).eqNullSafe(F.col(c)) for c in ("legal_name", "category")
    )
    return ~(name_ok & category_ok)


def order_active_first(*tiebreakers: ColumnOrName) -> list[ColumnOrName]:
    """Return a ``deduplicate_by_key`` ordering that prefers active entries."""
    return [~F.col("status").eqNullSafe(ACTIVE), *tiebreakers]


def order_complete_first(*tiebreakers: ColumnOrName) -> list[ColumnOrName]:
    """Return a ``deduplicate_by_key`` ordering: entries with a state first, then active ones."""
    return [F.col("state_code").isNull(), *order_active_first(*tiebreakers)]


def get_company_per_registration(entries: DataFrame) -> DataFrame:
    """Return the ``tax_id`` and ``legal_name`` to attribute each registration's filings to."""
    registered = entries.filter(F.col("reg_id").isNotNull())
    candidates = conform_columns(
        registered, ["reg_id", "tax_id", "legal_name", "status"]
    )
    return deduplicate_by_key(
        candidates, ["reg_id"], order_active_first("tax_id", "legal_name")
    ).drop("status")


def get_location_per_company(entries: DataFrame) -> DataFrame:
    """Return each tax id's registration, state and category, preferring an entry with a state."""
    attributes = ("reg_id", "state_code", "category")
    candidates = conform_columns(entries, ["tax_id", *attributes, "status"]).dropna(
        subset="tax_id"
    )
    return deduplicate_by_key(
        candidates, ["tax_id"], order_complete_first(*attributes)
    ).drop("status")


def build_provider_dimension(entries: DataFrame) -> DataFrame:
    """Build one dimension row per 14-digit tax id with a name. Check digits are not validated."""
    loadable = entries.filter(
        has_tax_id_length("tax_id") & F.col("legal_name").isNotNull()
    )
    order = order_active_first(*PROVIDER_ATTRIBUTES, "status")
    return deduplicate_by_key(loadable.select(*PROVIDER_COLUMNS), ["tax_id"], order)


def get_category_per_registration(entries: DataFrame) -> DataFrame:
    """Return the business category of each registration that has one."""
    categorised = entries.dropna(subset=["reg_id", "category"])
    candidates = categorised.select("reg_id", "category", "status")
    return deduplicate_by_key(
        candidates, ["reg_id"], order_active_first("category")
    ).drop("status")


def compare_deduplication_rules(entries: DataFrame) -> DataFrame:
    """Compare the active-first and complete-first results for companies with multiple entries."""
    columns = ("reg_id", "state_code")
    return (
        entries.filter(has_tax_id_length("tax_id"))
        .groupBy("tax_id")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("reg_id").alias("registrations"),
            min_struct_by(columns, order_active_first(*columns)).alias("active"),
            min_struct_by(columns, order_complete_first(*columns)).alias("complete"),
        )
        .filter(F.col("entries") > 1)
        .select(
            "tax_id",
            "entries",
            "registrations",
            F.col("active.reg_id").alias("active_reg_id"),
            F.col("active.state_code").alias("active_state"),
            F.col("complete.reg_id").alias("complete_reg_id"),
            F.col("complete.state_code").alias("complete_state"),
            (F.col("active") != F.col("complete")).alias("rules_differ"),
        )
    )


def join_provider_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join two provider tables on tax id into nullable ``old`` and ``new`` structs."""
    old_rows = old.select(
        "tax_id", F.struct(*PROVIDER_ATTRIBUTES, "status").alias("old")
    )
    new_rows = new.select(
        "tax_id", F.struct(*PROVIDER_ATTRIBUTES, "status").alias("new")
    )
    return old_rows.join(new_rows, "tax_id", "full")


def diff_provider_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the companies that were added, removed or changed between two provider tables."""
    before, after = F.col("old"), F.col("new")
    change_kind = first_matching_label(
        {"added": before.isNull(), "removed": after.isNull()}, otherwise="changed"
    )
    changed_fields = (
        F.when((change_kind == "changed") & ~before[name].eqNullSafe(after[name]), name)
        for name in (*PROVIDER_ATTRIBUTES, "status")
    )
    return (
        join_provider_versions(old, new)
        .filter(~before.eqNullSafe(after))
        .select(
            "tax_id",
            change_kind.alias("change_kind"),
            F.concat_ws(",", *changed_fields).alias("changed_fields"),
            before["status"].alias("old_status"),
            after["status"].alias("new_status"),
        )
    )
