"""Definitions of the input and published tables, and their status and placeholder codes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import DecimalType, StructType

MONEY = DecimalType(22, 2)
MONEY_TOTAL = DecimalType(32, 2)

PERIOD = ("fiscal_year", "fiscal_quarter")
PROVIDER_ATTRIBUTES = ("reg_id", "legal_name", "category", "state_code")
PROVIDER_COLUMNS = ("tax_id", *PROVIDER_ATTRIBUTES, "status")

# Provider statuses. UNKNOWN marks providers that appear only in the expenses.
ACTIVE = "ATIVA"
CANCELLED = "CANCELADA"
UNKNOWN = "DESCONHECIDA"

# Placeholders for a missing state in the summary file, and a missing state or category in a report.
NO_MATCH = "SEM_MATCH"
NOT_INFORMED = "NI"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and physical layout.

    ``partition_by`` enables partition pruning and ``sort_by`` enables row group skipping.
    A table with a ``key`` supports upserts without a full rewrite: an update replaces the row with
    the same key or, if ``is_additive`` is set, is added to that row's values.
    """

    name: str
    ddl: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    is_additive: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)


DIRECTORY_PAGES = Table("directory_pages", "url string, html string")
LEDGER_ARCHIVES = Table(
    "ledger_archives",
    "delivery_id bigint, archive_name string, received_at timestamp_ntz, archive_bytes binary",
)
LEDGER_FILES = Table("ledger_files", "file_path string, file_bytes binary")
LEDGER_LINES = Table(
    "ledger_lines",
    "reg_id string, account_code string, description string, opening_amount string, "
    "closing_amount string, source_file string, received_at timestamp_ntz",
)
REGISTRY_FILES = Table("registry_files", "file_name string, file_bytes binary")
REGISTRY_ROWS = Table(
    "registry_rows",
    "reg_id string, tax_id string, legal_name string, category string, state_code string, "
    "status string, received_at timestamp_ntz",
)
STAGED_EXPENSES = Table(
    "staged_expenses",
    "reg_id string, amount string, fiscal_year string, fiscal_quarter string, "
    "tax_id string, legal_name string",
)
STAGED_SUMMARIES = Table(
    "staged_summaries",
    "legal_name string, state_code string, total_amount string, mean_amount string, "
    "stddev_amount string",
)
LOOKUP_REQUESTS = Table("lookup_requests", "request_id bigint, tax_id string")
SEARCH_REQUESTS = Table(
    "search_requests",
    "request_id bigint, search_text string, status string, page_no int, page_size int",
)

PROVIDERS = Table(
    "providers",
    "tax_id string, reg_id string, legal_name string, category string, state_code string, "
    "status string",
    sort_by=("tax_id",),
)
EXPENSES = Table(
    "expenses",
    "expense_id bigint, reg_id string, tax_id string, legal_name string, "
    "fiscal_year smallint, fiscal_quarter smallint, amount decimal(22,2)",
    partition_by=PERIOD,
    sort_by=("tax_id",),
)
SUMMARY = Table(
    "summary",
    "legal_name string, state_code string, total_amount decimal(22,2), "
    "mean_amount decimal(22,2), stddev_amount decimal(22,2)",
)
