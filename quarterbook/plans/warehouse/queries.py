"""Load, merge and refresh queries, each run against an isolated warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from quarterbook.operators.loading import FACT_COLUMNS
from quarterbook.operators.records import ledger_lines_to_records
from quarterbook.operators.registry import clean_entries
from quarterbook.operators.relational import lookup_join
from quarterbook.schemas import (
    EXPENSES,
    LEDGER_ARCHIVES,
    LEDGER_LINES,
    PERIOD,
    PROVIDERS,
    REGISTRY_FILES,
    REGISTRY_ROWS,
    STAGED_EXPENSES,
    STAGED_SUMMARIES,
    Table,
)
from quarterbook.session import run_concurrently, new_work_folder
from quarterbook.sources.store import TableStore
from quarterbook.sources.tables import read_table
