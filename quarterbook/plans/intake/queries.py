"""Parse raw files into rows and report errors for files that produced none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from quarterbook.operators import ledger
from quarterbook.operators.columns import union_tagged
from quarterbook.operators.records import summarize_header_layouts, with_amounts
from quarterbook.operators.registry import clean_entries
from quarterbook.schemas import (
    LEDGER_ARCHIVES,
    LEDGER_FILES,
    REGISTRY_FILES,
    STAGED_EXPENSES,
)
from quarterbook.session import materialize, new_work_folder
from quarterbook.sources import registry_files
from quarterbook.sources.folders import write_binary_files, unescape_path
from quarterbook.sources.tables import read_table


def _read_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LEDGER_FILES).toDF("source_file", "content")
