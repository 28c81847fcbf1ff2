"""Read raw registry files by header name or by field position."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from quarterbook.functions.text import is_blank, repair_encoding
from quarterbook.operators.relational import with_columns_computed_once
from quarterbook.schemas import ACTIVE, CANCELLED
from quarterbook.sources.folders import FileTree

# Glob for registry file names, and the substring that identifies files of cancelled providers.
REGISTRY_FILE_PATTERN = "Relatorio_cadop*.csv"
CANCELLED_FILE_MARKER = "canceladas"

# Accepted header aliases for each field (case-insensitive).
REGISTRY_HEADERS = {
    "reg_id": ("REGISTRO_OPERADORA", "REGISTRO_ANS", "REG_ANS", "RegistroANS"),
    "tax_id": ("CNPJ", "CNPJ_OPERADORA", "CNPJ Operadora"),
    "legal_name": ("RAZAO_SOCIAL", "RazaoSocial", "Razão Social"),
    "category": ("MODALIDADE",),
    "state_code": ("UF",),
}

# 1-based position of each field in the standard layout.
REGISTRY_POSITIONS = {
    "reg_id": 1,
    "tax_id": 2,
    "legal_name": 3,
    "category": 5,
    "state_code": 11,
}

# Prefixes of the first two fields that identify a header line (case-sensitive).
HEADER_LINE_PREFIXES = {
    "reg_id": ("REGISTRO_OPERADORA", "Registro_ANS"),
    "tax_id": ("CNPJ", "Cnpj"),
}


def filter_current_registry_files(files: DataFrame) -> DataFrame:
    """Keep rows whose ``file_name`` matches the registry pattern, excluding files like backups."""
    prefix, suffix = REGISTRY_FILE_PATTERN.split("*")
    return files.filter(
        F.col("file_name").startswith(prefix) & F.col("file_name").endswith(suffix)
    )


def drop_header_lines(entries: DataFrame) -> DataFrame:
    """Drop entries with a blank tax id, and header lines at any position in a file."""
    should_drop = is_blank("tax_id")
    for column, prefixes in HEADER_LINE_PREFIXES.items():
        should_drop |= (
            F.col(column).rlike(rf"\A(?:{'|'.join(prefixes)})").eqNullSafe(True)
        )
    return entries.filter(~should_drop)
