"""Test data builders. All companies, tax ids and files they produce are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import cycle
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.schemas import EXPENSES, LEDGER_LINES, Table

LEDGER_HEADER = "REG_ANS;DESCRICAO;VL_SALDO_FINAL"
REGISTRY_HEADER = "REGISTRO_OPERADORA;CNPJ;Razao_Social;Apelido;Modalidade;;;;;;UF"

_SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_arrow_table(schema: Table | str, rows: Iterable[Sequence]) -> pa.Table:
    spark_schema = (
        schema.schema if isinstance(schema, Table) else StructType.fromDDL(schema)
    )
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[Sequence]
) -> DataFrame:
    ddl = schema.ddl if isinstance(schema, Table) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), ddl)


def day(offset: int) -> datetime:
    """Return the timestamp ``offset`` days after 2025-01-01."""
    return datetime(2025, 1, 1) + timedelta(days=offset)


def facts(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build expense facts from ``(tax_id, year, quarter, amount)``, using tax_id as id and name."""
    full_rows = (
        (index, tax_id, tax_id, tax_id, year, quarter, Decimal(f"{amount:.2f}"))
        for index, (tax_id, year, quarter, amount) in enumerate(rows)
    )
    return make_df(spark, EXPENSES, full_rows)


def ledger_lines(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build ledger lines from ``(source_file, reg_id, account_code, description, closing_amount)``."""
    full_rows = (
        (reg_id, code, description, None, amount, file, day(0))
        for file, reg_id, code, description, amount in rows
    )
    return make_df(spark, LEDGER_LINES, full_rows)


def make_valid_tax_id(base_number: int) -> str:
    digits = f"{base_number:012d}"
    for _ in range(2):
        remainder = (
            sum(int(d) * w for d, w in zip(digits[::-1], cycle(range(2, 10)))) % 11
        )
        digits += str(0 if remainder < 2 else 11 - remainder)
    return digits


def make_text_file(*lines: str, encoding: str = "latin-1") -> bytes:
    return "".join(f"{line}\n" for line in lines).encode(encoding)


def make_registry_line(
    reg_id: str, tax_id: str, name: str, category: str = "", state: str = ""
) -> str:
    return f"{reg_id};{tax_id};{name};;{category};;;;;;{state}"


def make_zip_file(
    members: dict[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def workbook(rows: Sequence[Sequence], shared_text: bool = True) -> bytes:
    """Build an XLSX workbook with its first sheet stored as sheet2.xml. None omits the cell."""
    shared_strings: list[str] = []

    def render_cell(cell_ref: str, value) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared_text:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    body = ""
    for row_number, row in enumerate(rows, start=1):
        cells = "".join(
            render_cell(f"{column}{row_number}", value)
            for column, value in zip("ABCDEFGH", row)
        )
        body += f'<row r="{row_number}">{cells}</row>'
    return make_zip_file(
        {
            "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>'
            '<sheet name="A" sheetId="2" r:id="b"/><sheet name="B" sheetId="1" r:id="a"/>'
            "</sheets></workbook>",
            "xl/_rels/workbook.xml.rels": "<Relationships>"
            f'<Relationship Id="a" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="sharedStrings.xml"/>'
            "</Relationships>",
            "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NAMESPACE}"><sheetData/></worksheet>',
            "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NAMESPACE}"><sheetData>{body}'
            "</sheetData></worksheet>",
            "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NAMESPACE}">{"".join(shared_strings)}</sst>',
        }
    )
