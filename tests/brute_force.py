"""Pure-Python reference parsers for raw files, for expected results that SQL cannot express."""

from __future__ import annotations

import csv
import io
import re
import zipfile
import zlib
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from xml.dom import minidom

import pyarrow.parquet as pq

REQUIRED_HEADERS = ("REG_ANS", "DESCRICAO", "VL_SALDO_FINAL")


def table(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def extract_links(page: str | None) -> list[str]:
    links = []

    class LinkParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "a" and dict(attrs).get("href"):
                links.append(dict(attrs)["href"])

    LinkParser().feed(page or "")
    return links


def members(archive: bytes) -> list[tuple[str, bytes]] | None:
    """Return the name and content of each file in the archive, or None if it is corrupt."""
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive))
        return [
            (m.filename, zip_file.read(m))
            for m in zip_file.infolist()
            if not m.is_dir()
        ]
    except (zipfile.BadZipFile, zlib.error):
        return None


def get_first_deliveries(data_dir: str) -> list[tuple]:
    first_by_name = {}
    for row in sorted(
        table(data_dir, "ledger_archives"), key=lambda row: (row[2], row[0])
    ):
        first_by_name.setdefault(row[1], row)
    return list(first_by_name.values())


def period(path: str) -> tuple:
    match = re.search("([0-9])T([0-9]{4})", path.split("/")[-1])
    return (int(match[2]), int(match[1])) if match else (None, None)


def amount(value: str | Decimal | None) -> Decimal | None:
    if isinstance(value, str):
        text = value.replace(".", "").replace(",", ".").strip(" ")
        value = Decimal(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None
    if value is None or abs(value) >= 10**20:
        return None
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


class LedgerFile:
    """A parsed file: ``format``, ``header``, and data ``rows`` and required ``fields`` by row number."""

    def __init__(self, path: str, content: bytes) -> None:
        self.path = path
        suffix = path.lower().rpartition(".")[2]
        self.format = {"csv": "delimited", "txt": "delimited", "xlsx": "workbook"}.get(
            suffix
        )
        parse = _parse_worksheet if self.format == "workbook" else _parse_delimited
        self.rows = parse(content) if self.format else {}
        self.header = [name or "" for name in self.rows.pop(1)] if self.rows else None
        self.is_usable = set(REQUIRED_HEADERS) <= set(self.header or ())
        self.fields = {}
        for row_num, row in self.rows.items() if self.is_usable else ():
            reg_id, description, value = (
                dict(enumerate(row)).get(self.header.index(n)) for n in REQUIRED_HEADERS
            )
            reg_id = str(int(reg_id)) if isinstance(reg_id, Decimal) else reg_id
            self.fields[row_num] = (reg_id, description, value)

    @property
    def expenses(self) -> list[tuple]:
        keywords = re.compile("eventos|sinistros|assistenc", re.IGNORECASE | re.ASCII)
        return [row for row in self.fields.values() if keywords.search(row[1] or "")]

    @property
    def outcome(self) -> str:
        raw_amounts = [
            row[2]
            for row in self.expenses
            if isinstance(row[2], str) and row[2].strip(" ")
        ]
        failures = {
            "ignored_type": not self.format,
            "unreadable": not self.header,
            "missing_columns": not self.is_usable,
            "bad_amount": None in map(amount, raw_amounts),
            "no_period": None in period(self.path),
        }
        return next(
            (reason for reason, failed in failures.items() if failed), "accepted"
        )


def compute_archive_totals(data_dir: str) -> list[tuple]:
    totals = defaultdict(Decimal)
    for *_, archive in get_first_deliveries(data_dir):
        for file in (LedgerFile(*member) for member in members(archive) or ()):
            for reg_id, _, value in file.expenses if file.outcome == "accepted" else ():
                if filer_id := (reg_id or "").strip(" "):
                    totals[filer_id, *period(file.path)] += amount(value) or 0
    return [(*key, total) for key, total in totals.items()]


def _parse_delimited(content: bytes) -> dict[int, list]:
    lines = [line for line in re.split("\r?\n", content.decode("latin-1")) if line]
    rows = (next(csv.reader([line], delimiter=";")) for line in lines)
    return {
        row_num: [value or None for value in row]
        for row_num, row in enumerate(rows, start=1)
    }


def _parse_worksheet(content: bytes) -> dict[int, list]:
    parts = dict(members(content) or ())
    if not parts:
        return {}

    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(parts[part]).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            c.data for elem in node.getElementsByTagName(tag) for c in elem.childNodes
        )

    def parse_cell(cell):
        if cell.getAttribute("t") == "s":
            return shared_strings[int(get_text(cell, "v"))]
        return (
            get_text(cell, "t")
            if cell.getAttribute("t")
            else Decimal(get_text(cell, "v"))
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    first_sheet_path = targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ]
    rows = {}
    for row in find_elements(f"xl/{first_sheet_path}", "row"):
        if cells := {
            ord(c.getAttribute("r")[0]) - ord("A"): parse_cell(c)
            for c in row.childNodes
        }:
            rows[int(row.getAttribute("r"))] = [
                cells.get(i) for i in range(max(cells) + 1)
            ]
    return rows
