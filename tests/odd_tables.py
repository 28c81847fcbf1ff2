"""Small edge-case input tables, with low-cardinality keys to force ties and duplicates.

All data, including the malformed text and corrupt files, is synthetic.
"""

from __future__ import annotations

import csv
import io
from codecs import BOM_UTF8
import zipfile
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from quarterbook import schemas
from tests.builders import (
    LEDGER_HEADER,
    REGISTRY_HEADER,
    make_arrow_table,
    day,
    make_text_file,
    make_valid_tax_id,
    workbook,
    make_zip_file,
)

BLANKS = [None, "", " "]
VALID_TAX_IDS = [make_valid_tax_id(i * 7_654_321_987) for i in range(1, 25)]
TAX_IDS = [
    *VALID_TAX_IDS,
    *[VALID_TAX_IDS[0]] * 12,
    *BLANKS,
    "11.222.333/0001-81",
    "11222333000182",
    "00000000000000",
    "11222333000181.0",
    "1234567000195",
    "١١٢٢٢٣٣٣٠٠٠١٨١",
]
REG_IDS = [
    *map(str, range(100, 120)),
    *["9"] * 12,
    *BLANKS,
    "10",
    "010",
    " 10 ",
    "\t10",
    "é",
]
NAMES = [
    "ALFA SAÚDE",
    "ALFA SAÃ\x9aDE",
    "ALFA SAU\u0301DE",
    " alfa  saúde ",
    '\tBETA "NORTE"; 100%\xa0',
    "GAMA\\\r\nSUL_",
    "€ SÃ£o",
    "\uff21",
    "\U0001f600",
    "\xa0\u3000",
    "\x1f",
]
CATEGORIES = [
    *BLANKS,
    "Cooperativa Médica",
    "Cooperativa MÃ©dica",
    " Seguradora",
    "*",
    "NI",
]
STATES = [
    *BLANKS,
    "SP",
    "SP",
    "RJ",
    "sp",
    "r.j.",
    "Minas",
    "35",
    "S",
    "SÃ£o",
    " SEM_MATCH ",
    "NI",
]
STATUSES = [schemas.ACTIVE, schemas.CANCELLED, schemas.CANCELLED]
ACCOUNT_CODES = [
    *BLANKS,
    "3",
    "31",
    " 31",
    "4",
    "41",
    "41",
    "41 ",
    "411",
    "412",
    "4111",
    "41999",
    "4é",
]
DESCRIPTIONS = [
    *BLANKS,
    *["EVENTOS CONHECIDOS"] * 4,
    ' Sinistros; "a liquidar" ',
    "despesa assistencial",
    "ASSISTÊNCIA",
    "Receitas",
    "AßISTENCIAL",
    "SıNISTROS",
    'nota ""longa""; ' * 400 + "eventos",
]
VALID_AMOUNTS = [
    *BLANKS,
    *["1.234,56", "1.234", "-0,50", "0", "+7", " 2,005 ", "-2,005", "1..0", "10"],
]
MALFORMED_AMOUNTS = ["NaN", "1e3", "R$ 5", ",5", "5,", ".", "1,2,3", "5\t", "9" * 21]
PLAIN_AMOUNTS = [
    *["1234.5", "10", "0", " 2.005 ", "+3", "-0.004", "-0.005", "-8"] * 3,
    *BLANKS,
    *["NaN", "1e3", ".5", "5.", "1,5", "5\n", "9" * 20 + ".995"],
]
DATED_FILES = [
    "1T2025.csv",
    "a/2T2025.txt",
    "b/2T2025_x.csv",
    "3T2025.csv",
    "r_4T2024_1T2020.csv",
]
UNDATED_FILES = ["1t2025.csv", "1T2025/saldo.csv", "1T202.csv"]
TIMESTAMPS = [
    day(90),
    day(179),
    day(180) - timedelta(microseconds=1),
    day(180),
    day(400),
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write every input table as ``<output_dir>/<name>.parquet``."""
    rng = Random(seed)
    tables = {
        schemas.LEDGER_LINES: _make_ledger_lines(rng),
        schemas.LEDGER_FILES: _make_ledger_files(rng).items(),
        schemas.LEDGER_ARCHIVES: _make_archives(rng),
        schemas.REGISTRY_ROWS: _sample_rows(
            rng,
            90,
            REG_IDS,
            TAX_IDS,
            NAMES + BLANKS,
            CATEGORIES,
            STATES,
            STATUSES,
            TIMESTAMPS,
        ),
        schemas.REGISTRY_FILES: _make_registry_files(rng).items(),
        schemas.STAGED_EXPENSES: _make_staged_expenses(rng),
        schemas.STAGED_SUMMARIES: _sample_rows(
            rng, 150, NAMES + BLANKS, STATES, *[PLAIN_AMOUNTS] * 3
        ),
        schemas.PROVIDERS: _make_providers(rng),
        schemas.EXPENSES: _make_expenses(rng),
        schemas.DIRECTORY_PAGES: _make_directory_pages().items(),
        schemas.LOOKUP_REQUESTS: enumerate(tax_id or "n/a" for tax_id in TAX_IDS),
        schemas.SEARCH_REQUESTS: _make_search_requests(rng),
    }
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )


def _sample_rows(rng: Random, count: int, *value_pools: list) -> list[tuple]:
    rows = [tuple(rng.choice(pool) for pool in value_pools) for _ in range(count)]
    return rows + rows[: count // 10]


def _make_ledger_lines(rng: Random) -> list[tuple]:
    def sample_lines(count: int, amounts: list, files: list[str]) -> list[tuple]:
        reg_ids = [*REG_IDS, "777"]
        return _sample_rows(
            rng,
            count,
            reg_ids,
            ACCOUNT_CODES,
            DESCRIPTIONS,
            amounts,
            amounts,
            files,
            TIMESTAMPS,
        )

    rows = sample_lines(
        1500, VALID_AMOUNTS, [*DATED_FILES, *UNDATED_FILES, "5T2025.csv"]
    )
    rows += sample_lines(
        100, VALID_AMOUNTS + MALFORMED_AMOUNTS, ["bad/1T2025.csv", "bad/sem_data.csv"]
    )
    rows.append(("9", "3", "Receitas", "x", "x", DATED_FILES[0], day(0)))
    rows.append(
        ("9", "41", "EVENTOS", None, "12345678901234567,89", "1T2019.csv", day(0))
    )
    null_code_row = ("9", None, "EVENTOS", "1", "2")
    empty_code_row = ("9", "", "EVENTOS", "1", "2")
    shifted_row = ("9", "EVENTOS", None, "1", "2")
    file_variants = {
        "original": [null_code_row, null_code_row, empty_code_row],
        "reordered": [empty_code_row, null_code_row, null_code_row],
        "same_day": [null_code_row, empty_code_row, null_code_row],
        "recounted": [null_code_row, empty_code_row, empty_code_row],
        "amended": [null_code_row, empty_code_row, (*null_code_row[:4], "3")],
        "unsound": [null_code_row, empty_code_row, (*null_code_row[:4], "x")],
        "shifted": [null_code_row, shifted_row, empty_code_row],
    }
    day_offsets = {"reordered": 1, "amended": 2, "unsound": 3}
    for name, content in file_variants.items():
        rows += [
            (*line, f"1T2023_{name}.csv", day(day_offsets.get(name, 0)))
            for line in content
        ]
    rng.shuffle(rows)
    return rows


def _make_delimited_file(
    header: str, rows: list[tuple], encoding: str = "latin-1", **dialect
) -> bytes:
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=";", **dialect)
    writer.writerows([header.split(";"), *rows])
    return buffer.getvalue().encode(encoding, errors="replace")


def _make_ledger_files(rng: Random) -> dict[str, bytes]:
    def sample_lines(amounts: list = VALID_AMOUNTS) -> list[tuple]:
        return _sample_rows(rng, 40, REG_IDS, DESCRIPTIONS, amounts)

    columns = LEDGER_HEADER.split(";")
    reversed_column_rows = [(*row[::-1], "x") for row in sample_lines()]
    mixed_type_rows = [
        columns,
        (100.0, "EVENTOS", 1234.5),
        (),
        (None, "EVENTOS", "1.234"),
        (9, None, -0.005),
    ]
    return {
        "1T2025.csv": _make_delimited_file(
            LEDGER_HEADER, sample_lines(), lineterminator="\n"
        ),
        "a b/ç+%20:[1]/2T2025.TXT": _make_delimited_file(
            LEDGER_HEADER, sample_lines(), quoting=csv.QUOTE_ALL
        ),
        "_oculto/../.3T2025.csv": _make_delimited_file(
            "VL_SALDO_FINAL;DESCRICAO;REG_ANS;REG_ANS", reversed_column_rows
        ),
        "ano=2025/1T2025_curto.csv": make_text_file(
            "",
            "\r",
            LEDGER_HEADER,
            "9",
            " ",
            LEDGER_HEADER,
            "9;EVENTOS;1;2",
            ";;",
            '9;"EVENTOS;3',
        ),
        "1T2025_ruim.csv": _make_delimited_file(
            LEDGER_HEADER, sample_lines(MALFORMED_AMOUNTS)
        ),
        "1T2025/saldo.csv": _make_delimited_file(LEDGER_HEADER, sample_lines()),
        "1T2025_cabecalho.csv": LEDGER_HEADER.encode(),
        "1T2025_minusculo.csv": _make_delimited_file(
            LEDGER_HEADER.lower(), sample_lines()
        ),
        "1T2025_sem_valor.csv": make_text_file("REG_ANS;;DESCRICAO ", "9;;EVENTOS"),
        "1T2025_bom.csv": BOM_UTF8 + make_text_file(LEDGER_HEADER, "9;EVENTOS;1"),
        "1T2025_bom_data.csv": BOM_UTF8
        + make_text_file(f"DATA;{LEDGER_HEADER}", ";9;EVENTOS;2"),
        f"1T2025_{'çã' * 22}.csv": make_text_file(LEDGER_HEADER, "9;EVENTOS;4"),
        "1T2025_vazio.csv": b"",
        "1T2025_em_branco.txt": b"\r\n\n",
        "1T2025.csv.bak": _make_delimited_file(LEDGER_HEADER, sample_lines()),
        "1T2025.xlsx": workbook([columns, *sample_lines()]),
        "2T2025.XLSX": workbook(mixed_type_rows, shared_text=False),
        "2T2025_ruim.xlsx": workbook([columns, *sample_lines(MALFORMED_AMOUNTS)]),
        "2T2025_cabecalho.xlsx": workbook([columns]),
        "2T2025_outro.xlsx": workbook([["REG_ANS", None, "SALDO"], [9, 1, 2]]),
        "2T2025_vazio.xlsx": workbook([]),
        "2T2025_cortado.xlsx": workbook([columns])[:-30],
    }


def _make_archives(rng: Random) -> list[tuple]:
    members = {
        "4T2024.csv": make_text_file(LEDGER_HEADER, "9;EVENTOS;1,00"),
        "notas.md": b"intacto",
    }
    bad_crc_zip = make_zip_file(members, zipfile.ZIP_STORED).replace(
        b"intacto", b"alterad"
    )
    return [
        (7, "a.zip", day(1), make_zip_file({"dados/": b"", **_make_ledger_files(rng)})),
        (1, "a.zip", day(5), make_zip_file(members)),
        (3, "b.zip", day(2), make_zip_file(members)),
        (2, "b.zip", day(2), bad_crc_zip),
        (4, "c.zip", day(3), make_zip_file({"dados/": b""})),
        (5, "d.zip", day(4), make_zip_file(members)[:-25]),
        (6, "A.zip", day(6), make_zip_file(members)),
        (8, "e.zip", day(6), b""),
    ]


def _make_registry_files(rng: Random) -> dict[str, bytes]:
    names = [name for name in NAMES if "\n" not in name] + BLANKS

    def sample_entries() -> list[tuple]:
        unused_columns = [[""]] * 5
        return _sample_rows(
            rng,
            40,
            REG_IDS,
            TAX_IDS[6:],
            names,
            ["a;b"],
            CATEGORIES,
            *unused_columns,
            STATES,
        )

    malformed_rows = [
        tuple(REGISTRY_HEADER.split(";")),
        ("REG_ANS", " cnpj"),
        ("9", VALID_TAX_IDS[7]),
        ("9",),
    ]
    reordered_column_rows = _sample_rows(rng, 10, TAX_IDS, STATES, names, TAX_IDS)
    return {
        "Relatorio_cadop.csv": _make_delimited_file(
            REGISTRY_HEADER, sample_entries() + malformed_rows, "utf-8"
        ),
        "Relatorio_cadop_bom.csv": BOM_UTF8
        + make_text_file(f"9;{VALID_TAX_IDS[7]};SEM CABECALHO"),
        "Relatorio_cadop_canceladas.csv": _make_delimited_file(
            REGISTRY_HEADER, sample_entries(), quoting=csv.QUOTE_ALL
        ),
        "Relatorio_cadop ç.csv": _make_delimited_file(
            "cnpj operadora; uf ;Razão Social;CNPJ", reordered_column_rows, "utf-8"
        ),
        "Relatorio_cadop_sem_cnpj.csv": make_text_file("REG_ANS;UF", "9;SP"),
        "Relatorio_cadop_vazio.csv": b"",
        "Relatorio_cadop.csv.bak": _make_delimited_file(
            REGISTRY_HEADER, sample_entries()
        ),
        "relatorio_cadop.csv": _make_delimited_file(REGISTRY_HEADER, sample_entries()),
    }


def _make_staged_expenses(rng: Random) -> list[tuple]:
    years = [
        *["2025"] * 12,
        "2024",
        "02023",
        "32768",
        " 2025",
        "2025.0",
        "2025\n",
        *BLANKS,
    ]
    quarters = [*"1234" * 4, "01", "T1", "2 ", "-1", *BLANKS]
    value_pools = (REG_IDS, PLAIN_AMOUNTS, years, quarters, TAX_IDS, NAMES + BLANKS)
    return [*_sample_rows(rng, 500, *value_pools), (None,) * 6]


def _make_providers(rng: Random) -> list[tuple]:
    statuses = [*STATUSES, schemas.ACTIVE, schemas.UNKNOWN, "ativa", None]
    attribute_rows = _sample_rows(
        rng, 21, REG_IDS, NAMES, CATEGORIES, STATES[:7] + ["NI"], statuses
    )
    return [
        (tax_id, *row) for tax_id, row in zip([*VALID_TAX_IDS[:20], ""], attribute_rows)
    ]


def _make_expenses(rng: Random) -> list[tuple]:
    amounts = [
        "0",
        "10",
        "10",
        "10",
        "10.01",
        "-10",
        "0.03",
        "200",
        "1999.99",
        "12345678901234.56",
    ]
    rows = _sample_rows(
        rng,
        450,
        [reg_id for reg_id in REG_IDS if reg_id is not None],
        [*VALID_TAX_IDS, *[VALID_TAX_IDS[0]] * 12, None, ""],
        NAMES[:3],
        [2021, 2023, 2024, 2024],
        [1, 2, 3, 4],
        [Decimal(amount) for amount in amounts],
    )
    rows.append(("9", None, NAMES[0], 2025, 2, Decimal("9" * 19)))
    return [(i * 37 % 499, *row) for i, row in enumerate(rows)]


def _make_search_requests(rng: Random) -> list[tuple]:
    search_terms = [*BLANKS, "a", "SA", "saúde", "\xa0ALFA\n", "%", "_"]
    search_terms += ["\r\ns", "\U0001f600", "07", "zzzz"]
    statuses = [None, None, None, *STATUSES, schemas.UNKNOWN, ""]
    pages = [None, None, 1, 1, 2, 3, 0, 2**31 - 1]
    page_sizes = [None, None, 1, 2, 3, 100, 101, 0]
    rows = _sample_rows(rng, 150, search_terms, statuses, pages, page_sizes)
    return [(request_id, *row) for request_id, row in enumerate(rows)]


def _make_directory_pages() -> dict[str, str | None]:
    root = "https://a.example/demonstracoes_contabeis/"
    return {
        root: '<a href="2025/"><A HREF=2024/><a href="2024/"><a href="2023/"><a href="20260/">'
        '<a href="2022/"><!-- <a href="2027/"> --><a href="../"><a href>',
        f"{root}2025/": "<a href='1T2025.zip'>" * 2
        + "<a href='../x/./2T&#50;025.ZIP'>",
        f"{root}2024/": '<a data-href="9.zip" title="a>b" href = "4T2024.zip">'
        '<a href="3T2024.zip">',
        f"{root}2023/": None,
        f"{root}2027/": '<a href="1T2027.zip"><link href="a.css"><abbr href="b">'
        '<a href="?a&amp;b#c">',
        "https://b.example/demonstracoes_contabeis/": "<script>'<a href=\"2025/\">'</script>",
        "https://a.example/x_ativas/": '<a href="b.CSV"><a href="Z.txt"><a href="c.pdf">',
        "https://a.example/x_canceladas/": '<a href="a.csv"><a href="novo/caf&eacute;.Zip">',
        "https://b.example/x_ativas/": '<a href="//c.example/leia.pdf"><a href="/">',
        "https://b.example/x_canceladas/": None,
    }
