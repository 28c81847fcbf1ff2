"""End-to-end CLI tests on a small download directory with hand-computed expected results.

The companies and their tax IDs are fictitious.
"""

import gzip
import json
import os
from decimal import Decimal
from pathlib import Path

import pytest

from quarterbook.cli import main
from quarterbook.schemas import SUMMARY
from quarterbook.sources.store import TableStore
from quarterbook.streaming.archive_intake import LANDED_LEDGER
from tests.builders import (
    LEDGER_HEADER,
    REGISTRY_HEADER,
    make_registry_line,
    make_text_file,
    make_zip_file,
)
from tests.compare import assert_rows, collect_rows

ACTIVE_REGISTRY_LINES = [
    make_registry_line(
        "100001", "11222333000181", "ALFA SAÚDE", "Medicina de Grupo", "SP"
    ),
    make_registry_line(
        "100002", "22233344000183", "BETA VIDA", "Cooperativa Médica", "RJ"
    ),
    make_registry_line("100003", "01234567000195", "GAMA ODONTO", "Odontologia", "SP"),
    make_registry_line("100004", "33344455000100", "DELTA PLANOS", "Autogestão", "MG"),
]
CANCELLED_REGISTRY_LINES = [
    make_registry_line(
        "100000", "11222333000181", "ALFA ANTIGA", "Medicina de Grupo", "PR"
    ),
    make_registry_line("100005", "44455566000183", "EPSILON MED", "Filantropia"),
]
LEDGER = {
    "1T2025": [
        "100001;EVENTOS CONHECIDOS;1.000,00",
        "100001;Sinistros a liquidar;234,56",
        "100001;RECEITAS;9.999,99",
        "100002;EVENTOS;0,00",
        "100003;Despesa assistencial;200,00",
        "100004;EVENTOS;400,00",
        "999999;EVENTOS;50,00",
    ],
    "2T2025": [
        "100001;EVENTOS;1.500,50",
        "100002;EVENTOS;3.000,00",
        "100003;EVENTOS;-20,00",
        "100005;EVENTOS;700,00",
        "100005;ASSISTÊNCIA JURÍDICA;80,00",
    ],
    "3T2025": [
        "100001;EVENTOS;2.469,12",
        "100002;EVENTOS;100,00",
        "100003;EVENTOS;500,00",
        "100004;EVENTOS;300,00",
        ";EVENTOS;10,00",
    ],
}


def write_downloads(downloads_dir: Path, ledger: dict[str, list[str]]) -> Path:
    downloads_dir.mkdir()
    for name, lines in ledger.items():
        archive = make_zip_file({f"{name}.csv": make_text_file(LEDGER_HEADER, *lines)})
        (downloads_dir / f"{name}.zip").write_bytes(archive)
    active_registry = make_text_file(
        REGISTRY_HEADER, *ACTIVE_REGISTRY_LINES, encoding="utf-8"
    )
    (downloads_dir / "Relatorio_cadop.csv").write_bytes(active_registry)
    (downloads_dir / "Relatorio_cadop_canceladas.csv").write_bytes(
        make_text_file(REGISTRY_HEADER, *CANCELLED_REGISTRY_LINES)
    )
    return downloads_dir


def run(*args) -> int:
    return main([str(arg) for arg in args])


def read_lines(output_dir: Path) -> list[str]:
    parts = [(part, part.read_bytes()) for part in sorted(output_dir.glob("part-*"))]
    contents = [
        gzip.decompress(raw) if part.suffix == ".gz" else raw for part, raw in parts
    ]
    return b"".join(contents).decode().splitlines()


def report(output_dir: Path, name: str) -> dict:
    return json.loads((output_dir / "reports" / f"{name}.json").read_text())


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory) -> Path:
    """Run one refresh and return the parent of its ``downloads``, ``warehouse`` and ``run`` dirs."""
    base_dir = tmp_path_factory.mktemp("home")
    downloads_dir = write_downloads(base_dir / "downloads", LEDGER)
    assert run("refresh", downloads_dir, base_dir / "warehouse", base_dir / "run") == 0
    return base_dir


@pytest.fixture
def ask(spark, home, tmp_path_factory):
    def run_query(command, *args):
        output_dir = tmp_path_factory.mktemp("answer") / "rows"
        assert run(command, home / "warehouse", *args, "--save", output_dir) == 0
        return spark.read.parquet(str(output_dir))

    return run_query


def test_refresh_writes_run_reports(home):
    refresh = report(home / "run", "refresh")
    assert (
        refresh["outcome"] == "published"
        and refresh["started_at"] < refresh["ended_at"]
    )
    assert refresh["row_counts"] == {"providers": 5, "expenses": 12, "summary": 4}
    assert report(home / "run", "consolidation") == {
        "quarterly_totals": 13,
        "registry": 6,
    }
    expected_counts = {"blank_name": 1, "bad_amount": 1, "bad_tax_id": 2, "kept": 9}
    assert report(home / "run", "validation") == expected_counts


def test_stage_output_files(home):
    quarterly = read_lines(home / "run/quarterly")
    assert quarterly[0] == "REG_ANS;VL_SALDO_FINAL;ano;trimestre"
    assert {"100001;1234.56;2025;1", "100002;0.00;2025;1"} < set(quarterly)

    consolidated = read_lines(home / "run/consolidated")
    assert (
        consolidated[0] == "RegistroANS;VL_SALDO_FINAL;ano;trimestre;CNPJ;RAZAO_SOCIAL"
    )
    assert "100003;-20.00;2025;2;01234567000195;GAMA ODONTO" in consolidated
    assert "999999;50.00;2025;1;;" in consolidated
    assert read_lines(home / "run/consolidated_gzip") == consolidated

    summary = read_lines(home / "run/summary")
    assert summary[0] == "RAZAO_SOCIAL;UF;total_despesas;media_trimestral;desvio_padrao"
    totals = [line.split(";")[2] for line in summary[1:]]
    assert totals == ["5204.18", "3100.00", "700.00", "700.00"]
    assert summary[3] == "EPSILON MED;SEM_MATCH;700.00;700.0;"
    assert read_lines(home / "run/summary_gzip") == summary


def test_published_summary(spark, home):
    summary_df = TableStore(spark, str(home / "warehouse")).snapshot().read(SUMMARY)
    expected = [
        ("ALFA SAÚDE", "SP", Decimal("5204.18"), Decimal("1734.73"), Decimal("649.75")),
        ("BETA VIDA", "RJ", 3100, Decimal("1033.33"), Decimal("1703.92")),
        ("EPSILON MED", None, 700, 700, None),
        ("GAMA ODONTO", "SP", 700, 350, Decimal("212.13")),
    ]
    assert_rows(summary_df, expected)


def test_analytics_reports(ask):
    growth_df = ask("report", "growth").select("legal_name", "growth_pct")
    expected = [
        ("GAMA ODONTO", 150),
        ("ALFA SAÚDE", 100),
        ("EPSILON MED", 0),
        ("DELTA PLANOS", -25),
    ]
    assert collect_rows(growth_df) == expected
    assert collect_rows(ask("report", "states")) == [
        (1, "SP", Decimal("5884.18"), 2, Decimal("2942.09")),
        (2, "RJ", 3100, 1, 3100),
        (3, "MG", 700, 1, 700),
        (4, "NI", 700, 1, 700),
    ]
    assert collect_rows(ask("report", "above-mean")) == [(1,)]
    overall_df = (
        ask("report", "dashboard")
        .filter("item_key is null")
        .select("section", "amount")
    )
    assert_rows(overall_df, [("total", 10384.18), ("mean", 10384.18 / 12)])


def test_searches_and_lookups(ask):
    page_df = ask("search", "--status", "ATIVA", "--page", 2, "--page-size", 3)
    assert collect_rows(page_df.select("legal_name", "total_matches")) == [
        ("GAMA ODONTO", 4)
    ]
    assert collect_rows(ask("search", "--text", " saúde ").select("reg_id")) == [
        ("100001",)
    ]
    assert ask("search", "--text", "%").isEmpty()
    assert ask("provider", "01.234.567/0001-95").first()["legal_name"] == "GAMA ODONTO"
    history = collect_rows(ask("history", "01.234.567/0001-95"))
    assert history == [(2025, 1, 200), (2025, 2, -20), (2025, 3, 500)]


def test_invalid_requests_exit_with_error_message(home, capsys):
    assert run("search", home / "warehouse", "--page-size", 101) == 1
    assert run("provider", home / "warehouse", "1234567000195") == 1
    assert run("report", home / "nowhere", "growth") == 1
    assert run("batch", home / "downloads", home / "run") == 1
    assert capsys.readouterr().err.count("error: ") == 4


def test_stages_run_standalone_from_upstream_output(spark, home, tmp_path):
    downloads_dir = home / "downloads"
    assert run("consolidate", downloads_dir, home / "run", tmp_path / "second") == 0
    assert run("summarize", downloads_dir, tmp_path / "second", tmp_path / "third") == 0
    assert read_lines(tmp_path / "third/summary") == read_lines(home / "run/summary")
    assert run("import", downloads_dir, home / "run", tmp_path / "warehouse") == 0


def test_failed_or_rejected_refresh_does_not_publish(spark, home, tmp_path):
    store = TableStore(spark, str(home / "warehouse"))
    invalid_ledgers = {
        "failed": {"1T2025": ["1;EVENTOS;abc"]},
        "refused": {"5T2025": LEDGER["1T2025"]},
    }
    for outcome, ledger in invalid_ledgers.items():
        downloads_dir = write_downloads(tmp_path / f"{outcome}-downloads", ledger)
        assert run("refresh", downloads_dir, store.root, tmp_path / outcome) == 1
        assert report(tmp_path / outcome, "refresh")["outcome"] == outcome
    assert report(tmp_path / "refused", "refresh")["violations"] == {
        "expenses.quarter_invalid": 4
    }
    assert store.snapshot().version == 1


def test_ingests_each_archive_exactly_once(spark, tmp_path):
    downloads_dir = write_downloads(tmp_path / "downloads", LEDGER)
    assert run("ingest", downloads_dir, tmp_path / "landed") == 0
    late_archive = downloads_dir / "4T2020.ZIP"
    late_archive.write_bytes(
        make_zip_file({"4T2020.csv": make_text_file(LEDGER_HEADER, "1;EVENTOS;1")})
    )
    os.utime(late_archive, (0, 1_600_000_000))
    assert run("ingest", downloads_dir, tmp_path / "landed") == 0
    assert (
        TableStore(spark, str(tmp_path / "landed"))
        .snapshot()
        .read(LANDED_LEDGER)
        .count()
        == 18
    )


def test_predefined_queries_run_from_cli(spark, sample_dir, capsys):
    assert run("query", sample_dir, "above_mean_provider_count") == 0
    assert "provider_count" in capsys.readouterr().out
