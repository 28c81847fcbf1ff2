"""Test business rules on small synthetic datasets with manually calculated results."""

import pytest
from quarterbook.operators import catalog, reconciliation, reports, resends
from quarterbook.plans.reports.queries import state_category_cube
from quarterbook.schemas import (
    DIRECTORY_PAGES,
    LEDGER_ARCHIVES,
    LEDGER_LINES,
    PROVIDERS,
    REGISTRY_ROWS,
    STAGED_SUMMARIES,
)
from tests.builders import day, facts, make_df, make_valid_tax_id
from tests.compare import assert_rows, collect_rows

OLD = make_valid_tax_id(1001)
NEW = make_valid_tax_id(2002)


def expense_lines(spark, rows):
    """Build expense lines for filer 1 from ``(source_file, arrival_day, amount)`` tuples."""
    records = (
        ("1", "41", "EVENTOS", None, amount, file, day(arrival_day))
        for file, arrival_day, amount in rows
    )
    return make_df(spark, LEDGER_LINES, records)


def entries(spark, rows):
    """Build registry entries from ``(reg_id, tax_id, status, arrival_day)`` tuples."""
    records = (
        (reg_id, tax_id, "NAME", None, None, status, day(arrival_day))
        for reg_id, tax_id, status, arrival_day in rows
    )
    return make_df(spark, REGISTRY_ROWS, records)


def test_file_versions_are_grouped_by_folder_and_name(spark):
    same_name = [("norte/1T2025.csv", 1, "100"), ("sul/1T2025.csv", 2, "7")]
    amended = [
        ("2T2025.csv", 1, "100"),
        ("2T2025_v2.csv", 2, "100"),
        ("2T2025_v2.csv", 2, "1"),
    ]
    malformed = [
        ("3T2025.csv", 1, "100"),
        ("3T2025_v2.csv", 2, "5"),
        ("3T2025_v2.csv", 2, "abc"),
    ]
    out_of_order = [
        ("4T2025_v2_v2.txt", 1, "30"),
        ("4T2025_v2.csv", 2, "20"),
        ("4T2025.csv", 3, "1"),
    ]
    lines = expense_lines(spark, same_name + amended + malformed + out_of_order)
    totals = resends.compute_latest_version_totals(lines, resend_suffix="_v2")
    expected = [(1, 107, 0), (2, 101, 100), (3, 100, 0), (4, 1, 50)]
    assert_rows(
        totals.select("fiscal_quarter", "amount", "superseded_amount"), expected
    )


def test_fully_rejected_quarter_is_reported_as_facts_only(spark):
    lines = [("1T2025.csv", 0, "abc"), ("2T2025.csv", 0, "5"), ("3T2025.csv", 0, "6")]
    lines = expense_lines(spark, [*lines, ("4T2025.csv", 0, "8")])
    fact_rows = [
        ("1", 2024, 4, 1),
        ("1", 2025, 1, 9),
        ("1", 2025, 2, 5),
        ("1", 2025, 3, 7),
    ]
    discrepancies = reconciliation.reconcile_totals_with_facts(
        lines, facts(spark, fact_rows)
    )
    expected = [
        (1, None, 9, "facts_only"),
        (3, 6, 7, "differs"),
        (4, 8, None, "ledger_only"),
    ]
    assert_rows(discrepancies.drop("reg_id", "fiscal_year"), expected)


def test_above_mean_count_respects_periods_and_min_rows(spark):
    amounts = {"a": (9, 9, 9), "b": (9, 9, 0), "c": (0, 0, 9), "d": (0, 0, 0)}
    df = facts(
        spark,
        [
            (tax_id, 2025, q + 1, amounts[tax_id][q])
            for tax_id in amounts
            for q in range(3)
        ],
    )
    assert [
        reports.count_providers_above_mean(df, min_rows=n).first()[0] for n in (1, 2, 3)
    ] == [3, 2, 1]
    assert (
        reports.count_providers_above_mean(df, [(2025, 2), (2025, 3)]).first()[0] == 1
    )


def test_cube_is_written_to_parquet(spark, odd_dir, left_behind):
    cube = collect_rows(state_category_cube(spark, odd_dir))
    assert cube
    assert_rows(spark.read.parquet(str(left_behind("statistics"))), cube)


def test_find_missing_archives_skips_existing_archives(spark):
    root = "https://portal.example/demonstracoes_contabeis/"
    links = "".join(
        f'<a href="{href}">' for href in ("1T2025.zip", "2T2025.zip", "x/3T2025.zip")
    )
    pages = make_df(
        spark, DIRECTORY_PAGES, [(root, '<a href="2025/">'), (f"{root}2025/", links)]
    )
    names = ["1T2025.zip", "1T2025.zip", "2t2025.zip", "3T2025.zip"]
    existing = make_df(
        spark, LEDGER_ARCHIVES, [(n, name, day(0), b"") for n, name in enumerate(names)]
    )
    missing = catalog.find_missing_archives(
        catalog.find_latest_archives(pages), existing
    )
    assert_rows(missing.select("archive_url"), [(f"{root}2025/2T2025.zip",)])
