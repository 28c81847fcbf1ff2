"""Test link extraction and download planning against the stdlib HTML parser and URL resolver."""

import re
from urllib.parse import urljoin

import pytest

from quarterbook.errors import MissingInputError
from quarterbook.operators import catalog
from quarterbook.plans.downloads import queries
from quarterbook.schemas import DIRECTORY_PAGES
from tests.brute_force import extract_links, table
from tests.builders import make_df
from tests.compare import assert_rows

# Examples from RFC 3986, section 5.4, plus a few cases it does not cover.
BASE_URL = "http://a/b/c/d;p?q"
RESOLVED_URLS = {
    "g:h": "g:h",
    "g/": "http://a/b/c/g/",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g..": "http://a/b/c/g..",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
    "g//h//../i?#": "http://a/b/c/g//h/i?#",
    "https://x/y/../z": "https://x/z",
}


@pytest.fixture
def pages(data_dir):
    return dict(table(data_dir, "directory_pages"))


def test_extracts_directory_links(spark, data_dir, pages):
    expected = [
        (url, position, href, urljoin(url, href))
        for url, page in pages.items()
        for position, href in enumerate(
            (h for h in extract_links(page) if h not in ("../", "./")), start=1
        )
    ]
    assert_rows(queries.extract_directory_links(spark, data_dir), expected)


@pytest.mark.parametrize("count", [3, 6])
def test_selects_latest_archives(spark, data_dir, pages, count):
    expected = []
    for root in (url for url in pages if url.endswith("/demonstracoes_contabeis/")):
        archives = {
            (int(year[:4]), href, urljoin(root + year, href))
            for year in extract_links(pages[root])
            for href in extract_links(pages.get(root + year))
            if re.fullmatch("[0-9]{4}/", year) and href.lower().endswith(".zip")
        }
        latest = sorted(archives, reverse=True)[:count]
        expected += [
            (root, rank, *archive) for rank, archive in enumerate(latest, start=1)
        ]
    assert_rows(queries.select_latest_archives(spark, data_dir, count), expected)


def test_selects_registry_downloads(spark, data_dir, pages):
    registry_types = {
        "ativas/": ("ATIVA", "Relatorio_cadop.csv"),
        "canceladas/": ("CANCELADA", "Relatorio_cadop_canceladas.csv"),
    }
    expected = []
    for url, page in pages.items():
        if registry_type := registry_types.get(url.rpartition("_")[2]):
            candidates = [
                h
                for h in extract_links(page)
                if h[-4:].lower() in (".csv", ".txt", ".zip")
            ]
            href = max(candidates, default=None)
            file_name = href and (
                href.split("/")[-1] if href[-4:].lower() == ".zip" else registry_type[1]
            )
            expected.append(
                (url, registry_type[0], href, href and url + href, file_name)
            )
    assert_rows(queries.select_registry_downloads(spark, data_dir), expected)


def test_resolves_urls_per_rfc_3986(spark):
    page = "".join(f'<a href="{href}">' for href in RESOLVED_URLS)
    links_df = catalog.directory_links(
        make_df(spark, DIRECTORY_PAGES, [(BASE_URL, page)])
    )
    assert_rows(links_df.select("href", "target_url"), RESOLVED_URLS.items())


def test_extracts_links_from_edge_case_html(spark):
    cases = {
        '<a href="a" href="b">': "a",
        '<img alt="<a href=no>"><a\nHREF\n=\nyes >': "yes",
        '<a title=\'href="no"\' href="it\'s">': "it's",
        '<!--><a href="after"><!-- <a href="never closed">': "after",
        '<a href="&amp;lt;&lt;&#x1F600;&#233&#150;&#0;&#99999999999;">': "&lt;<😀é–\ufffd\ufffd",
        '<a href="?a&copy=1&nothing;&amp">': "?a&copy=1&nothing;&",
        "<a " + "x=1 " * 20_000 + "href=long>": "long",
    }
    links_df = catalog.directory_links(
        make_df(spark, DIRECTORY_PAGES, [(BASE_URL, page) for page in cases])
    )
    assert_rows(links_df.select("href"), [(href,) for href in cases.values()])


def test_rejects_listings_without_archives(spark):
    root = "https://a.example/demonstracoes_contabeis/"
    pages = [(root, '<a href="2025/">'), (f"{root}2025/", '<a href="notas.pdf">')]
    with pytest.raises(MissingInputError, match="No portal lists"):
        catalog.find_latest_archives(make_df(spark, DIRECTORY_PAGES, pages))
