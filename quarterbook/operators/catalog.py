"""Download planning from stored directory listings of the source portals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.errors import InvalidArgumentError, MissingInputError
from quarterbook.functions.file_types import (
    ARCHIVE_SUFFIXES,
    DELIMITED_SUFFIXES,
    has_suffix,
)
from quarterbook.functions.markup import split_url, extract_links, resolve_url
from quarterbook.functions.text import first_matching_label
from quarterbook.operators.ranking import top_k_per_group
from quarterbook.operators.relational import lookup_join, with_columns_computed_once
from quarterbook.schemas import ACTIVE, CANCELLED
from quarterbook.session import materialize

# URL suffixes of the portal folders, and local file names for the registry downloads.
LEDGER_ROOT_SUFFIX = "/demonstracoes_contabeis/"
REGISTRY_FOLDER_SUFFIXES = {ACTIVE: "_ativas/", CANCELLED: "_canceladas/"}
REGISTRY_LOCAL_NAMES = {
    ACTIVE: "Relatorio_cadop.csv",
    CANCELLED: "Relatorio_cadop_canceladas.csv",
}

NAVIGATION_LINKS = ("../", "./")


def directory_links(pages: DataFrame) -> DataFrame:
    """Return each page's non-navigation links, numbered in document order, with absolute URLs."""
    links = F.filter(extract_links("html"), lambda href: ~href.isin(*NAVIGATION_LINKS))
    numbered = pages.select("url", F.posexplode(links).alias("link_no", "href"))
    return _with_absolute_url(
        numbered.withColumn("link_no", F.col("link_no") + 1), "target_url"
    )


def find_latest_archives(pages: DataFrame, count: int = 3) -> DataFrame:
    """Return the latest ``count`` archives per portal, ranked by year folder and then by name.

    Only folders linked from the portal's root are searched. Raises ``MissingInputError`` if
    no portal lists any archive, which means that the listings are broken.
    """
    if count < 1:
        raise InvalidArgumentError("The number of archives must be at least 1.")
    links = F.array_distinct(extract_links("html"))
    year_links = F.filter(links, lambda href: href.rlike(r"\A[0-9]{4}/\z"))
    year_folders = (
        pages.filter(F.col("url").endswith(LEDGER_ROOT_SUFFIX))
        .select(F.col("url").alias("root_url"), F.explode(year_links).alias("folder"))
        .select(
            "root_url",
            F.substring("folder", 1, 4).cast("int").alias("folder_year"),
            F.concat("root_url", "folder").alias("url"),
        )
    )
    archive_links = F.filter(links, lambda href: has_suffix(href, ARCHIVE_SUFFIXES))
    listed_archives = pages.filter(F.col("url").rlike(r"/[0-9]{4}/\z")).select(
        "url", F.explode(archive_links).alias("href")
    )
    candidates = year_folders.join(listed_archives, "url")
    newest_first = [F.desc("folder_year"), F.desc("href")]
    latest = materialize(
        top_k_per_group(candidates, ["root_url"], newest_first, count, "pick_no")
    )
    if latest.isEmpty():
        raise MissingInputError("No portal lists a ledger archive in any year folder.")
    return _with_absolute_url(latest, "archive_url").select(
        "root_url", "pick_no", "folder_year", "href", "archive_url"
    )


def find_missing_archives(planned: DataFrame, archives: DataFrame) -> DataFrame:
    """Return the rows from ``find_latest_archives`` that are not yet in ``archives``.

    As in ingestion, matching uses only ``archive_name`` (the link's last path segment), so a
    changed or corrupt archive is not downloaded again.
    """
    candidates = planned.withColumn("archive_name", F.substring_index("href", "/", -1))
    existing = archives.select("archive_name").distinct()
    return lookup_join(candidates, existing, "archive_name", "left_anti").select(
        *candidates.columns
    )


def plan_registry_downloads(pages: DataFrame) -> DataFrame:
    """Select the lexicographically last file in each registry folder and assign its local name.

    A folder with no matching files is kept with nulls, so that it does not block the others.
    """
    status = first_matching_label(
        {
            status: F.col("url").endswith(suffix)
            for status, suffix in REGISTRY_FOLDER_SUFFIXES.items()
        }
    )
    file_links = F.filter(
        extract_links("html"),
        lambda href: has_suffix(href, DELIMITED_SUFFIXES + ARCHIVE_SUFFIXES),
    )
    default_name = first_matching_label(
        {
            name: F.col("status") == status
            for status, name in REGISTRY_LOCAL_NAMES.items()
        }
    )
    local_name = F.when(
        has_suffix("href", ARCHIVE_SUFFIXES), F.substring_index("href", "/", -1)
    ).when(F.col("href").isNotNull(), default_name)
    return (
        pages.filter(status.isNotNull())
        .select("url", status.alias("status"), F.array_max(file_links).alias("href"))
        .withColumns(
            {"download_url": F.concat("url", "href"), "local_name": local_name}
        )
    )


def _with_absolute_url(links: DataFrame, output_col: str) -> DataFrame:
    parts = with_columns_computed_once(
        links, {"base": split_url("url"), "link": split_url("href")}
    )
    return parts.select(*links.columns, resolve_url("base", "link").alias(output_col))
