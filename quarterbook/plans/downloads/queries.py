"""Select the next files to download from the portals' stored directory listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import catalog
from quarterbook.schemas import DIRECTORY_PAGES, LEDGER_ARCHIVES
from quarterbook.sources.tables import read_table


def extract_directory_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link from the stored pages, with its absolute URL."""
    return catalog.directory_links(read_table(spark, data_dir, DIRECTORY_PAGES))


def select_latest_archives(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the latest quarterly archives for each portal."""
    return catalog.find_latest_archives(
        read_table(spark, data_dir, DIRECTORY_PAGES), count
    )


def select_missing_archives(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Filter the latest archives to those that still need to be downloaded."""
    latest_archives = select_latest_archives(spark, data_dir, count)
    return catalog.find_missing_archives(
        latest_archives, read_table(spark, data_dir, LEDGER_ARCHIVES)
    )


def select_registry_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest file in each registry directory and its target file name."""
    return catalog.plan_registry_downloads(read_table(spark, data_dir, DIRECTORY_PAGES))
