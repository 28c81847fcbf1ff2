"""Provider directory responses, computed in batch from request tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import lookup, search
from quarterbook.schemas import EXPENSES, LOOKUP_REQUESTS, PROVIDERS, SEARCH_REQUESTS
from quarterbook.session import new_work_folder
from quarterbook.sources.tables import read_table, write_documents


def search_provider_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of matching providers for each search request."""
    requests = read_table(spark, data_dir, SEARCH_REQUESTS)
    return search.get_requested_pages(requests, read_table(spark, data_dir, PROVIDERS))


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity flag, match count and page count for each search request."""
    requests = read_table(spark, data_dir, SEARCH_REQUESTS)
    return search.count_request_matches(
        requests, read_table(spark, data_dir, PROVIDERS)
    )


def provider_directory_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's position and page in the full, active and cancelled listings."""
    return search.directory_pages(read_table(spark, data_dir, PROVIDERS))


def provider_detail_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the provider record, if any, for each user-entered tax id."""
    requests = read_table(spark, data_dir, LOOKUP_REQUESTS)
    return lookup.lookup_provider_details(
        requests, read_table(spark, data_dir, PROVIDERS)
    )


def provider_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested provider's expense facts, numbered chronologically."""
    requests = read_table(spark, data_dir, LOOKUP_REQUESTS)
    return lookup.lookup_provider_histories(
        requests, read_table(spark, data_dir, EXPENSES)
    )


def export_provider_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON document per provider, containing its record and quarterly history."""
    providers = read_table(spark, data_dir, PROVIDERS)
    documents = lookup.build_provider_documents(
        providers, read_table(spark, data_dir, EXPENSES)
    )
    return write_documents(documents, new_work_folder(spark, "documents"))
