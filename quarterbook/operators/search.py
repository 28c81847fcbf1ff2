"""Search and paginate the provider directory, for a single request or a table of requests.

The search text must be a substring of the tax ID or name. Matching is case-insensitive but
sensitive to accents and punctuation. Wildcards are not supported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.errors import InvalidArgumentError
from quarterbook.functions.text import strip_white_space
from quarterbook.operators.ranking import top_k_per_group, with_row_numbers
from quarterbook.operators.relational import lookup_join
from quarterbook.schemas import ACTIVE, CANCELLED, PROVIDER_COLUMNS
from quarterbook.session import materialize

DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 100
LISTED_STATUSES = (ACTIVE, CANCELLED)
DIRECTORY_ORDER = ("legal_name", "tax_id")

_SEARCH_KEYS = ["needle", "wanted_status"]
_NGRAM_LENGTH = 3
_FEW_GRAMS = 300

# OFFSET collects all preceding rows in one task, so pages beyond this offset use row numbers.
_SHALLOW_ROWS = 10_000

# Up to this rank, Spark applies each search's top-k limit before the shuffle.
_TOP_ROWS = 1000


def search_providers(
    providers: DataFrame, text: str | None = None, status: str | None = None
) -> DataFrame:
    """Filter providers by optional search text and status."""
    matches = (
        providers.filter(_contains_search_text(_normalize_search_text(F.lit(text))))
        if text
        else providers
    )
    return matches.filter(F.col("status") == status) if status else matches


def paginate_providers(
    matches: DataFrame,
    page_no: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    collation: str = "UTF8_BINARY",
) -> DataFrame:
    """Return one page of providers, sorted by name.

    Names sort by code point by default. A ``collation`` such as ``UNICODE`` sorts Á next to A.
    """
    if page_no < 1 or not 1 <= page_size <= MAX_PAGE_SIZE:
        raise InvalidArgumentError(
            f"Pages count from 1 and hold 1 to {MAX_PAGE_SIZE} providers."
        )
    order = [F.collate("legal_name", collation), F.col("tax_id")]
    offset = (page_no - 1) * page_size
    if offset <= _SHALLOW_ROWS:
        return matches.orderBy(*order).offset(offset).limit(page_size)
    numbered = with_row_numbers(matches, [], order, "entry_no")
    page = numbered.filter(F.col("entry_no").between(offset + 1, offset + page_size))
    return page.orderBy("entry_no").drop("entry_no")


def directory_pages(
    providers: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Assign each provider entry and page numbers in the ALL listing and its status listing."""
    listed_status = F.when(F.col("status").isin(*LISTED_STATUSES), F.col("status"))
    listing = F.explode(F.array_compact(F.array(F.lit("ALL"), listed_status))).alias(
        "listing"
    )
    entries = providers.select(listing, "tax_id", "legal_name")
    numbered = with_row_numbers(entries, ["listing"], DIRECTORY_ORDER, "entry_no")
    return numbered.withColumn("page_no", F.ceil(F.col("entry_no") / page_size))


def count_request_matches(requests: DataFrame, providers: DataFrame) -> DataFrame:
    """Return an ``is_valid`` flag per request, with match and page counts for valid requests."""
    searches = _normalize_requests(requests)
    match_counts = _count_matches_per_search(_find_matches(searches, providers))
    total_matches = F.when(F.col("is_valid"), F.zeroifnull("total_matches"))
    return lookup_join(searches, match_counts, _SEARCH_KEYS).select(
        "request_id",
        "is_valid",
        total_matches.alias("total_matches"),
        F.ceil(F.try_divide(total_matches, "page_size")).alias("page_count"),
    )


def get_requested_pages(requests: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the requested page of providers for each valid request.

    Matches are counted without being materialized, and each search is ranked only up to the
    deepest requested page. Only searches that need deep pagination are ranked in full.
    """
    searches = _normalize_requests(requests).filter("is_valid")
    matches = _find_matches(searches, providers)
    page_size = F.col("page_size")
    offset = (F.col("page_no").cast("bigint") - 1) * page_size
    pages = materialize(
        lookup_join(searches, _count_matches_per_search(matches), _SEARCH_KEYS, "inner")
        .withColumns(
            {"first": offset + 1, "last": F.least(offset + page_size, "total_matches")}
        )
        .filter("first <= last")
    )
    is_deep = F.col("last") > _TOP_ROWS
    max_rank, has_deep_pages = pages.agg(
        F.max(F.when(~is_deep, F.col("last"))), F.bool_or(is_deep)
    ).first()
    top_matches = top_k_per_group(
        matches, _SEARCH_KEYS, DIRECTORY_ORDER, max_rank or 0, "match_no"
    )
    shallow_results = _join_pages_to_matches(pages.filter(~is_deep), top_matches)
    if not has_deep_pages:
        return shallow_results
    deep_pages = pages.filter(is_deep)
    deep_matches = lookup_join(
        matches, deep_pages.select(*_SEARCH_KEYS).distinct(), _SEARCH_KEYS, "left_semi"
    )
    ranked_matches = with_row_numbers(
        deep_matches, _SEARCH_KEYS, DIRECTORY_ORDER, "match_no"
    )
    return shallow_results.unionByName(
        _join_pages_to_matches(deep_pages, ranked_matches)
    )


def _join_pages_to_matches(pages: DataFrame, ranked_matches: DataFrame) -> DataFrame:
    positions = pages.withColumn("match_no", F.explode(F.sequence("first", "last")))
    return positions.join(ranked_matches, [*_SEARCH_KEYS, "match_no"]).select(
        "request_id", "match_no", *PROVIDER_COLUMNS, "total_matches"
    )


def _normalize_search_text(text: Column) -> Column:
    return F.lower(F.coalesce(strip_white_space(text), F.lit("")))


def _contains_search_text(search_text: Column) -> Column:
    return F.lower("tax_id").contains(search_text) | F.lower("legal_name").contains(
        search_text
    )


def _normalize_requests(requests: DataFrame) -> DataFrame:
    status = F.col("status")
    is_valid = (
        (F.col("page_no") >= 1)
        & F.col("page_size").between(1, MAX_PAGE_SIZE)
        & (status.isNull() | status.isin(*LISTED_STATUSES))
    )
    return requests.fillna({"page_no": 1, "page_size": DEFAULT_PAGE_SIZE}).select(
        "request_id",
        _normalize_search_text(F.col("search_text")).alias("needle"),
        F.coalesce(status, F.lit("")).alias("wanted_status"),
        "page_no",
        "page_size",
        is_valid.alias("is_valid"),
    )


def _find_matches(searches: DataFrame, providers: DataFrame) -> DataFrame:
    """Return one row per distinct valid search and matching provider.

    Testing every search against every provider would require a cross join. Any match must contain
    the search text's prefix, so prefixes are equi-joined to the providers' n-grams and the full
    text is checked only on those candidate pairs.
    """
    distinct_searches = searches.filter("is_valid").select(*_SEARCH_KEYS).distinct()
    search_prefixes = materialize(
        distinct_searches.withColumn("gram", F.substring("needle", 1, _NGRAM_LENGTH))
    )
    candidates = providers.withColumn(
        "text", F.concat(F.lower("tax_id"), F.lower("legal_name"))
    )
    status_matches = (F.col("wanted_status") == "") | (
        F.col("wanted_status") == F.col("status")
    )
    return (
        lookup_join(
            candidates.withColumn("gram", F.explode(_extract_ngrams(search_prefixes))),
            search_prefixes,
            "gram",
            "inner",
        )
        .filter(status_matches & _contains_search_text(F.col("needle")))
        .select(*_SEARCH_KEYS, *PROVIDER_COLUMNS)
    )


def _extract_ngrams(searches: DataFrame) -> Column:
    """Return the n-grams of ``text``, restricted to the search prefixes when those are few."""
    prefixes = [
        row["gram"] for row in searches.select("gram").distinct().take(_FEW_GRAMS + 1)
    ]
    if 0 < len(prefixes) <= _FEW_GRAMS:
        return F.filter(F.lit(prefixes), lambda prefix: F.col("text").contains(prefix))
    ngrams = (
        F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
        for length in range(1, _NGRAM_LENGTH + 1)
    )
    return F.array_distinct(F.concat(F.array(F.lit("")), *ngrams))


def _count_matches_per_search(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*_SEARCH_KEYS).agg(F.count("*").alias("total_matches"))
