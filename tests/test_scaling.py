"""Test query plan properties that affect performance on large or skewed data."""

import re
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from quarterbook.cli import get_predefined_queries
from quarterbook.operators import relational, search
from quarterbook.operators.lookup import get_provider_history
from quarterbook.operators.ranking import with_running_sums
from quarterbook.operators.relational import (
    deduplicate_by_key,
    lookup_join,
    with_keys,
    with_most_keys,
)
from quarterbook.schemas import EXPENSES, LEDGER_ARCHIVES
from quarterbook.session import materialize, get_materialized_size
from quarterbook.sources.tables import read_table
from tests.builders import make_df
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    find_plan_paths_to_root,
    collect_rows,
)

QUERIES = get_predefined_queries()


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["provider_history_lookup", "provider_totals_ranking", "market_concentration"],
)
def test_results_match_sql_when_groups_span_partitions(
    spark, odd_dir, as_if_large, name
):
    assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize("groups", [["key"], []])
def test_running_sums_carry_across_partitions(spark, as_if_large, groups):
    rng = Random(1)
    keys = ["hot", "hot", None, *"ab"] if groups else ["all"]
    rows = [(rng.choice(keys), position, rng.randint(-9, 9)) for position in range(500)]
    expected = []
    for key in set(keys):
        group_rows = [row for row in reversed(rows) if row[0] == key]
        expected += [
            (*row, total)
            for row, total in zip(group_rows, accumulate(row[2] for row in group_rows))
        ]
    df = make_df(spark, "key string, place int, value int", rows)
    result = with_running_sums(df, groups, [-F.col("place")], {"total": F.col("value")})
    assert_rows(result, expected)


def test_lookup_join_spreads_hot_key_across_partitions(spark, as_if_large, plan_of):
    key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 40_000, 1, 16).select(key)
    joined = lookup_join(df, df.groupBy("key").count(), "key")
    match_counts = joined.groupBy(F.spark_partition_id()).agg(F.count("count"))
    rows_per_partition = [count for _, count in match_counts.collect()]
    assert "Broadcast" not in plan_of(joined)
    assert sum(rows_per_partition) == 40_000 and max(rows_per_partition) < 15_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_preserves_join_results(spark, as_if_large, how):
    df = make_df(
        spark, "key int", [(key,) for key in [1] * 50 + [2, 3, None, None]]
    ).repartition(4)
    lookup = make_df(
        spark, "key int, value string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert_rows(
        lookup_join(df, lookup, "key", how), df.join(lookup, "key", how).collect()
    )


def test_precomputed_counts_and_size_metrics_need_no_extra_scan(
    spark, as_if_large, monkeypatch
):
    df = spark.range(1000).select((F.col("id") % 10).alias("key"))
    monkeypatch.setattr(type(df), "freqItems", None)
    counts = materialize(df.groupBy("key").count())
    assert get_materialized_size(counts) == (10, 400)
    assert lookup_join(df, counts, "key", "inner", counted_by="count").count() == 1000


@pytest.mark.parametrize("semi_join", [with_keys, with_most_keys])
@pytest.mark.parametrize(("limit", "few"), [(0, 0), (10**6, 0), (10**6, 200)])
def test_key_filters_have_semi_join_semantics(
    spark, configure, monkeypatch, semi_join, limit, few
):
    configure({relational.BROADCAST_LIMIT: str(limit)})
    monkeypatch.setattr(relational, "FEW_KEYS", few)
    # Use an undersized Bloom filter to force many false positives.
    monkeypatch.setattr(relational, "SIEVE_WORDS", 2)
    df = make_df(spark, "key int", zip([*range(200), 0, 1, None]))
    filter_keys = make_df(spark, "key int", zip([*range(0, 300, 2), 0, None]))
    assert_rows(semi_join(df, filter_keys, "key"), zip([*range(0, 200, 2), 0]))


def test_running_sums_shuffle_input_once(spark, as_if_large, plans):
    df = spark.range(1000).withColumn("payload", F.col("id").cast("string"))
    with_running_sums(df, [], ["id"], {"total": F.col("id")}).collect()
    (path,) = find_plan_paths_to_root(plans[-1:], "Scan ExistingRDD.*payload")
    assert sum(node.startswith("Exchange") for node in path) == 1
    assert "rangepartitioning" not in "".join(plans)


def test_shallow_pagination_limits_before_shuffle_without_materializing_matches(
    spark, odd_dir, plans
):
    QUERIES["search_provider_pages"](spark, odd_dir).collect()
    assert re.search("WindowGroupLimit.*Partial", plans[-1])
    assert "state_code" not in "".join(plans[:-1])


def test_pagination_beyond_top_n_uses_full_row_numbering(
    spark, odd_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(search, "_TOP_ROWS", 2)
    name = "search_provider_pages"
    assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)


def test_lookup_join_avoids_shuffle_when_measured_lookup_is_small(spark, plan_of):
    lookup = spark.range(5_000_000).filter("id < 3")
    assert "hashpartitioning" not in plan_of(
        lookup_join(spark.range(10**12), lookup, "id")
    )


def test_large_search_batch_matches_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(search, "_FEW_GRAMS", 1)
    name = "search_match_counts"
    assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize("shallow_rows", [0, 100])
def test_deep_and_shallow_pagination_return_same_rows(
    spark, as_if_large, monkeypatch, shallow_rows
):
    monkeypatch.setattr(search, "_SHALLOW_ROWS", shallow_rows)
    providers = make_df(
        spark, "tax_id string, legal_name string", zip("54321", "ZÁBBA")
    )
    assert collect_rows(search.paginate_providers(providers, 2, 2)) == [
        ("3", "B"),
        ("5", "Z"),
    ]
    assert collect_rows(search.paginate_providers(providers, 2, 2, "UNICODE")) == [
        ("2", "B"),
        ("3", "B"),
    ]
    assert search.paginate_providers(providers, 2**31, 100).isEmpty()


def test_deduplicate_keeps_lexicographic_minimum_with_nulls_last(spark):
    df = make_df(
        spark, "key int, reg_id string", [(1, "9"), (1, None), (1, "10"), (2, None)]
    )
    assert_rows(
        deduplicate_by_key(df.repartition(3), ["key"], ["reg_id"]),
        [(1, "10"), (2, None)],
    )


def test_top_providers_per_state_limits_before_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["top_providers_per_state"](spark, odd_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_reports_use_predicate_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["above_mean_provider_count"](spark, odd_dir))
    assert "EqualTo(fiscal_year,2025)" in plan and "legal_name" not in plan
