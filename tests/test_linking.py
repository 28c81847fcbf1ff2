"""Test connected components and name similarity against brute force, using synthetic names."""

import re
from itertools import combinations
from random import Random

import pytest

from quarterbook.operators.identity import find_connected_components
from quarterbook.operators.similarity import find_similar_names
from quarterbook.plans.modelling.queries import similar_provider_names
from tests.brute_force import table
from tests.builders import make_df
from tests.compare import assert_rows


def brute_force_similar_pairs(
    names: dict[str, str], threshold: float = 0.8
) -> list[tuple]:
    def extract_trigrams(name):
        name = re.sub(" +", " ", name.upper().strip(" "))
        return {name[start : start + 3] for start in range(max(len(name) - 2, 1))}

    trigram_sets = sorted(
        (tax_id, extract_trigrams(name)) for tax_id, name in names.items()
    )
    pairs = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(trigram_sets, 2)
    ]
    return [pair for pair in pairs if pair[2] >= threshold]


def test_finds_all_similar_pairs(spark, data_dir):
    names = {row[0]: row[2] for row in table(data_dir, "providers")}
    assert_rows(
        similar_provider_names(spark, data_dir), brute_force_similar_pairs(names)
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_splitting_skewed_buckets_preserves_all_pairs(spark, threshold):
    rng = Random(5)
    names = ["".join(rng.choices("ab c", k=rng.randrange(14))) for _ in range(250)]
    names += [f"REDE DE CLINICAS DO NORTE {n}" for n in range(40)] + [
        "mesmo  nome"
    ] * 12
    names_by_id = {f"{i:03d}": name for i, name in enumerate(names)}
    providers = make_df(spark, "tax_id string, legal_name string", names_by_id.items())
    assert_rows(
        find_similar_names(providers, threshold, block_size=3),
        brute_force_similar_pairs(names_by_id, threshold),
    )


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_shuffle_size_is_bounded_for_names_without_rare_trigrams(spark):
    rng = Random(7)
    names = ["".join(rng.choices("ABCDEFG", k=40)) for _ in range(12_000)]
    names_by_id = {f"{i:05d}": name for i, name in enumerate([*names, names[0] + "A"])}
    providers = make_df(spark, "tax_id string, legal_name string", names_by_id.items())
    bytes_before = get_shuffle_write_bytes(spark)
    assert_rows(
        find_similar_names(providers),
        brute_force_similar_pairs({n: names_by_id[n] for n in ("00000", "12000")}),
    )
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 3000 * len(names_by_id)


def test_similarity_uses_all_trigrams_of_long_names(spark):
    rng = Random(3)
    letters = [chr(code) for code in range(ord("A"), ord("Z") + 1)]
    base_name = "".join(rng.choices(letters, k=900))
    names_by_id = {
        f"{offset:03d}": base_name[offset:] + "".join(rng.choices(letters, k=offset))
        for offset in range(0, 200, 25)
    }
    providers = make_df(spark, "tax_id string, legal_name string", names_by_id.items())
    assert_rows(find_similar_names(providers), brute_force_similar_pairs(names_by_id))


def test_connected_components_resolve_chains_cycles_and_stars_across_tasks(
    spark, as_if_large, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    nodes = list(range(400))
    Random(2).shuffle(nodes)
    chain = nodes[:200]
    cycle = nodes[200:260]
    star = nodes[260:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((max(star), n) for n in star),
    ]
    edges_df = make_df(
        spark, "node int, parent int", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [
        (n, min(component))
        for component in (chain, cycle, star)
        for n in component
        if n != min(component)
    ]
    assert_rows(find_connected_components(edges_df), expected)
