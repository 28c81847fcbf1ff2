"""Tests for near-duplicate grouping and HyperMinHash sketches against exact set comparisons."""

from random import Random

import numpy as np
import pytest

from quarterbook.llm import hyperminhash
from quarterbook.llm.arrays import lengths_to_offsets
from quarterbook.llm.near_duplicates import group_near_duplicates
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORDS,
    mutate_text,
    make_sliced_array,
    documents,
    make_random_text,
)


def build_sketches(*hash_sets):
    shingles = np.concatenate([np.sort(hashes) for hashes in hash_sets])
    return hyperminhash.sketch(
        shingles, lengths_to_offsets(np.array([len(hashes) for hashes in hash_sets]))
    )


def random_hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


@pytest.mark.parametrize("size", [1, 2, 5])
def test_shingle_hashing_preserves_intersection_sizes(size):
    rng = Random(size)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        *(make_random_text(rng, rng.randrange(12), 4) for _ in range(40)),
    ]
    shingles, offsets = hyperminhash.shingle_sets(make_sliced_array(texts), size)
    hashed_sets = [set(hashes) for hashes in np.split(shingles, offsets[1:-1])]
    reference_sets = [brute_force.shingles(text, size) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    )
    assert actual == expected


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 7 << 56 | 0b0001_1010000011_1 << 41
    (registers,) = build_sketches(np.array([min_hash, 7 << 56 | 1 << 55], np.uint64))
    assert registers[7] == (3 + 1) << 10 | 0b1010000011
    assert np.count_nonzero(registers) == 1


def test_jaccard_estimate_corrects_for_expected_collisions():
    registers = build_sketches(*(random_hashes(seed, 3000) for seed in range(300)))
    sizes = np.full(300, 3000)
    matches = np.concatenate(
        [(registers[:i] == registers[i]).sum(axis=1) for i in range(300)]
    )
    predicted = hyperminhash.expected_collisions(3000, sizes)[0]
    assert matches.mean() == pytest.approx(predicted, rel=0.1)
    estimates, _ = hyperminhash.estimate_jaccard(registers[0], 3000, registers, sizes)
    assert estimates[0] == 1
    assert (
        estimates[1:].sum()
        < (registers[1:] == registers[0]).sum() / hyperminhash.BUCKETS
    )


@pytest.mark.parametrize("union", [10, 200, 5000])
def test_sets_at_threshold_share_lsh_band_and_have_unbiased_estimates(union):
    band_width = hyperminhash.rows_per_band(0.8, 1e-5)
    estimates = []
    size = union * 9 // 10
    for seed in range(100):
        hashes = random_hashes(seed, union)
        pair = build_sketches(hashes[:size], hashes[-size:])
        assert np.equal(*hyperminhash.band_keys(pair, band_width)).any()
        estimates += [
            hyperminhash.estimate_jaccard(pair[0], size, pair[1:], np.array([size]))[0]
        ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)


def test_short_unrelated_texts_share_no_lsh_band():
    keys = hyperminhash.band_keys(
        build_sketches(*(random_hashes(seed, 3) for seed in range(300))), 6
    )
    assert len(np.unique(keys)) == keys.size


def test_groups_match_brute_force_when_split_across_blocks(spark, as_if_large):
    rng = Random(2)
    base_text = make_random_text(rng, 80)
    edit_chain = [make_random_text(rng, 80)]
    for _ in range(15):
        edit_chain.append(mutate_text(rng, edit_chain[-1], 3))
    # A bigram Jaccard similarity of 8/10 is exactly at the threshold; 7/9 is just below it.
    boundary_texts = [
        " ".join(WORDS[start:end])
        for start, end in [(20, 29), (20, 31), (40, 48), (40, 50)]
    ]
    texts = (
        [mutate_text(rng, base_text, rng.randrange(7)) for _ in range(120)]
        + edit_chain
        + boundary_texts
    )
    texts += [make_random_text(rng, rng.randrange(1, 9), 3) for _ in range(60)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))

    groups_df = group_near_duplicates(
        documents(spark, rows), shingle_words=2, block_shingles=6000
    )
    assert_rows(groups_df, brute_force.find_near_duplicates(rows, 2))
