"""Cluster near-duplicate documents using HyperMinHash LSH, verified against full shingle sets.

Candidate pairs are never shuffled. Documents that share a band are compared in tiles (partitions
of bounded size), and each tile returns only a spanning forest of its verified edges:

1. Deduplicate identical shingle sets and assign each distinct set to one bucket per band.
2. Assign each document to a tile of its hub, the best-connected document in any of its buckets.
   This resolves small clusters and links most of a very large one to its hub in linear time.
3. In buckets that still span multiple tiles and clusters, compare documents outside the largest
   cluster with all others, one pair of blocks at a time. No candidate is ever dropped.
4. Merge the forests into connected components.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.arrays import lengths_to_offsets, concat_ranges, sums
from quarterbook.llm.batches import (
    append_kernel_columns,
    join_as_struct,
    assign_shards,
    fingerprint,
    apply_per_group,
    require,
)
from quarterbook.llm.hyperminhash import (
    BUCKETS,
    band_keys,
    estimate_jaccard,
    rows_per_band,
    shingle_sets,
    sketch,
)
from quarterbook.operators.identity import find_connected_components
from quarterbook.operators.ranking import top_k_per_group
from quarterbook.operators.relational import (
    lookup_join,
    get_unique_column_name,
    with_keys,
)
from quarterbook.session import materialize, scratch_table, get_materialized_size

# Skip verification if a pair's Jaccard estimate is this many standard errors below the threshold.
_MARGIN_STD_ERRORS = 6.0


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    miss_rate: float = 1e-5,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Documents are linked if the Jaccard similarity of their ASCII-lowercased shingles of
    ``shingle_words`` words is at least ``min_percent``. The component id is the lowest id in the
    connected component, and that document is kept. ``miss_rate`` bounds the LSH false negative
    rate for pairs exactly at the threshold; it is far lower for more similar pairs. A task holds
    about two blocks of ``block_shingles`` shingles at a time.

    A text with too few words becomes one shingle, and long texts are not truncated. Null texts and
    texts with no words are never linked. Neither are rows with a null id, which are kept with a
    null component. Rows that share an id count as one document, can be linked through any of their
    texts, and get the same component and flag. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    require(shingle_words >= 1, "A shingle has at least one word.")
    require(
        0 < min_percent <= 100,
        "The similarity must be above 0 and at most 100 percent.",
    )
    texts = docs.select("doc_id", "text")
    lsh_params = shingle_words, rows_per_band(min_percent / 100, miss_rate)
    ddl = "n_shingles long, digest binary, bands array<long>"
    with_signatures = append_kernel_columns(
        texts, partial(_compute_signatures, *lsh_params), ddl
    )
    with scratch_table(with_signatures.drop("text")) as signatures:
        distinct_signatures, edges = _deduplicate_shingle_sets(signatures)
        candidates = _find_lsh_candidates(distinct_signatures)
        shingle_counts = materialize(signatures.select("doc_id", "n_shingles"))
    if get_materialized_size(candidates).rows:
        cluster_fn = partial(_cluster_tile, *lsh_params, min_percent)
        with scratch_table(
            with_keys(texts, candidates, "doc_id").distinct()
        ) as candidate_texts:
            edges = edges.union(
                _verify_candidates(
                    candidates, candidate_texts, cluster_fn, block_shingles
                )
            )

    roots = find_connected_components(
        edges.filter("parent < doc_id").toDF("node", "parent")
    )
    return lookup_join(
        shingle_counts, roots.withColumnRenamed("node", "doc_id"), "doc_id"
    ).select(
        *shingle_counts.columns,
        F.coalesce("parent", "doc_id").alias("component_id"),
        F.col("parent").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Return one unmodified row per cluster, forwarding ``kwargs`` to ``group_near_duplicates``.

    If multiple rows share a kept id, one is selected by text hash. All rows with a null id are
    retained.
    """
    duplicate_ids = materialize(
        group_near_duplicates(docs, **kwargs)
        .groupBy("doc_id", "kept")
        .count()
        .filter("doc_id IS NOT NULL AND (NOT kept OR count > 1)")
        .drop("count")
    )
    join_key = {"doc_id": F.col("doc_id")}
    unique_docs, _ = join_as_struct(docs, join_key, duplicate_ids, "left_anti")
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    same_id_docs, _ = join_as_struct(
        docs, join_key, duplicate_ids.filter("kept"), "left_semi"
    )
    rank_col = get_unique_column_name("_rank", docs)
    first_per_id = top_k_per_group(
        same_id_docs, ["doc_id"], [fingerprint(F.col("text"))], 1, rank_col
    )
    return unique_docs.unionByName(first_per_id.drop(rank_col))


def _compute_signatures(shingle_words: int, band_width: int, texts: pa.Array) -> list:
    shingles, offsets = shingle_sets(texts, shingle_words)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
    ]
    return [
        np.diff(offsets),
        digests,
        list(band_keys(sketch(shingles, offsets), band_width)),
    ]


def _deduplicate_shingle_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id signature per shingle set, and edges to it from its duplicates."""
    eligible = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    digest_groups = eligible.groupBy("digest").agg(
        F.min("doc_id").alias("parent"), F.count("*").alias("n")
    )
    with_parent = lookup_join(
        eligible, digest_groups.filter("n > 1"), "digest", counted_by="n"
    )
    duplicate_edges = materialize(
        with_parent.filter("parent < doc_id").select("doc_id", "parent")
    )
    return with_parent.filter("parent IS NULL OR parent = doc_id"), duplicate_edges


def _find_lsh_candidates(signatures: DataFrame) -> DataFrame:
    """Return documents that share LSH ``buckets``, with their ``weight`` in a tile and ``pull``.

    ``pull`` is a connectivity score: the total size of a document's shared buckets. It is highest
    for the original of many modified copies.
    """
    entries = signatures.select(
        "doc_id", "n_shingles", F.explode("bands").alias("bucket")
    )
    shared_buckets = (
        entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    )
    members = lookup_join(entries, shared_buckets, "bucket", "inner", counted_by="n")
    return materialize(
        members.groupBy("doc_id").agg(
            (F.max("n_shingles") + BUCKETS).alias("weight"),
            F.sum("n").alias("pull"),
            F.collect_set("bucket").alias("buckets"),
        )
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, cluster_fn: Callable, capacity: int
) -> DataFrame:
    def cluster_tiles(assignments: DataFrame, tile: list[str]) -> DataFrame:
        ddl = "doc_id long, label long, parent long, tile long"
        return materialize(
            apply_per_group(assignments.join(texts, "doc_id"), tile, cluster_fn, ddl)
        )

    members = candidates.select(
        "doc_id", "weight", "pull", F.explode("buckets").alias("bucket")
    )
    hub_clusters = cluster_tiles(
        _assign_hub_tiles(members, capacity), ["shard", "part"]
    )
    edges = hub_clusters.select("doc_id", "parent")

    # A hub can be replicated across tiles. Any of its resulting labels is valid.
    labels = hub_clusters.groupBy("doc_id").agg(
        *(F.min(name).alias(name) for name in ("label", "tile"))
    )
    labelled = materialize(candidates.join(labels, "doc_id"))
    members = labelled.withColumn("bucket", F.explode("buckets")).drop("buckets")
    unresolved = _find_unresolved_buckets(members, capacity)
    if not get_materialized_size(unresolved).rows:
        return edges
    block_clusters = cluster_tiles(
        _assign_block_pair_tiles(members, unresolved), ["bucket", "low", "high"]
    )
    return edges.unionByName(block_clusters.select("doc_id", "parent"))


def _assign_hub_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Assign each document to one of its hub's tiles, and replicate the hub to all of them."""
    bucket_hub = F.max(F.struct("pull", "doc_id")).alias("hub")
    hubs = members.groupBy("bucket").agg(bucket_hub, F.count("*").alias("n"))
    doc_hubs = (
        lookup_join(members, hubs, "bucket", "inner", counted_by="n")
        .groupBy("doc_id", "weight", "pull")
        .agg(F.max("hub").alias("hub"))
    )
    sharded = assign_shards(materialize(doc_hubs), "hub", "weight", "doc_id", capacity)
    assignments = sharded.select(
        "shard", "part", F.inline(F.array("hub", F.struct("pull", "doc_id")))
    )
    return assignments.distinct().withColumns(
        {"label": F.col("doc_id"), "tile": F.xxhash64("shard", "part")}
    )


def _find_unresolved_buckets(members: DataFrame, capacity: int) -> DataFrame:
    """Return buckets that still have pairs to compare.

    Each row has the largest cluster's label (``core``) and the block counts inside and outside it.
    """
    clusters = members.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight"),
        F.min("tile").alias("low"),
        F.max("tile").alias("high"),
    )
    buckets = clusters.groupBy("bucket").agg(
        F.max_by("label", "weight").alias("core"),
        F.ceil(F.max("weight") / capacity).alias("core_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / capacity).alias("stray_blocks"),
        (F.min("low") != F.max("high")).alias("scattered"),
    )
    buckets = buckets.withColumn("blocks", F.col("core_blocks") + F.col("stray_blocks"))
    return materialize(buckets.filter("scattered AND stray_blocks > 0"))


def _assign_block_pair_tiles(members: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Assign documents to one tile per pair of blocks in a bucket, skipping core-core pairs."""
    in_core = F.col("label") == F.col("core")
    non_core_blocks = F.col("stray_blocks")
    core_block = non_core_blocks + F.pmod(F.hash("doc_id"), "core_blocks")
    block = F.when(in_core, core_block).otherwise(
        F.pmod(F.hash("doc_id"), non_core_blocks)
    )
    partners = F.sequence(
        F.lit(0), F.when(in_core, non_core_blocks).otherwise(F.col("blocks")) - 1
    )
    return (
        lookup_join(members, unresolved, "bucket", "inner", counted_by="blocks")
        .select("*", block.alias("block"), F.explode(partners).alias("partner"))
        .filter("block != partner")
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("bucket", "low", "high", "doc_id", "pull", "label", "tile")
    )


def _cluster_tile(
    shingle_words: int, band_width: int, min_percent: int, tile: pa.Table
) -> list:
    """Cluster a tile, labelling each document with its cluster's best-connected and lowest ids."""
    tile = tile.sort_by([("pull", "descending"), ("doc_id", "descending")])
    doc_ids = tile["doc_id"].to_numpy()
    shingles, offsets = shingle_sets(tile["text"], shingle_words)
    sizes = np.diff(offsets)
    registers = sketch(shingles, offsets)
    bands = band_keys(registers, band_width)
    shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
    last_seen_row = np.full(len(shingle_ids), -1, np.int32)
    _, representatives, clusters = np.unique(
        tile["label"], return_index=True, return_inverse=True
    )
    clusters = representatives[clusters]

    for row in np.flatnonzero(sizes):
        candidates = row + 1 + np.flatnonzero(clusters[row + 1 :] != clusters[row])
        band_matches = bands[candidates] == bands[row]
        should_compare = band_matches.any(axis=1)
        if "bucket" in tile.column_names:
            # Compare each pair only in its first shared bucket to avoid redundant work.
            should_compare &= (
                bands[row, band_matches.argmax(axis=1)] == tile["bucket"][0].as_py()
            )
        if not len(candidates := candidates[should_compare]):
            continue
        candidates = candidates[
            _may_meet_threshold(registers, sizes, row, candidates, min_percent / 100)
        ]
        last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row.take(
                shingle_ids.take(concat_ranges(offsets[candidates], sizes[candidates]))
            )
            == row
        )
        n_shared = sums(is_shared, lengths_to_offsets(sizes[candidates]))
        matches = candidates[
            100 * n_shared >= min_percent * (sizes[row] + sizes[candidates] - n_shared)
        ]
        if len(matches):
            clusters_to_merge = clusters[np.append(matches, row)]
            clusters[np.isin(clusters, clusters_to_merge)] = clusters_to_merge.min()

    min_doc_ids = doc_ids.copy()
    np.minimum.at(min_doc_ids, clusters, doc_ids)
    return [doc_ids, doc_ids[clusters], min_doc_ids[clusters], tile["tile"]]


def _may_meet_threshold(
    registers: np.ndarray,
    sizes: np.ndarray,
    row: int,
    candidates: np.ndarray,
    threshold: float,
) -> np.ndarray:
    estimate, n_used = estimate_jaccard(
        registers[row], sizes[row], registers[candidates], sizes[candidates]
    )
    return (
        estimate
        >= threshold
        - _MARGIN_STD_ERRORS * np.sqrt(threshold * (1 - threshold) / n_used)
        - 2 / n_used
    )
