"""Entity resolution across business transfers, linking tax ids by shared registration numbers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.tax_ids import VALID
from quarterbook.operators.relational import lookup_join, explode_records
from quarterbook.operators.validation import with_tax_id_verdict
from quarterbook.session import materialize, scratch_table, register_module_by_value


def resolve_identity_groups(entries: DataFrame) -> DataFrame:
    """Return each valid tax id's group, identified by its minimum tax id, and the group's size.

    Tax ids that share a registration are linked to the minimum one rather than pairwise, so a
    widely shared registration adds only one edge per tax id.
    """
    valid_entries = with_tax_id_verdict(entries, "tax_id").filter(
        F.col("verdict") == VALID
    )
    id_pairs = materialize(valid_entries.select("tax_id", "reg_id").distinct())
    min_tax_ids = (
        id_pairs.dropna().groupBy("reg_id").agg(F.min("tax_id").alias("parent"))
    )
    edges = lookup_join(id_pairs, min_tax_ids, "reg_id", "inner")
    roots = find_connected_components(
        edges.select(F.col("tax_id").alias("node"), "parent")
    )

    # Assign each registration to its minimum tax id so that it is counted once per group.
    registrations = min_tax_ids.select(F.col("parent").alias("tax_id"), "reg_id")
    members = (
        registrations.unionByName(id_pairs.select("tax_id"), allowMissingColumns=True)
        .groupBy("tax_id")
        .agg(F.count("reg_id").alias("reg_ids"))
        .join(roots.withColumnRenamed("node", "tax_id"), "tax_id", "left")
        .withColumn("group_id", F.coalesce("parent", "tax_id"))
    )
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_tax_ids"), F.sum("reg_ids").alias("group_reg_ids")
    )
    return lookup_join(members, group_sizes, "group_id", "inner").select(
        "tax_id", "group_id", "group_tax_ids", "group_reg_ids"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum node of its connected component as ``parent``.

    Input edges must satisfy ``parent <= node``. A component's minimum node has no output row.
    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), whose iteration count is logarithmic in path length. Each iteration also
    runs union-find within each Arrow batch and is checkpointed to the shared directory.
    """
    register_module_by_value(_collapse_batches)
    with ExitStack() as checkpoints:
        while True:
            # Sort for determinism, so that a retried task produces the same batches and edges.
            sorted_edges = edges.distinct().sortWithinPartitions("parent", "node")
            collapsed = sorted_edges.mapInArrow(_collapse_batches, sorted_edges.schema)
            # Drop the previous iteration's table as soon as this one is written.
            with checkpoints.pop_all():
                edges = checkpoints.enter_context(scratch_table(collapsed.distinct()))
            if _is_star_forest(edges):
                return materialize(edges)
            edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("parent").alias("lowest")
    )
    return lookup_join(
        edges.withColumnRenamed("parent", "via"), min_parents, "via"
    ).select("node", F.coalesce("lowest", "via").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    return lookup_join(edges, min_parents, "node", "inner").select(
        explode_records(
            {"node": F.col(end), "parent": F.col("lowest")}
            for end in ("node", "parent")
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        explode_records(
            {"end": F.col(end), "is_child": end == "node"} for end in ("node", "parent")
        )
    )
    nodes = endpoints.groupBy("end").agg(
        (F.bool_or("is_child") & (F.count("*") > 1)).alias("tangled")
    )
    return nodes.filter("tangled").isEmpty()


def _collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find within each batch, connecting every node to its local component's minimum."""
    for batch in batches:
        parents: dict = {}
        for edge in zip(batch["node"].to_pylist(), batch["parent"].to_pylist()):
            min_root, max_root = sorted(_root(parents, end) for end in edge)
            parents[max_root] = min_root
        nodes = [node for node, parent in parents.items() if parent != node]
        roots = [_root(parents, node) for node in nodes]
        yield pa.record_batch({"node": nodes, "parent": roots}, schema=batch.schema)


def _root(parents: dict, node):
    while (parent := parents.setdefault(node, node)) != node:
        parents[node] = parents[parent]
        node = parent
    return node
