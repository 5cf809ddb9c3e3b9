"""Connected components by iterative graph contraction.

In each iteration, every task merges the nodes connected by its partition of the edges, and each
node is assigned the representative that ranks first in a new pseudo-random order. This removes a
constant fraction of the nodes in expectation, so even a long chain needs only O(log n) iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tallycart.operators.joins import lookup
from tallycart.sources.scratch import materialize

# The number of edges that one task holds in memory.
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph.

    ``edges`` has one row per edge, between the 64-bit ids ``source`` and ``target``. Returns
    ``node``, ``component`` (the smallest node id in the component) and ``component_size``.
    """
    mappings: list[DataFrame] = []
    num_edges = edges.count()
    while num_edges or not mappings:
        num_partitions = max(ceil(num_edges / EDGES_PER_TASK), 1)
        representatives = materialize(
            _choose_representatives(edges, num_partitions, seed=len(mappings))
        )
        mappings.append(representatives)
        if num_partitions == 1:
            break
        edges = materialize(_contract_edges(edges, representatives))
        num_edges = edges.count()

    # Later mappings are smaller, so composing them in reverse joins each large one only once.
    representatives = mappings.pop()
    while mappings:
        final_mapping = representatives.select(
            col("node").alias("leader"), col("leader").alias("final")
        )
        representatives = materialize(
            lookup(
                mappings.pop(), final_mapping, "leader", "left", spread_by=["node"]
            ).select("node", coalesce("final", "leader").alias("leader"))
        )
    components = representatives.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return lookup(representatives, components, "leader", spread_by=["node"]).drop(
        "leader"
    )


def _choose_representatives(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Map each ``node`` to a representative (``leader``) from the same component."""

    def find_local_components(batches):
        batches = list(batches)
        if not batches:
            return
        source, target, *hashes = (
            c.to_numpy() for c in pa.Table.from_batches(batches).columns
        )
        # Hashing a 64-bit id is collision-free, so this indexes the nodes in hash order.
        _, first_indices, endpoints = np.unique(
            np.concatenate(hashes), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([source, target])[first_indices]
        left, right = np.split(endpoints, 2)
        parent = np.arange(len(nodes))
        while not np.array_equal(left, right):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            left, right = parent[left], parent[right]
        yield pa.record_batch([nodes, nodes[parent]], names=["node", "leader"])

    def hash_node(column):
        return xxhash64(lit(seed), column)

    return (
        edges.repartition(num_partitions, "source", "target")
        .select("source", "target", hash_node("source"), hash_node("target"))
        .mapInArrow(find_local_components, "node bigint, leader bigint")
        .groupBy("node")
        .agg(min_by("leader", hash_node("leader")).alias("leader"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    mapped_edges = edges
    for endpoint in ("source", "target"):
        mapping = representatives.select(
            col("node").alias(endpoint), col("leader").alias(f"{endpoint}_leader")
        )
        mapped_edges = lookup(
            mapped_edges,
            mapping,
            endpoint,
            spread_by=["source", "target"],
            keys_from=edges,
        )
    endpoint_cols = ("source_leader", "target_leader")
    return (
        mapped_edges.select(
            least(*endpoint_cols).alias("source"),
            greatest(*endpoint_cols).alias("target"),
        )
        .filter(col("source") != col("target"))
        .distinct()
    )
