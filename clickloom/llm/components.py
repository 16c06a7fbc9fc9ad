"""Connected components by iterative local contraction.

Each task runs union-find on its partition's edges and assigns a root to each node. If a node gets several roots, they
belong to the same component, which yields a smaller graph over the roots. Roots are chosen at random, so each
contraction removes a constant fraction of the nodes, even from a long chain. The number of edges per task is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from clickloom.plans.lookup import lookup_join
from clickloom.plans.storage import materialize
from clickloom.plans.workers import ship_package

MEMBERSHIP_SCHEMA = "node BIGINT, root BIGINT"


class UnionFind:
    """Vectorized union-find over the indices of ``nodes``. Each tree is rooted at its lowest index."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        self.roots = np.arange(len(nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def memberships(self) -> pa.RecordBatch:
        """Return ``(node, root)`` for every node in a tree of two or more nodes, including the root itself."""
        non_singleton = np.bincount(self.roots)[self.roots] > 1
        return pa.record_batch(
            {
                "node": self.nodes[non_singleton],
                "root": self.nodes[self.roots[non_singleton]],
            }
        )


def connected_components(
    memberships: DataFrame, links_per_task: int = 500_000
) -> DataFrame:
    """Merge any number of :meth:`UnionFind.memberships` outputs, mapping each ``node`` to its component's ``root``."""
    ship_package(memberships.sparkSession)
    levels = []
    while True:
        # A node has at most one root per union-find forest that contains it.
        level = materialize(
            memberships.groupBy("node").agg(
                sort_array(collect_set("root")).alias("roots")
            )
        )
        levels.append(level.selectExpr("node", "roots[0] AS root"))
        # Deduplicate, since all nodes shared by two trees produce the same edge.
        edges = level.selectExpr(
            "roots[0] AS one", "explode(slice(roots, 2, size(roots))) AS other"
        ).distinct()
        num_edges = edges.count()
        if num_edges == 0:
            break
        memberships = _contract_edges(
            edges, math.ceil(num_edges / links_per_task), seed=len(levels)
        )
    components = levels.pop()
    for level in reversed(levels):
        resolved = lookup_join(level, components.toDF("root", "final"), ["root"])
        components = materialize(
            resolved.select("node", coalesce("final", "root").alias("root"))
        )
    return components


def _contract_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    hashed = (
        struct(xxhash64(name, lit(seed)).alias("draw"), col(name).alias("node"))
        for name in edges.columns
    )
    endpoints = sort_array(array(*hashed))
    # Range partitioning co-locates a node's edges to lower-hashed nodes, while splitting high-degree nodes evenly.
    partitioned = edges.select(
        endpoints[0].alias("early"), endpoints[1].alias("late")
    ).repartitionByRange(num_partitions, "late", "early")
    return partitioned.mapInArrow(_merge_components, MEMBERSHIP_SCHEMA)


def _merge_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        endpoints = pa.concat_arrays(
            [batch[side] for side in ("early", "late") for batch in all_batches]
        )
        nodes, first_indices, inverse = np.unique(
            endpoints.field("node").to_numpy(), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(endpoints.field("draw").to_numpy()[first_indices])
        union_find = UnionFind(nodes[hash_order])
        union_find.link(*np.argsort(hash_order)[inverse].reshape(2, -1))
        yield union_find.memberships()
