"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hectoscope.operators.joins import join_summary, lookup_join
from hectoscope.settings import parse_bytes, get_setting
from hectoscope.sources.scratch import materialize

_BYTES_PER_EDGE = 64
_EDGE_MERGE_THRESHOLD = 500_000


class UnionFind:
    """In-memory union-find for use in a task. Periodically compacts its edges to one per node."""

    def __init__(self) -> None:
        self._links = [np.empty((2, 0), np.int64)]
        self._unmerged = 0

    def add(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Add an edge between each pair ``src[i]``, ``dst[i]``."""
        self._links.append(np.stack([src, dst]))
        self._unmerged += len(src)
        if self._unmerged > _EDGE_MERGE_THRESHOLD:
            self._links, self._unmerged = [np.stack(self.roots())], 0

    def roots(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes in ascending order and the smallest node in each one's component."""
        nodes, endpoints = np.unique(
            np.hstack(self._links).ravel(), return_inverse=True
        )
        src, dst = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while len(src):
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            roots_differ = parent[src] != parent[dst]
            src = parent[src[roots_differ]]
            dst = parent[dst[roots_differ]]
        return nodes, nodes[parent]


def with_component_min_rank(
    df: DataFrame, links: DataFrame, rank_col: str
) -> DataFrame:
    """Add a ``first`` column with the minimum ``rank_col`` in the component of each row's ``node``.

    ``links`` is an edge list with columns ``node`` and ``other``. Multiple rows may share a node.
    """
    with_roots = lookup_join(df, connected_components(links), ["node"])
    with_roots = materialize(with_roots.withColumn("root", F.coalesce("root", "node")))
    min_ranks = with_roots.groupBy("root").agg(F.min(rank_col).alias("first"))
    return join_summary(with_roots, min_ranks, ["root"]).drop("root")


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-isolated node; ``root`` represents its component.

    Uses randomized graph contraction: each node merges into the neighbour with the lowest hash,
    which removes a constant fraction of the nodes regardless of topology. Every step uses partial
    aggregation or a salted join, so high-degree nodes cause no skew. Once the edge count fits
    within ``maxArrowGroupBytes``, a union-find merges the remaining edges.
    """
    max_group_bytes = parse_bytes(get_setting(links.sparkSession, "maxArrowGroupBytes"))
    links = materialize(links.select("node", "other").filter("node != other"))
    contractions = []
    while links.count() * _BYTES_PER_EDGE > max_group_bytes:
        contractions.append(materialize(_select_leaders(links, seed=len(contractions))))
        links = materialize(_contract_edges(links, contractions[-1]))

    components = links.groupBy(F.lit(True)).applyInArrow(
        _merge_components, "node long, root long"
    )
    roots = materialize(components)
    for leaders in reversed(contractions):
        joined = lookup_join(
            leaders, roots.withColumnRenamed("node", "leader"), ["leader"]
        )
        roots = materialize(
            joined.select("node", F.coalesce("root", "leader").alias("root"))
        )
    return roots


def _select_leaders(links: DataFrame, seed: int) -> DataFrame:
    symmetric = links.union(links.select("other", "node"))
    node, neighbour = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("leader"),
        )
        for endpoint in ("node", "other")
    )
    return symmetric.groupBy("node").agg(
        F.min(F.least(node, neighbour))["leader"].alias("leader")
    )


def _contract_edges(links: DataFrame, leaders: DataFrame) -> DataFrame:
    partial = lookup_join(links, leaders, ["node"]).selectExpr(
        "other AS node", "leader AS other"
    )
    mapped = lookup_join(partial, leaders, ["node"]).filter("leader != other")
    ordered = mapped.selectExpr(
        "least(leader, other) AS node", "greatest(leader, other) AS other"
    )
    return ordered.distinct()


def _merge_components(links: pa.Table) -> pa.Table:
    union_find = UnionFind()
    union_find.add(links["node"].to_numpy(), links["other"].to_numpy())
    return pa.table(list(union_find.roots()), names=["node", "root"])
