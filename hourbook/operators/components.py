"""Connected components by iterative graph contraction.

Each iteration ranks the nodes by a new hash, merges every node into the lowest-ranked node reachable
through one partition's edges, and keeps only the edges between merged nodes. A node always reaches
its neighbours, so each iteration is expected to remove a constant fraction of the nodes, regardless
of graph diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
Edges are partitioned by both endpoints, so high-degree nodes don't cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.operators.joins import join_lookup
from hourbook.sources.scratch import Workspace

# More edges per task means fewer iterations to converge.
EDGES_PER_TASK = 1_000_000

# Arrow batches held in memory per task: one million edges at Spark's default batch size.
BATCHES_IN_MEMORY = 100


def label_components(rows: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add a `component` label that rows share if and only if their nodes are connected.

    Args:
        node: The name of the bigint node id column in `rows`.
        edges: Two bigint columns. Direction, duplicates, self-loops and null endpoints are ignored.
    """
    labelled = rows.withColumn("component", F.col(node))
    with Workspace(rows.sparkSession) as workspace:
        mappings = []
        while num_edges := (
            remaining_edges := workspace.table(_normalize_edges(edges))
        ).count():
            coalesced_edges = remaining_edges.coalesce(ceil(num_edges / EDGES_PER_TASK))
            local_roots = workspace.table(
                _find_local_roots(coalesced_edges, seed=len(mappings))
            )
            mapping = local_roots.groupBy("node").agg(
                F.min_by("root", "rank").alias("merged")
            )
            mappings.append(mapping := workspace.table(mapping))
            edges = _remap_nodes(
                _remap_nodes(local_roots.select("node", "root"), "node", mapping),
                "root",
                mapping,
            )
            workspace.free(remaining_edges)
        if not mappings:
            return labelled
        final_mapping = mappings.pop()
        while mappings:
            final_mapping = _remap_nodes(mappings.pop(), "merged", final_mapping)
        return _remap_nodes(labelled, "component", workspace.result(final_mapping))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        F.least(*edges.columns).alias("a"), F.greatest(*edges.columns).alias("b")
    )
    return endpoints.where(F.col("a") != F.col("b")).distinct()


def _remap_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with the node it was merged into, if any."""
    joined = join_lookup(rows, mapping.toDF(column, "_merged"), column, "left")
    return joined.withColumn(column, F.coalesce("_merged", column)).select(
        *rows.columns
    )


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """For each `node`, find the `root` with the lowest `rank` reachable within its partition."""

    def find_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in batched(batches, BATCHES_IN_MEMORY):
            endpoints = pd.concat(chunk).to_numpy().ravel()
            hashes = pd.util.hash_array(
                pd.util.hash_array(endpoints) + np.uint64(seed)
            ).view(np.int64)
            ranks, first_indices, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            edge_pairs = inverse.reshape(-1, 2)
            parent = np.arange(len(ranks))
            while (roots := parent[edge_pairs]).size and (
                roots[:, 0] != roots[:, 1]
            ).any():
                np.minimum.at(parent, roots.max(axis=1), roots.min(axis=1))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            nodes = endpoints[first_indices]
            yield pd.DataFrame(
                {"node": nodes, "root": nodes[parent], "rank": ranks[parent]}
            )

    return edges.mapInPandas(find_roots, "node bigint, root bigint, rank bigint")
