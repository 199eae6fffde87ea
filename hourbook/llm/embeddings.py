"""Find near-duplicate vectors by cosine similarity, using sorted random-projection signatures.

Each pass builds a signature from the signs of 63 random projections, sorts the vectors by
signature, and compares each with a bounded window of successors (Charikar, "Similarity estimation
techniques from rounding algorithms", 2002). The verified pairs from all passes are unioned.

In dense regions, more vectors share a signature prefix than fit in one window. These oversized
buckets are detected and compared exhaustively, block by block. Two vectors that share a prefix in
any pass are therefore always compared, at a cost that is quadratic in the size of a dense group.

A dense cluster of near-duplicates can exceed any window and has too many pairs to enumerate. Pairs
of two high-degree vectors are therefore only used to build connected components. Their links are
then counted exactly, block by block within each component.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hourbook.llm.arrays import label_connected_components, run_bounds
from hourbook.operators.components import label_components
from hourbook.operators.joins import join_lookup
from hourbook.operators.ordering import number_rows
from hourbook.sources.scratch import Workspace

SIGNATURE_BITS = 63
PASSES_PER_BATCH = 5

# Degree threshold: a vector with more links than this in one pass belongs to a dense cluster.
CROWD = 32
CROWD_BLOCK = 2048

# Each task processes this many windows of the sorted order, plus the next window as overlap.
_WINDOWS_PER_SPAN = 4
_BATCH_ROWS = 256

_SIGNATURE_COLUMNS = ["order", "signature", "node"]
_BUCKET_KEY = ["order", "prefix"]
_EDGE_SCHEMA = "a bigint, b bigint, listed boolean"


def link_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    window: int = 1024,
    passes: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Link rows of `vec_id` and `embedding` whose cosine similarity is at least `threshold`.

    Similarity is computed in double precision, and pairs below the threshold are never linked.
    `passes` defaults to the result of `required_passes`. Vectors that are null, empty or zero, or
    contain a null or non-finite element, are never linked, nor are pairs of different lengths.
    Repeated rows are treated like any other duplicates.

    Returns per row: `vec_id`, `n_links`, `component_id` (the smallest id in the connected
    component) and `kept` (whether `component_id` equals `vec_id`).
    """
    if not 0 < threshold <= 1 or window < 1 or (passes is not None and passes < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1; window and passes at least 1"
        )
    with Workspace(vectors.sparkSession) as workspace:
        rows = workspace.table(_normalize(vectors))
        valid_vectors = rows.dropna(subset="vector").select("node", "vector")
        count = valid_vectors.count()
        pass_seeds = range(
            seed, seed + (passes or required_passes(count, threshold, window))
        )
        seed_batches = list(batched(pass_seeds, PASSES_PER_BATCH))
        edges = _union_sequentially(
            workspace,
            (
                _run_passes(valid_vectors, seeds, threshold, window)
                for seeds in seed_batches
            ),
        )
        edges = workspace.table(edges.distinct())
        labelled, dense_vectors = _assign_components(workspace, rows, edges)
        if count > window + 1:
            prefix_bits = math.floor(_prefix_bit_count(count, window))
            buckets = (
                _find_oversized_buckets(
                    workspace, valid_vectors, dense_vectors, seeds, prefix_bits, window
                )
                for seeds in seed_batches
            )
            bucket_edges = _union_sequentially(
                workspace,
                (_compare_within_buckets(members, threshold) for members in buckets),
            )
            new_edges = workspace.table(bucket_edges.subtract(edges))
            if not new_edges.isEmpty():
                edges = edges.union(new_edges)
                labelled, dense_vectors = _assign_components(workspace, rows, edges)
        dense_nodes = dense_vectors.select("node")
        links = _count_listed_links(edges.where("listed"), dense_nodes).union(
            _count_dense_cluster_links(workspace, dense_vectors, threshold)
        )
        n_links = links.groupBy("node").agg(F.sum("links").alias("n_links"))
        component_ids = labelled.groupBy("component").agg(
            F.min("vec_id").alias("component_id")
        )
        return workspace.result(
            join_lookup(
                labelled.join(n_links, "node", "left"), component_ids, "component"
            ).select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                "component_id",
                F.equal_null("vec_id", "component_id").alias("kept"),
            )
        )


def required_passes(
    count: int, threshold: float, window: int, max_miss_prob: float = 0.001
) -> int:
    """Return the passes needed to miss a pair at the threshold with at most `max_miss_prob`.

    Two vectors are compared whenever their signature prefixes collide, regardless of bucket size.
    The collision probability depends only on the angle between them.
    """
    collision_prob = (1 - math.acos(threshold) / math.pi) ** _prefix_bit_count(
        count, window
    )
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(max_miss_prob) / math.log1p(-collision_prob))
    )


def _prefix_bit_count(count: int, window: int) -> float:
    """Return the prefix length in bits that gives an average bucket size of `window`."""
    return math.log2(max(count / window, 1))


def _union_sequentially(workspace: Workspace, parts: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, materializing one at a time so shuffle files don't accumulate."""
    return reduce(DataFrame.union, map(workspace.table, parts))


def _assign_components(
    workspace: Workspace, rows: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all rows and the dense-cluster vectors, both labelled with their `component`."""
    labelled = workspace.table(
        label_components(rows.drop("vector"), "node", edges.select("a", "b"))
    )
    dense_nodes = edges.where("NOT listed").select(F.col("a").alias("node")).distinct()
    dense_vectors = dense_nodes.join(labelled.drop("vec_id"), "node").join(
        rows.drop("vec_id"), "node"
    )
    return labelled, workspace.table(dense_vectors)


def _normalize(vectors: DataFrame) -> DataFrame:
    """Assign each row a `node` id, and set `vector` to null unless it is finite and non-zero."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    return vectors.select(
        F.monotonically_increasing_id().alias("node"),
        F.col("vec_id").cast("bigint"),
        F.when(is_valid, F.col("embedding")).alias("vector"),
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so products can't overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )


def _compute_signatures(valid_vectors: DataFrame, passes: Sequence[int]) -> DataFrame:
    """Compute a `signature` per `node` and pass. `order` encodes the pass and vector length."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            for length in np.unique(lengths).tolist():
                rows = batch.filter(lengths == length)
                matrix = _to_scaled_matrix(rows["vector"])
                for pass_seed in passes:
                    planes = np.random.default_rng(pass_seed).normal(
                        size=(length, SIGNATURE_BITS)
                    )
                    signature = (matrix @ planes > 0) @ (1 << np.arange(SIGNATURE_BITS))
                    order = np.full(len(rows), pass_seed << 32 | length)
                    yield pa.record_batch(
                        [order, signature, rows["node"]], _SIGNATURE_COLUMNS
                    )

    return valid_vectors.mapInArrow(
        hash_vectors, "`order` bigint, signature bigint, node bigint"
    )


def _run_passes(
    valid_vectors: DataFrame, passes: Sequence[int], threshold: float, window: int
) -> DataFrame:
    """Compare each vector with its successors in signature order and return the edges.

    A `listed` edge is a verified pair with `a` < `b`. Other edges connect `a` to its dense cluster.
    """

    def compare_span(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        runs = (rows[start:end] for start, end in run_bounds(rows["order"].to_numpy()))
        return pa.concat_tables(
            _compare_neighbours(run, threshold, window) for run in runs
        )

    ranked = number_rows(
        _compute_signatures(valid_vectors, passes), _SIGNATURE_COLUMNS
    ).drop("signature")
    span_size = _WINDOWS_PER_SPAN * window
    last_span, first_span = (
        F.expr(f"greatest(place - {offset:d}, 0) DIV {span_size:d}")
        for offset in (1, window + 1)
    )
    spans = ranked.join(valid_vectors, "node").withColumn(
        "span", F.explode(F.sequence(first_span, last_span))
    )
    return spans.groupBy("span").applyInArrow(compare_span, _EDGE_SCHEMA)


def _compare_neighbours(rows: pa.Table, threshold: float, window: int) -> pa.Table:
    matrix = _to_scaled_matrix(rows["vector"])
    node = rows["node"].to_numpy()
    pairs = []
    for start in range(0, len(node), _BATCH_ROWS):
        end = start + _BATCH_ROWS
        is_similar = (
            _cosine_similarities(matrix[start:end], matrix[start : end + window])
            >= threshold
        )
        pairs.append(
            np.array(np.nonzero(np.triu(np.tril(is_similar, window), 1)), np.int32)
            + start
        )
    return _build_edges(node, pairs, min(CROWD, window // 2))


def _build_edges(node: np.ndarray, pairs: list[np.ndarray], crowd: int) -> pa.Table:
    """Build an edge table from pairs of indices into `node`.

    Pairs whose endpoints both have a degree above `crowd` are not listed. Those nodes get an edge
    to their component's root instead, which preserves connectivity.
    """
    degree = np.zeros(len(node), np.int64)
    root = np.arange(len(node))
    for endpoints in pairs:
        degree += np.bincount(endpoints.ravel(), minlength=len(node))
        root = label_connected_components(len(node), *root[endpoints])[root]
    is_dense = degree > crowd
    listed_pairs = np.hstack(
        [endpoints[:, ~is_dense[endpoints].all(axis=0)] for endpoints in pairs]
    )
    a, b = np.hstack(
        [np.sort(node[listed_pairs], axis=0), [node[is_dense], node[root[is_dense]]]]
    )
    return pa.table(
        {"a": a, "b": b, "listed": np.arange(len(a)) < listed_pairs.shape[1]}
    )


def _find_oversized_buckets(
    workspace: Workspace,
    valid_vectors: DataFrame,
    dense_vectors: DataFrame,
    passes: Sequence[int],
    prefix_bits: int,
    window: int,
) -> DataFrame:
    """Return the members of each signature-prefix bucket with more than `window` + 1 vectors.

    A bucket's core is its largest dense cluster. Core vectors are already connected and their links
    are counted later, so they don't need to be compared with each other in every pass.
    """
    prefix = F.shiftright("signature", SIGNATURE_BITS - prefix_bits).alias("prefix")
    bucketed = _compute_signatures(valid_vectors, passes).select(
        "order", prefix, "node"
    )
    bucketed = workspace.table(
        bucketed.join(dense_vectors.select("node", "component"), "node", "left")
    )
    component_sizes = bucketed.groupBy(*_BUCKET_KEY, "component").agg(
        F.count("*").alias("size"), F.count("component").alias("core")
    )
    bucket_sizes = component_sizes.groupBy(*_BUCKET_KEY).agg(
        F.sum("size").alias("size"),
        F.max("core").alias("core"),
        F.max(F.struct("core", "component")).component.alias("largest"),
    )
    members = join_lookup(
        bucketed, bucket_sizes.where(F.col("size") > window + 1), _BUCKET_KEY
    )
    in_core = F.coalesce(F.col("component") == F.col("largest"), F.lit(False))
    return members.withColumn("in_core", in_core).join(valid_vectors, "node")


def _compare_within_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Compare all pairs in each bucket except core-core pairs. Edges are as in `_run_passes`."""

    def compare_blocks(rows: pa.Table) -> pa.Table:
        matrix = _to_scaled_matrix(rows["vector"])
        left, right = (
            np.flatnonzero(pc.equal(rows["block"], rows[side])) for side in "ab"
        )
        is_same_block = rows["a"][0] == rows["b"][0]
        pairs = [np.empty((2, 0), np.int32)]
        for start in range(0, len(left), _BATCH_ROWS):
            left_batch = left[start : start + _BATCH_ROWS]
            right_batch = right[start:] if is_same_block else right
            is_similar = (
                _cosine_similarities(matrix[left_batch], matrix[right_batch])
                >= threshold
            )
            left_idx, right_idx = np.nonzero(
                np.triu(is_similar, 1) if is_same_block else is_similar
            )
            pairs.append(
                np.array([left_batch[left_idx], right_batch[right_idx]], np.int32)
            )
        return _build_edges(rows["node"].to_numpy(), pairs, CROWD)

    return _group_by_block_pair(members, _BUCKET_KEY).applyInArrow(
        compare_blocks, _EDGE_SCHEMA
    )


def _count_listed_links(pairs: DataFrame, crowded: DataFrame) -> DataFrame:
    """Emit one link per endpoint of each pair, skipping pairs within a dense cluster."""
    for side in "ab":
        dense_flags = crowded.select(
            F.col("node").alias(side), F.lit(True).alias(f"{side}_crowded")
        )
        pairs = pairs.join(dense_flags, side, "left")
    endpoints = F.explode(F.array("a", "b")).alias("node")
    pairs = pairs.where("a_crowded IS NULL OR b_crowded IS NULL")
    return pairs.select(endpoints, F.lit(1).cast("bigint").alias("links"))


def _count_dense_cluster_links(
    workspace: Workspace, dense_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Count the `links` among the dense-cluster vectors of each component.

    Vectors within half the threshold angle of the cluster's leader form its core. They are all
    linked to each other, so only pairs with an endpoint outside the core need to be compared.
    """

    def count_block_links(rows: pa.Table) -> pa.Table:
        left, right = (
            rows.filter(pc.equal(rows["block"], rows[side])) for side in "ab"
        )
        is_similar = (
            _cosine_similarities(
                _to_scaled_matrix(left["vector"]), _to_scaled_matrix(right["vector"])
            )
            >= threshold
        )
        if rows["a"][0] == rows["b"][0]:
            is_similar = np.triu(is_similar, 1)
        node = np.concatenate([left["node"].to_numpy(), right["node"].to_numpy()])
        return pa.table(
            {
                "node": node,
                "links": np.r_[is_similar.sum(axis=1), is_similar.sum(axis=0)],
            }
        )

    leaders = dense_vectors.groupBy("component").agg(
        F.min_by("vector", "node").alias("leader")
    )
    norms = F.sqrt(_dot("vector", "vector") * _dot("leader", "leader"))
    is_near_leader = (
        F.try_divide(_dot("vector", "leader"), norms)
        > math.sqrt((1 + threshold) / 2) + 1e-9
    )
    in_core = norms.between(1e-100, 1e100) & is_near_leader
    members = join_lookup(dense_vectors, leaders, "component").withColumn(
        "in_core", in_core
    )
    members = workspace.table(members.drop("leader"))

    cluster_sizes = members.groupBy("component").agg(
        F.count("*").alias("size"), F.count_if("in_core").alias("core")
    )
    members = join_lookup(members, cluster_sizes, "component")
    core_links = members.where("in_core").select("node", F.col("core") - 1)
    block_links = _group_by_block_pair(members, ["component"]).applyInArrow(
        count_block_links, "node bigint, links bigint"
    )
    return block_links.union(core_links)


def _group_by_block_pair(members: DataFrame, group: Sequence[str]) -> GroupedData:
    """Hash-partition each group into blocks, then group its members by block pair `a` <= `b`.

    `members` must have the columns `in_core`, `size` (group size) and `core` (core size).
    """
    block_counts = {
        "outer_blocks": F.ceil((F.col("size") - F.col("core")) / CROWD_BLOCK),
        "core_blocks": F.ceil(F.col("core") / CROWD_BLOCK),
    }

    # Core blocks have negative ids and are only paired with non-core blocks.
    node_hash = F.xxhash64("node")
    block_id = F.when(F.col("in_core"), -1 - F.pmod(node_hash, "core_blocks"))
    min_paired_block = F.when(F.col("in_core"), 0).otherwise(-F.col("core_blocks"))
    return (
        members.withColumns(block_counts)
        .where("outer_blocks > 0")
        .withColumn("block", block_id.otherwise(F.pmod(node_hash, "outer_blocks")))
        .withColumn(
            "other", F.explode(F.sequence(min_paired_block, F.col("outer_blocks") - 1))
        )
        .withColumns(
            {"a": F.least("block", "other"), "b": F.greatest("block", "other")}
        )
        .select(*group, "a", "b", "block", "node", "vector")
        .groupBy(*group, "a", "b")
    )


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
