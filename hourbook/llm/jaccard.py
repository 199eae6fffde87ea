"""Exact near-duplicate detection using the Jaccard similarity of word shingles.

This is a grouped prefix join (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).
With all sets sorted in one global order, rarest shingle first, two similar sets must share a
shingle within short prefixes. The prefix filter depends only on prefix and size, so sets that match
on both are grouped and filtered together. Candidate group pairs are then expanded into their
members and verified on the full sets.

Document pairs are never materialized as rows. Similar groups are assigned to blocks of bounded
size, Spark joins the blocks on their prefix shingles, and one task handles each block pair. It
returns one row per member, with its link count and one edge that keeps its component connected.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    label_connected_components,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_sums,
)
from hourbook.llm.counting import (
    Segment,
    apply_counts,
    count_corpus_ngrams,
    build_segments,
    add_segment_ids,
)
from hourbook.llm.rows import KEY_SCHEMA, keyed_rows
from hourbook.llm.words import WHITESPACE, hash_ngrams, ngram_starts
from hourbook.operators.components import label_components
from hourbook.operators.joins import join_lookup
from hourbook.operators.ordering import top_n_per_group
from hourbook.sources.scratch import Workspace

# Target block size in shingles, or in members when the sets are small.
BLOCK_SHINGLES = 1 << 18
BLOCK_MEMBERS = 512

_BATCH_COLUMNS = 2048

_PROFILE_SCHEMA = (
    f"{KEY_SCHEMA}, size bigint, fingerprint struct<low: bigint, high: bigint>, `group` bigint, "
    "anchor bigint, n_shared bigint, n_prefix int, shared array<bigint>"
)


def link_documents(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Link documents (`doc_id`, `text`) whose Jaccard similarity is at least `threshold`.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. A text with no words is never linked, even to its exact
    duplicates. Shingles are compared by their 64-bit hashes.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    connected component, null only if all its ids are null) and `n_links` (the number of other rows
    linked directly, including exact duplicates).
    """
    components = _compute_components(docs, threshold, shingle_words)
    component_id = F.col("first.doc_id").alias("component_id")
    return components.select(
        "key.doc_id", F.col("size").alias("n_shingles"), component_id, "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each component, preserving all columns.

    Null ids sort last, and ties are broken by hash. Rows with the same id and text are deduplicated.
    """
    canonical_keys = (
        _compute_components(docs, threshold, shingle_words)
        .where("key = first")
        .select("key")
    )
    unique_rows = top_n_per_group(
        keyed_rows(docs), ["key"], [F.xxhash64(F.col("row").cast("string"))], 1
    )
    return unique_rows.join(canonical_keys, "key", "left_semi").select("row.*")


def _compute_components(
    docs: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return each row's `key`, shingle set `size`, `n_links` and its component's `first` key."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    with Workspace(docs.sparkSession) as workspace:
        profiles = _profile_documents(workspace, docs, min_similarity, shingle_words)
        linkable = profiles.where("n_prefix > 0")
        distinct_sets = workspace.table(
            linkable.groupBy("fingerprint", "group", "anchor", "n_shared").agg(
                F.min("node").alias("node"), F.count("*").alias("copies")
            )
        )
        set_contents = linkable.select("node", "size", "n_prefix", "shared")
        members = workspace.table(
            _assign_blocks(distinct_sets).join(set_contents, "node")
        )
        matches = workspace.table(
            _compare_blocks(
                members,
                _find_candidate_block_pairs(members, min_similarity),
                min_similarity,
            )
        )

        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        labeled_sets = label_components(
            distinct_sets, "node", matches.select("node", "root")
        )
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        labeled_sets = labeled_sets.join(link_counts, "node", "left").withColumn(
            "n_links", n_links
        )
        labeled_docs = linkable.join(
            labeled_sets.select("fingerprint", "component", "n_links"), "fingerprint"
        )
        labeled_docs = workspace.table(
            labeled_docs.select("key", "size", "component", "n_links")
        )
        sort_key = F.struct(F.isnull("key.doc_id"), "key")
        canonical_keys = labeled_docs.groupBy("component").agg(
            F.min(sort_key)["key"].alias("first")
        )
        singletons = profiles.where("n_prefix = 0").select(
            "key",
            "size",
            F.lit(0).cast("bigint").alias("n_links"),
            F.col("key").alias("first"),
        )
        linked = join_lookup(labeled_docs, canonical_keys, "component").drop(
            "component"
        )
        return workspace.result(linked.unionByName(singletons))


def _profile_documents(
    workspace: Workspace, docs: DataFrame, min_similarity: Fraction, shingle_words: int
) -> DataFrame:
    """Return one `_PROFILE_SCHEMA` row per document, with a unique `node` id."""
    segments = workspace.table(add_segment_ids(build_segments(docs, WHITESPACE)))
    frequencies = count_corpus_ngrams(
        workspace, segments, lambda segment: _shingle_sets(segment, shingle_words)[0]
    )
    profiles = apply_counts(
        segments,
        [frequencies],
        lambda segment, counts: _profile_segment(
            segment, counts[0], min_similarity, shingle_words
        ),
        _PROFILE_SCHEMA,
    )
    profiles = workspace.table(
        profiles.withColumn("node", F.monotonically_increasing_id())
    )
    workspace.free(segments, frequencies)
    return profiles


def _shingle_sets(segment: Segment, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, document index) pairs as two arrays, in ascending order."""
    word_counts = segment.counts
    shingles = [hash_ngrams(segment.words, size)[ngram_starts(word_counts, size)]]
    doc_indices = [lengths_to_run_ids(np.maximum(word_counts - size + 1, 0))]
    for length in range(1, size):
        short_docs = np.flatnonzero(word_counts == length)
        words = segment.words[
            concat_ranges(
                lengths_to_offsets(word_counts)[short_docs], word_counts[short_docs]
            )
        ]
        shingles.append(hash_ngrams(words, length)[::length])
        doc_indices.append(short_docs)
    unique_shingles, shingle_idx = np.unique(
        np.concatenate(shingles), return_inverse=True
    )
    pairs = np.sort(shingle_idx * len(word_counts) + np.concatenate(doc_indices))
    shingle_idx, doc_idx = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], len(word_counts)
    )
    return unique_shingles[shingle_idx], doc_idx


def _profile_segment(
    segment: Segment,
    frequencies: np.ndarray,
    min_similarity: Fraction,
    shingle_words: int,
) -> pa.Table:
    """Profile each document by the shingles it shares with other documents, rarest first.

    Shingles unique to a document sort first and cannot match, so only their count matters.
    `shared` holds the remaining shingles, of which the first `n_prefix` belong to the prefix.
    """
    shingles, doc_idx = _shingle_sets(segment, shingle_words)
    size = np.bincount(doc_idx, minlength=len(segment.counts))
    doc_frequency = frequencies[np.cumsum(np.diff(shingles, prepend=shingles[:1]) > 0)]
    n_shared = np.bincount(doc_idx[doc_frequency > 1], minlength=len(size))
    min_overlap = -(-size * min_similarity.numerator // min_similarity.denominator)
    n_prefix = np.where(size > 0, np.maximum(n_shared - min_overlap + 1, 0), 0)
    n_shared[n_prefix == 0] = 0

    shared_idx = np.flatnonzero((doc_frequency > 1) & (n_prefix > 0)[doc_idx])
    shared = shingles[
        shared_idx[np.lexsort((doc_frequency[shared_idx], doc_idx[shared_idx]))]
    ]
    position = concat_ranges(0, n_shared)
    shared_doc_idx = lengths_to_run_ids(n_shared)
    salt = mix64(size.view(np.uint64) * GOLDEN_RATIO_64)
    group = run_sums(shared * (position < n_prefix[shared_doc_idx]), n_shared) + salt

    # Near-duplicates differ in their rare shingles but usually share the min-hash of the rest.
    anchor = np.full(len(size), np.iinfo(np.uint64).max, np.uint64)
    is_common = position >= n_shared[shared_doc_idx] // 2
    np.minimum.at(anchor, shared_doc_idx[is_common], shared[is_common])

    fingerprint_halves = np.zeros((2, len(size)), np.uint64)
    np.add.at(fingerprint_halves[0], doc_idx, shingles)
    np.add.at(fingerprint_halves[1], doc_idx, mix64(shingles))
    return pa.table(
        {
            "key": segment.keys,
            "size": size,
            "fingerprint": pa.StructArray.from_arrays(
                fingerprint_halves.view(np.int64), ["low", "high"]
            ),
            "group": group.view(np.int64),
            "anchor": anchor.view(np.int64),
            "n_shared": n_shared,
            "n_prefix": n_prefix.astype(np.int32),
            "shared": to_list_array(shared.view(np.int64), n_shared),
        }
    )


def _assign_blocks(distinct_sets: DataFrame) -> DataFrame:
    """Assign each distinct set a `block`; `leads` marks one representative per group and block.

    Groups with the same anchor are hash-partitioned over as many blocks as their total size needs.
    Large groups are split into shards of an eighth of a block. Block assignment affects only the
    shuffle volume, never the result.
    """
    weight = F.greatest("n_shared", F.lit(BLOCK_SHINGLES // BLOCK_MEMBERS))
    groups = distinct_sets.groupBy("group").agg(
        F.min("anchor").alias("anchor"), (F.sum(weight) / BLOCK_SHINGLES).alias("fills")
    )
    block_counts = groups.groupBy("anchor").agg(F.ceil(F.sum("fills")).alias("blocks"))
    sized_sets = join_lookup(
        distinct_sets.drop("anchor"),
        join_lookup(groups, block_counts, "anchor"),
        "group",
    )
    shard = F.pmod("fingerprint.low", F.ceil(8 * F.col("fills")))
    block = F.xxhash64("anchor", F.pmod(F.xxhash64("group", shard), "blocks"))
    is_representative = F.expr("node = min(node) OVER (PARTITION BY block, `group`)")
    return sized_sets.select(
        "node", "group", "copies", block.alias("block")
    ).withColumn("leads", is_representative)


def _find_candidate_block_pairs(
    members: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return block pairs `a` <= `b` whose groups share a prefix shingle and pass the size filter.

    If a set's first match is at a shingle with `n_remaining` shingles from that position on, the
    overlap is at most `n_remaining`. This gives an upper bound on the other set's size, stored in
    the `reach` column.
    """
    prefix = F.posexplode(F.slice("shared", 1, F.col("n_prefix"))).alias(
        "place", "shingle"
    )
    n_remaining = (F.col("n_shared") - F.col("place")).cast("bigint")
    max_match_size = F.floor(
        n_remaining
        * (min_similarity.numerator + min_similarity.denominator)
        / min_similarity.numerator
    ) - F.col("size")
    postings = (
        members.where("leads")
        .select(
            "block", "size", "shared", "n_prefix", F.size("shared").alias("n_shared")
        )
        .select("block", "size", "n_shared", prefix)
        .groupBy("shingle", "block")
        .agg(F.min("size").alias("size"), F.max(max_match_size).alias("reach"))
    )
    return (
        postings.toDF("shingle", "a", "size_a", "reach_a")
        .join(postings.toDF("shingle", "b", "size_b", "reach_b"), "shingle")
        .where("a < b AND size_a <= reach_b AND size_b <= reach_a")
        .select("a", "b")
        .union(
            members.groupBy("block").count().where("count > 1").select("block", "block")
        )
        .distinct()
    )


def _compare_blocks(
    members: DataFrame, pairs: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the `links` count and local component `root` of each linked `node`, per block pair."""

    def compare_block_pair(rows: pa.Table) -> pa.Table:
        left, right = _find_similar_pairs(rows.combine_chunks(), min_similarity)
        node = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        link_counts = np.bincount(
            np.r_[left, right], copies[np.r_[right, left]], len(rows)
        )
        root = node[label_connected_components(len(rows), left, right)]
        result = pa.table(
            {"node": node, "root": root, "links": link_counts.astype(np.int64)}
        )
        return result.filter(link_counts > 0)

    exploded_pairs = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("a", "b")))
    )
    members_by_pair = members.join(exploded_pairs, "block").groupBy("a", "b")
    return members_by_pair.applyInArrow(
        compare_block_pair, "node bigint, root bigint, links bigint"
    )


def _find_similar_pairs(
    rows: pa.Table, min_similarity: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of all similar pairs with one member in each block."""
    block, size, n_prefix = (
        rows[name].to_numpy() for name in ("block", "size", "n_prefix")
    )
    shingles = pc.list_flatten(rows["shared"]).to_numpy()
    n_shared = pc.list_value_length(rows["shared"]).to_numpy()
    offsets = lengths_to_offsets(n_shared)

    def count_overlaps(
        left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        left_shingles, right_shingles = (
            shingles[concat_ranges(offsets[side], lengths[side])]
            for side in (left, right)
        )
        return _intersection_sizes(
            left_shingles, lengths[left], right_shingles, lengths[right]
        )

    def meets_threshold(
        overlap: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        union = size[left, None] + size[right] - overlap
        return overlap * min_similarity.denominator >= union * min_similarity.numerator

    def get_block_groups(block_col: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        members = np.flatnonzero(block == rows[block_col][0].as_py())
        _, first_idx, group_idx = np.unique(
            rows["group"].to_numpy()[members], True, True
        )
        return members, members[first_idx], group_idx

    (left, left_reps, left_group), (right, right_reps, right_group) = map(
        get_block_groups, "ab"
    )
    prefix_overlap = count_overlaps(left_reps, right_reps, n_prefix)
    n_suffix = n_shared - n_prefix
    max_overlap = np.minimum(
        prefix_overlap + np.maximum.outer(n_suffix[left_reps], n_suffix[right_reps]),
        np.minimum.outer(n_shared[left_reps], n_shared[right_reps]),
    )
    group_candidates = (prefix_overlap > 0) & meets_threshold(
        max_overlap, left_reps, right_reps
    )

    candidates = group_candidates[np.ix_(left_group, right_group)]
    if rows["a"][0] == rows["b"][0]:
        candidates = np.triu(candidates, 1)
    left_selection = candidates.any(axis=1)
    right_selection = candidates.any(axis=0)
    left, right, candidates = (
        left[left_selection],
        right[right_selection],
        candidates[np.ix_(left_selection, right_selection)],
    )
    left_selection, right_selection = np.nonzero(
        candidates & meets_threshold(count_overlaps(left, right, n_shared), left, right)
    )
    return left[left_selection], right[right_selection]


def _intersection_sizes(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Compute all left-by-right set intersection sizes as a product of incidence matrices."""
    common = np.intersect1d(left, right)
    overlap = np.zeros((len(left_sizes), len(right_sizes)), np.int64)
    if not len(common):
        return overlap

    def iter_incidence_matrices(values: np.ndarray, sizes: np.ndarray):
        column = np.searchsorted(common, values)
        is_common = common.take(column, mode="clip") == values
        row, (batch_ids, column) = lengths_to_run_ids(sizes)[is_common], np.divmod(
            column[is_common], _BATCH_COLUMNS
        )
        for batch_id in range(-(-len(common) // _BATCH_COLUMNS)):
            matrix = np.zeros(
                (len(sizes), min(len(common), _BATCH_COLUMNS)), np.float32
            )
            matrix[row[batch_ids == batch_id], column[batch_ids == batch_id]] = 1
            yield matrix

    for left_matrix, right_matrix in zip(
        iter_incidence_matrices(left, left_sizes),
        iter_incidence_matrices(right, right_sizes),
    ):
        overlap += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlap
