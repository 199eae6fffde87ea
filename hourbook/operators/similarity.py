"""An exact similarity join for strings within Levenshtein distance 2, without a cross join.

Candidate pairs are generated by joining on signatures. Every matching pair shares at least one:

1. Block signatures. Each target is split into blocks, and two edits change at most two of them.
   This produces few signatures per string, and usually few strings per signature.
2. Deletion signatures. Strings that differ only in a short substring, such as numbered branches of
   one company, skew a single block signature. They are joined instead on the variants obtained by
   deleting up to two characters. This produces many more signatures, but each is shared only by
   nearly identical strings.

The number of deletion variants grows quadratically with string length. The skew threshold grows at
the same rate, so a long string is never expanded when direct comparison is cheaper.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourbook.operators.joins import spread
from hourbook.sources.scratch import checkpoint

MAX_EDITS = 2
NUM_BLOCKS = 6
CROWD = 256
TYPICAL_LENGTH = 24


def fuzzy_join(queries: DataFrame, targets: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Return every `query` and `target` pair within two edits, with its edit `distance`.

    Args:
        queries: Distinct strings in the column `query`.
        targets: Distinct strings in the column `target`.
        crowd: Skew threshold. A block signature shared by more than this many targets of typical
            length falls back to deletion signatures. The value does not affect the result.
    """
    combined = queries.select("query").unionByName(
        targets.select("target"), allowMissingColumns=True
    )
    # The checkpoint also pins the generated ids, which could change on recomputation.
    texts = checkpoint(
        spread(combined).withColumn("number", F.monotonically_increasing_id())
    )
    shared = checkpoint(
        _shared_signatures(texts, crowd).join(texts.hint("merge"), "number")
    )
    query_sigs = shared.select("query", "signature", "crowded").dropna(subset="query")
    target_sigs = shared.select("target", "signature", "crowded").dropna(
        subset="target"
    )
    not_skewed = ~F.col("crowded")
    candidates = _shuffle_join(
        query_sigs.where(not_skewed), target_sigs.where(not_skewed)
    ).select("query", "target")

    skewed_queries = query_sigs.where("crowded")
    if not skewed_queries.isEmpty():
        deletion_pairs = _shuffle_join(
            _deletions(skewed_queries, "query"),
            _deletions(target_sigs.where("crowded"), "target"),
        )
        candidates = candidates.unionByName(deletion_pairs.drop("signature"))

    distance = F.levenshtein("query", "target", MAX_EDITS)
    return (
        candidates.withColumn("distance", distance)
        .where(F.col("distance") >= 0)
        .distinct()
    )


def _shared_signatures(texts: DataFrame, crowd: int) -> DataFrame:
    """Return each `signature` found on both sides, with string id `number` and skew flag `crowded`.

    Most signatures have no match. They are shuffled only here, and without their strings.
    """
    probes = _block_signatures(texts, "query", slack=1).select("signature", "number")
    index = _block_signatures(texts, "target", slack=0).select(
        "signature", "number", "target_size"
    )
    window = Window.partitionBy("signature")
    num_rows = F.count("*").over(window)
    num_targets = F.count("target_size").over(window)
    threshold = (
        crowd
        * F.greatest(F.max("target_size").over(window) / TYPICAL_LENGTH, F.lit(1)) ** 2
    )
    return (
        probes.unionByName(index, allowMissingColumns=True)
        .withColumns(
            {
                "shared": (num_targets > 0) & (num_targets < num_rows),
                "crowded": num_targets > threshold,
            }
        )
        .where("shared")
        .select("number", "signature", "crowded")
    )


def _shuffle_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Force a sort-merge join, since Spark's size estimates ignore the signature fan-out."""
    return left.join(right.hint("merge"), "signature")


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _block_signatures(texts: DataFrame, column: str, slack: int) -> DataFrame:
    """Generate signatures by hashing each string with every pair of blocks i and j removed.

    Edits can shift the target's block boundaries within a query, so every length change of up to
    `slack` characters is tried for each of the two blocks. Adjacent blocks form a single gap, so
    each combined length change is tried only once, and covers two edits within either block.
    """
    i, j, delta_i, delta_j, size = map(
        F.col, ("i", "j", "grown_i", "grown_j", "target_size")
    )

    def block_start(block: Column) -> Column:
        return (block * size / NUM_BLOCKS).cast("int")

    prefix = F.left(column, block_start(i))
    middle = F.substr(
        column, block_start(i + 1) + delta_i + 1, block_start(j) - block_start(i + 1)
    )
    suffix = F.right(column, size - block_start(j + 1))
    return (
        texts.dropna(subset=column)
        .withColumn("i", _explode_range(0, NUM_BLOCKS - 2))
        .withColumn("j", _explode_range(i + 1, NUM_BLOCKS - 1))
        .withColumn("grown_i", _explode_range(-slack, slack))
        .withColumn("grown_j", _explode_range(-slack, slack))
        .where((j > i + 1) | (delta_j - delta_i).between(0, 1))
        .withColumn("target_size", F.length(column) - delta_i - delta_j)
        .withColumn("signature", F.xxhash64(size, i, j, prefix, middle, suffix))
    )


def _deletions(texts: DataFrame, column: str) -> DataFrame:
    """Hash each variant with up to two characters deleted. A position past the end is a no-op."""

    def delete_char(text_col: str, pos_col: str) -> Column:
        return F.overlay(text_col, F.lit(""), pos_col, 1)

    return (
        spread(texts.select(column).distinct())
        .withColumn("i", _explode_range(1, F.length(column) + 1))
        .withColumn("shorter", delete_char(column, "i"))
        .withColumn("j", _explode_range(F.col("i"), F.length("shorter") + 1))
        .select(column, F.xxhash64(delete_char("shorter", "j")).alias("signature"))
        .distinct()
    )
