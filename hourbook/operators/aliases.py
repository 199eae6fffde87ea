"""Entity resolution for clients with multiple registry rows or name spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.text import normalize_text, empty_to_null
from hourbook.operators.components import label_components
from hourbook.operators.joins import join_lookup
from hourbook.operators.similarity import fuzzy_join
from hourbook.sources.scratch import checkpoint


def group_aliases(clients: DataFrame) -> DataFrame:
    """Assign each `pos` to a group of rows transitively linked by shared ids or normalized names.

    `group_pos` is the group's lowest position and `main_id` is its first non-null id. Each row is
    linked only to the first row with its id and the first with its name, avoiding all-pairs edges.
    """
    keys = checkpoint(
        clients.select(
            "pos",
            empty_to_null("client_id").alias("id"),
            empty_to_null(normalize_text("name")).alias("folded"),
        )
    )
    match_keys = keys.unpivot("pos", ["id", "folded"], "trait", "value").dropna()
    first_positions = match_keys.groupBy("trait", "value").agg(
        F.min("pos").alias("first_pos")
    )
    edges = join_lookup(match_keys, first_positions, ["trait", "value"]).select(
        "pos", "first_pos"
    )
    labelled = checkpoint(label_components(keys.drop("folded"), "pos", edges))
    groups = labelled.groupBy("component").agg(
        F.min("pos").alias("group_pos"),
        F.count("*").alias("group_size"),
        F.min_by("id", F.when(F.col("id").isNotNull(), F.col("pos"))).alias("main_id"),
    )
    return join_lookup(labelled, groups, "component").drop("component", "id")


def match_closest_client(names: DataFrame, clients: DataFrame) -> DataFrame:
    """Match each `client` to the registry row with the closest normalized name, within two edits.

    Ties are broken by lowest `pos`. Names that are empty after normalization never match.
    """
    normalized_names = checkpoint(
        names.select("client", empty_to_null(normalize_text("client")).alias("query"))
    )
    targets = checkpoint(
        clients.groupBy(normalize_text("name").alias("target"))
        .agg(F.min(F.struct("pos", "client_id", "name")).alias("row"))
        .withColumn("target", empty_to_null("target"))
    ).dropna(subset="target")
    queries = normalized_names.select("query").dropna().distinct()
    unmatched = queries.join(
        targets.selectExpr("target AS query"), "query", "left_anti"
    )
    # Pair each name with itself as an exact match. The join drops names not in the registry.
    exact_candidates = queries.selectExpr("query", "query AS target", "0 AS distance")
    matches = (
        fuzzy_join(unmatched, targets)
        .unionByName(exact_candidates)
        .join(targets, "target")
    )
    best_matches = matches.groupBy("query").agg(
        F.min(F.struct("distance", "row")).alias("best")
    )
    return join_lookup(normalized_names, best_matches, "query", "left").select(
        "client", "best.row.*", "best.distance"
    )
