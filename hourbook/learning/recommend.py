"""Recommend staff who could cover a client, based on the client-staff work history graph.

Label propagation groups staff who serve the same clients into communities (the `circle` column).
A candidate's score increases with their activity and with the number of the client's staff in
their community. Candidates outside those communities rank lower, by activity alone.

Within a community, the best candidates are therefore the most active members who haven't worked
for the client yet. They can be looked up by row number, which gives the exact top N per client
without a cross join of clients and staff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.operators.joins import join_clients, join_lookup
from hourbook.operators.ordering import top_n_per_group, number_rows
from hourbook.operators.rollups import dated_entries
from hourbook.settings import DEFAULTS, Settings
from hourbook.sources.scratch import checkpoint
from hourbook.sources.tables import Source, Tables

LABEL_PROPAGATION_ROUNDS = 2

# Label of the fallback community containing all staff. Detected labels are non-negative.
GLOBAL_COMMUNITY = -1


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each `staff_id` a community (`circle`) from distinct (`client`, `staff_id`) edges.

    In each round, clients take the most frequent label among their staff, then staff take the top
    label among their clients by weighted vote. Clients with one staff member carry no signal and
    get zero weight; clients with very many carry little and are down-weighted.
    """

    def top_label() -> Column:
        return F.max(F.struct("votes", "circle"))["circle"].alias("circle")

    labelled_edges = edges.withColumn(
        "circle", F.shiftrightunsigned(F.xxhash64("staff_id"), 1)
    )
    client_degree = F.sum("votes")
    # Use integer weights so that sums don't depend on aggregation order.
    vote_weight = F.floor(1e6 * (client_degree - 1) / F.pow(client_degree, 1.5)).alias(
        "say"
    )
    for _ in range(LABEL_PROPAGATION_ROUNDS):
        label_votes = labelled_edges.groupBy("client", "circle").agg(
            F.count("*").alias("votes")
        )
        neighbor_labels = join_lookup(
            edges, label_votes.groupBy("client").agg(top_label(), vote_weight), "client"
        )
        label_votes = neighbor_labels.groupBy("staff_id", "circle").agg(
            F.sum("say").alias("votes")
        )
        communities = label_votes.groupBy("staff_id").agg(top_label())
        labelled_edges = join_lookup(edges, communities, "staff_id")
    return communities


def rank_top_candidates(edges: DataFrame, staff: DataFrame, count: int) -> DataFrame:
    """Return the top `count` candidates per client in `edges`, excluding its existing staff.

    Args:
        staff: One row per `staff_id`, with its community (`circle`) and an `activity` in [0, 1).
    """
    memberships = staff.withColumn(
        "circle", F.explode(F.array("circle", F.lit(GLOBAL_COMMUNITY)))
    )
    ranked_staff = number_rows(
        memberships, ["circle", F.desc("activity"), "staff_id"], "seat"
    )
    community_offsets = ranked_staff.groupBy("circle").agg(
        (F.min("seat") - 1).alias("seat")
    )
    assigned = checkpoint(
        edges.join(ranked_staff, "staff_id").select("client", "circle", "seat")
    )
    affinity = assigned.groupBy("client", "circle").agg(F.count("*").alias("known"))

    # Each top candidate is at most `count` rows after the community's offset or an assigned row.
    anchors = assigned.unionByName(
        join_lookup(affinity, community_offsets, "circle").drop("known")
    )
    next_positions = F.explode(F.sequence(F.col("seat") + 1, F.col("seat") + count))
    candidates = (
        anchors.withColumn("seat", next_positions)
        .distinct()
        .join(assigned, assigned.columns, "left_anti")
    )
    activity = F.col("activity")
    score = F.when(F.col("circle") == GLOBAL_COMMUNITY, activity).otherwise(
        1 + F.col("known") * activity
    )
    scored = (
        join_lookup(
            candidates.join(ranked_staff, ["circle", "seat"]),
            affinity,
            ["client", "circle"],
        )
        .groupBy("client", "staff_id")
        .agg(F.max(score).alias("score"))
    )
    top_candidates = top_n_per_group(
        scored, ["client"], [F.desc("score"), "staff_id"], count
    )
    return top_candidates.select("client", "place", "staff_id", "score")


def recommend_staff(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, count: int = 5
) -> DataFrame:
    """Recommend additional staff for each client, using entries from before the trailing months.

    The trailing months are held out to evaluate the recommendations against actual assignments.
    """
    tables = Tables.open(spark, source)
    cutoff = settings.month - settings.months
    is_before_cutoff = F.col("date_key") < settings.trailing_months.first_key
    history = (
        dated_entries(tables, settings)
        .where(is_before_cutoff)
        .dropna(subset="staff_id")
    )
    latest_month = F.max("month").alias("month")
    project_staff = history.groupBy("project_id", "staff_id").agg(latest_month)
    client_staff = join_clients(project_staff, tables.projects)
    edges = checkpoint(client_staff.groupBy("client", "staff_id").agg(latest_month))

    # Activity increases with the number of clients served and decays with months of inactivity.
    breadth = F.count("*") / (F.count("*") + 10)
    activity = breadth / F.pow(cutoff - F.max("month"), 2)
    staff = edges.groupBy("staff_id").agg(activity.alias("activity"))
    return rank_top_candidates(
        edges, checkpoint(staff.join(detect_communities(edges), "staff_id")), count
    )
