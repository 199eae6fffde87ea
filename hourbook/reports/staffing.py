"""Staffing reports: group staff by shared clients and balance next month's workload."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.hours import safe_divide, total
from hourbook.operators import rollups
from hourbook.operators.components import label_components
from hourbook.operators.joins import join_lookup
from hourbook.settings import DEFAULTS, Settings
from hourbook.sources.scratch import checkpoint
from hourbook.sources.tables import Source, Tables

# Monthly hours for one full-time staff member.
CAPACITY = 160

# Checkpoint interval. Iterations within one query plan reuse shuffles of the staff-client pairs,
# but a long plan is slow to optimize.
ITERATIONS_PER_PLAN = 2


def _staff_client_hours(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    tables = Tables.open(spark, source)
    entries = rollups.logged_entries(tables, settings, settings.trailing_months)
    pair_hours = rollups.client_hours(
        entries.dropna(subset="staff_id"), tables.projects, "staff_id"
    )
    return pair_hours.select("staff_id", "client", "hours")


def staffing_groups(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    min_share: Decimal = Decimal("0.25"),
) -> DataFrame:
    """Find connected components of staff linked by clients with at least `min_share` of their hours.

    Each staff member is linked to the lowest `staff_id` of each such client, which avoids
    generating all pairwise edges.
    """
    pair_hours = checkpoint(_staff_client_hours(spark, source, settings))
    staff_totals = pair_hours.groupBy("staff_id").agg(total().alias("whole"))
    meets_min_share = (F.col("hours") > 0) & (
        F.col("hours") >= F.col("whole") * min_share
    )
    qualifying_pairs = checkpoint(
        join_lookup(pair_hours, staff_totals, "staff_id").where(meets_min_share)
    )
    representatives = qualifying_pairs.groupBy("client").agg(
        F.min("staff_id").alias("first_id")
    )
    edges = join_lookup(qualifying_pairs, representatives, "client").select(
        "staff_id", "first_id"
    )
    client_counts = representatives.groupBy(F.col("first_id").alias("staff_id")).agg(
        F.count("*").alias("clients")
    )
    members = checkpoint(
        label_components(
            staff_totals.join(client_counts, "staff_id", "left"), "staff_id", edges
        )
    )
    groups = members.groupBy("component").agg(
        F.min("staff_id").alias("group_id"),
        F.count("*").alias("staff_count"),
        total("clients").alias("client_count"),
    )
    return join_lookup(members, groups, "component").drop(
        "component", "whole", "clients"
    )


def balance_next_month_hours(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    capacity: float = CAPACITY,
    iterations: int = 10,
) -> DataFrame:
    """Redistribute each client's average monthly hours among its existing staff to balance loads.

    Uses iterative proportional fitting: scale every staff member to `capacity`, then every client
    back to its demand, and repeat. Planned hours always equal current hours times a staff factor
    and a client factor, so only those factors are carried between iterations.
    """
    if iterations < 1:
        raise ValueError("fitting needs at least one iteration")
    pair_hours = _staff_client_hours(spark, source, settings).where(F.col("hours") > 0)
    current_hours = F.col("current_hours")
    monthly_average = safe_divide("hours", F.lit(settings.months)).alias(
        "current_hours"
    )
    pairs = checkpoint(pair_hours.select("staff_id", "client", monthly_average))

    def compute_scale_factors(df: DataFrame, key: str, target: Column) -> DataFrame:
        return df.groupBy(key).agg(
            (target / F.sum(current_hours * F.col("factor"))).alias("factor")
        )

    scaled_pairs = pairs.withColumn("factor", F.lit(1.0))
    for remaining_iterations in reversed(range(iterations)):
        staff_factors = compute_scale_factors(scaled_pairs, "staff_id", F.lit(capacity))
        if remaining_iterations % ITERATIONS_PER_PLAN == 0:
            staff_factors = checkpoint(staff_factors)
        client_factors = compute_scale_factors(
            join_lookup(pairs, staff_factors, "staff_id"),
            "client",
            F.sum(current_hours),
        )
        scaled_pairs = join_lookup(pairs, client_factors, "client")
    planned_hours = current_hours * F.col("person_factor") * F.col("factor")
    return scaled_pairs.join(
        staff_factors.toDF("staff_id", "person_factor"), "staff_id"
    ).select(
        "staff_id", "client", "current_hours", planned_hours.alias("planned_hours")
    )
