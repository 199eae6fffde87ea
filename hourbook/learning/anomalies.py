"""Score timesheet entries for anomalies against each staff member's own baseline.

Scores are surprisal in bits: the negative log2 probability of the observed value for that staff
member. Counts are leave-one-out, so an entry can't inflate its own probability, and staff with
few entries are scored mostly against a firm-wide prior.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.functions import dates
from hourbook.functions.hours import double
from hourbook.operators.filters import deduplicate_entries
from hourbook.operators.joins import (
    find_skewed_keys,
    join_lookup,
    join_projects,
    salt_for_key,
)
from hourbook.operators.rollups import logged_entries
from hourbook.settings import DEFAULTS, Settings
from hourbook.sources.scratch import checkpoint, materialize
from hourbook.sources.tables import Source, Tables

FEATURES = ("size", "day", "delay")
ANOMALY_REASONS = ("size", "project", "day", "delay")

# Weight of the firm-wide prior, as a pseudo-count of a staff member's own entries.
FIRM_PRIOR_WEIGHT = 20

# Sentinel bucket for a missing size, day or delay.
MISSING_BUCKET = 999


def entry_anomaly_scores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the size, project, day and delay of every logged entry that has a `staff_id`.

    `score` is the sum of the four component scores, and `main_reason` names the largest.
    """
    tables = Tables.open(spark, source)
    staff_entries = logged_entries(tables, settings).dropna(subset="staff_id")
    entry_cols = ("staff_id", "project_id", "date_key", "hours")
    entries = materialize(
        _deduplicate_and_partition_by_staff(
            _add_feature_buckets(staff_entries), *entry_cols, *FEATURES
        )
    )
    pair_counts = checkpoint(entries.groupBy("staff_id", "project_id").count())
    profiles = (
        pair_counts.join(
            _project_familiarity(pair_counts, tables.projects),
            ["staff_id", "project_id"],
            "left",
        )
        .join(materialize(build_staff_baselines(entries)), "staff_id")
        .withColumnsRenamed({"staff_id": "person", "project_id": "project"})
    )
    join_condition = F.expr("staff_id = person AND project_id <=> project")
    scores = {
        f"{feature}_score": F.col(f"{feature}_scores")[F.col(feature)]
        for feature in FEATURES
    }
    scores["project_score"] = F.log2(F.col("entries") / F.coalesce("alike", F.lit(1)))
    score_cols = [F.col(f"{reason}_score") for reason in ANOMALY_REASONS]
    reasons = (
        F.when(score == F.greatest(*score_cols), name)
        for score, name in zip(score_cols, ANOMALY_REASONS)
    )
    return (
        entries.join(profiles, join_condition)
        .withColumns(scores)
        .select(
            "entry_id",
            *entry_cols[:-1],
            double("hours"),
            *score_cols,
            sum(score_cols).alias("score"),
            F.coalesce(*reasons).alias("main_reason"),
        )
    )


def build_staff_baselines(entries: DataFrame) -> DataFrame:
    """Return the `entries` count and a bucket-to-surprisal map per feature for each `staff_id`.

    Each feature has fewer than 100 buckets, which bounds the map, window and broadcast sizes.
    """
    count = F.col("count")
    unpivoted = entries.unpivot("staff_id", FEATURES, "trait", "class")
    bucket_counts = checkpoint(unpivoted.groupBy("staff_id", "trait", "class").count())
    firm_prior = (
        bucket_counts.groupBy("trait", "class")
        .agg(F.sum(count).alias("count"))
        .withColumn("share", count / F.sum(count).over(Window.partitionBy("trait")))
        .drop("count")
    )
    smoothed_count = count - 1 + FIRM_PRIOR_WEIGHT * F.col("share")
    surprisal = F.log2((F.col("entries") - 1 + FIRM_PRIOR_WEIGHT) / smoothed_count)

    def build_score_map(feature: str) -> Column:
        map_entry = F.when(F.col("trait") == feature, F.struct("class", surprisal))
        return F.map_from_entries(F.collect_list(map_entry)).alias(f"{feature}_scores")

    return (
        bucket_counts.join(F.broadcast(firm_prior), ["trait", "class"])
        .withColumn(
            "entries", F.sum(count).over(Window.partitionBy("staff_id")) / len(FEATURES)
        )
        .groupBy("staff_id", "entries")
        .agg(*map(build_score_map, FEATURES))
    )


def _deduplicate_and_partition_by_staff(entries: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate entries and co-locate them by staff for compression and local aggregation.

    Skewed `staff_id` keys are salted so that their rows are still spread across many tasks.
    """
    salt_cols = {}
    if skewed_keys := find_skewed_keys(entries, "staff_id"):
        salt_cols["part"] = salt_for_key("staff_id", skewed_keys, "entry_id")
    deduplicated = deduplicate_entries(
        entries.withColumns(salt_cols),
        *columns,
        *salt_cols,
        by=["staff_id", *salt_cols],
    )
    return deduplicated.select("entry_id", *columns).sortWithinPartitions(*columns)


def _log_bucket(value: Column) -> Column:
    """Assign a signed log2 bucket; bucket widths double in both directions away from 0."""
    return F.signum(value) * F.ceil(F.log2(F.abs(value) + 1))


def _add_feature_buckets(entries: DataFrame) -> DataFrame:
    buckets = {
        "size": _log_bucket(F.col("hours").cast("double") * 4),
        "day": F.weekday("worked_on"),
        "delay": _log_bucket(F.datediff(F.to_date("recorded_at"), "worked_on")),
    }
    int_buckets = {feature: bucket.cast("int") for feature, bucket in buckets.items()}
    bucketed = entries.withColumn("worked_on", dates.to_date()).withColumns(int_buckets)
    return bucketed.fillna(MISSING_BUCKET, list(FEATURES))


def _project_familiarity(pair_counts: DataFrame, projects: DataFrame) -> DataFrame:
    """Compute `alike`, a weighted count of similar entries per staff member and project.

    Entries on the project have weight 1; those on the client's other projects have weight 0.5.
    """
    project_counts = checkpoint(
        join_projects(pair_counts, projects.select("project_id", "client"))
    )
    client_counts = project_counts.groupBy("staff_id", "client").agg(
        F.sum("count").alias("for_client")
    )
    weighted_count = (F.col("count") + F.coalesce("for_client", "count")) / 2
    joined = join_lookup(project_counts, client_counts, ["staff_id", "client"], "left")
    return joined.select("staff_id", "project_id", weighted_count.alias("alike"))
