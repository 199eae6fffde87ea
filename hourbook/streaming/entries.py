"""Streaming jobs that land time entries and match planned entries to logged entries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions import dates
from hourbook.functions.hours import double, total
from hourbook.operators.filters import deduplicate_entries, filter_scenario
from hourbook.plans import landing
from hourbook.settings import DEFAULTS, PLANNED, Settings
from hourbook.sources.schemas import DOUBLE, INPUTS, INT, LONG, schema
from hourbook.sources.store import Change, Store, Table
from hourbook.sources.tables import Source, Tables
from hourbook.sources.upsert import get_affected_partitions
from hourbook.streaming.runner import Feed, StreamJob, replay_feed

# Maximum delay between recording a planned entry and recording a matching logged entry.
MATCH_WINDOW = timedelta(days=60)

PLAN_MATCHES = Table(
    "plan_matches",
    schema(
        plan_entry_id=LONG, log_entry_id=LONG, planned_hours=DOUBLE, logged_hours=DOUBLE
    ),
)

# Planned and logged entries received so far. Entries with invalid dates go to partition month=0.
MATCHABLE_ENTRIES = Table(
    "matchable_entries",
    schema(
        **{field.name: field.dataType for field in INPUTS["time_entries"]}, month=INT
    ),
    split_by="month",
    sort_by="scenario",
)


def landing_job(feed: Feed, store: Store) -> StreamJob:
    """Build a job that deduplicates entries and appends them by month or to quarantine.

    Duplicates are dropped however far apart they arrive.
    """

    def process_batch(batch_df: DataFrame) -> list[Change]:
        validated_df = batch_df.withColumn(
            "verdict", landing.bad_date().otherwise(landing.ACCEPTED)
        )
        return landing.route_entries(validated_df, Table.append)

    entries_df = feed.read(store.spark, "time_entries").dropDuplicates(["entry_id"])
    return StreamJob("landing", feed, entries_df, store, process_batch, stateful=True)


def stream_land_entries(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Land the time entry stream and summarize the written rows by month and scenario."""
    store = Store(spark, location)
    landing_job(
        replay_feed(Tables.open(spark, source), "time_entries", store), store
    ).catch_up()
    return (
        landing.read_landed_entries(store)
        .groupBy("month_key", "scenario")
        .agg(
            F.count("*").alias("entries"),
            double("hours", total()),
            F.min("entry_id").alias("first_entry_id"),
            F.max("entry_id").alias("last_entry_id"),
        )
    )


def plan_matching_job(feed: Feed, store: Store, settings: Settings) -> StreamJob:
    """Build a job that joins planned to logged entries on staff member, project and date.

    The logged entry must be recorded within `MATCH_WINDOW` after the planned entry, but either side
    may arrive first. A match is appended in the micro-batch in which its second entry arrives.

    Previous entries are kept in a table, and each batch scans only the affected month partitions.
    Operator state would require several lookups and writes per entry. Each batch is written to the
    table first and joined from those files, so planned and logged entries can be read separately.
    """
    if "plan_matching" in store.marks and not store.has(MATCHABLE_ENTRIES):
        raise ValueError(
            f"{store.location} lacks the entries matched so far; use a new location"
        )
    join_keys = ["staff_id", "project_id", "date_key"]
    match_keys = ["plan_entry_id", "log_entry_id"]
    entries_df = (
        feed.read(store.spark, "time_entries")
        .dropna(subset=[*join_keys, "recorded_at"])
        .where(F.col("scenario").isin(PLANNED, settings.scenario))
        .withColumn(
            "month",
            F.when(dates.is_valid_date_key(), dates.month_number()).otherwise(0),
        )
    )

    def find_matches(plan_source_df: DataFrame, log_source_df: DataFrame) -> DataFrame:
        columns = ("hours", "recorded_at", *join_keys)
        plans_df = deduplicate_entries(
            filter_scenario(plan_source_df, PLANNED), *columns, by=join_keys
        )
        plans_df = plans_df.toDF(
            "plan_entry_id", "planned_hours", "planned_at", *join_keys
        )
        logs_df = filter_scenario(log_source_df, settings.scenario).select(
            "entry_id", *columns
        )
        logs_df = logs_df.toDF("log_entry_id", "logged_hours", "logged_at", *join_keys)
        delay = F.col("logged_at") - F.col("planned_at")
        return plans_df.join(logs_df, join_keys).where(
            delay.between(F.lit(timedelta()), F.lit(MATCH_WINDOW))
        )

    def process_batch(batch_df: DataFrame) -> list[Change]:
        staged_change = store.write_ahead(MATCHABLE_ENTRIES.append(batch_df))
        new_df = staged_change.rows
        prior_df = store.read(MATCHABLE_ENTRIES, staged_change.parts)
        # Late logged entries span many partitions, but prior ones can only match new planned entries.
        planned_months = get_affected_partitions(
            MATCHABLE_ENTRIES, filter_scenario(new_df, PLANNED)
        )
        candidates_df = prior_df.where(F.col("month").isin(planned_months))
        matches_df = find_matches(new_df.unionByName(prior_df), new_df).union(
            find_matches(new_df, candidates_df)
        )
        # Few logged entries have a match, so it is cheaper to deduplicate them after the join.
        deduplicated_df = matches_df.select(*PLAN_MATCHES.schema.names).distinct()
        new_matches_df = deduplicated_df.join(
            store.read(PLAN_MATCHES).hint("merge"), match_keys, "left_anti"
        )
        return [PLAN_MATCHES.append(new_matches_df), staged_change]

    return StreamJob("plan_matching", feed, entries_df, store, process_batch)


def stream_plan_matching(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    location: str | None = None,
) -> DataFrame:
    """Join the streams of planned and logged entries and return the stored matches."""
    store = Store(spark, location)
    feed = replay_feed(Tables.open(spark, source), "time_entries", store, bounded=False)
    plan_matching_job(feed, store, settings).catch_up()
    return store.read(PLAN_MATCHES)
