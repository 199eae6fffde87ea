"""Streaming aggregations of hours: monthly progress, trailing averages and contract alerts.

Progress and averages need no operator state because the target table holds the running totals. Each
micro-batch is aggregated before the dimension joins, then upserted into the affected month
partitions. Dimensions are fixed when a job starts; restart it to pick up changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions import dates, terms
from hourbook.functions.hours import double, safe_divide, total
from hourbook.operators import filters, progress, rollups
from hourbook.operators.joins import join_projects, join_staff
from hourbook.settings import DEFAULTS, Settings
from hourbook.sources.schemas import DOUBLE, INT, LONG, TEXT, TOTAL_HOURS, schema
from hourbook.sources.scratch import checkpoint, materialize
from hourbook.sources.store import Change, Store, Table
from hourbook.sources.tables import Source, Tables
from hourbook.sources.upsert import get_affected_partitions, upsert
from hourbook.streaming.runner import Feed, StreamJob, replay_feed

# Alert thresholds, as percentages of a project's monthly contract hours.
THRESHOLDS = (80, 100)

# Spark does not split skewed keys in stateful streams, so the project join key is salted.
SALT_BUCKETS = 32

LIVE_PROGRESS = Table(
    "live_progress",
    schema(
        month_key=TEXT, client_id=TEXT, analyst_id=TEXT, hours=TOTAL_HOURS, entries=LONG
    ),
    split_by="month_key",
)
LIVE_AVERAGES = Table(
    "live_averages",
    schema(client=TEXT, run_month=INT, total_hours=TOTAL_HOURS, average=DOUBLE),
    split_by="run_month",
)
ALERTS = Table(
    "contract_alerts",
    schema(
        project_id=LONG,
        month_key=TEXT,
        threshold=INT,
        client=TEXT,
        contract_hours=DOUBLE,
    ),
    split_by="month_key",
)


def _dated_entries(feed: Feed, tables: Tables, settings: Settings) -> DataFrame:
    streaming_tables = tables.replacing(
        time_entries=feed.read(tables.spark, "time_entries")
    )
    return rollups.dated_entries(streaming_tables, settings)


def progress_job(
    feed: Feed, store: Store, tables: Tables, settings: Settings
) -> StreamJob:
    """Build a job that maintains total hours by month, client id and analyst id."""
    # Spark only splits a skewed client key if the rule and registry joins run in separate stages.
    projects_df = checkpoint(
        rollups.counted_projects(tables, settings).select("project_id", "client")
    )
    team_staff_df = filters.filter_staff(tables.staff, tables.team_codes)
    clients_df = progress.resolve_client_ids(projects_df, tables.client_registry)
    analysts_df = progress.resolve_analyst_ids(team_staff_df, tables.analyst_map)
    client_ids_df = materialize(clients_df.select("project_id", "client_id").dropna())
    analyst_ids_df = materialize(analysts_df.select("staff_id", "analyst_id").dropna())
    group_keys = ["month_key", "client_id", "analyst_id"]

    def merge_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return rollups.roll_up_totals(existing_df.unionByName(updates_df), *group_keys)

    def process_batch(batch_df: DataFrame) -> list[Change]:
        totals_df = rollups.aggregate_hours(batch_df, "project_id", "staff_id", "month")
        resolved_df = join_projects(
            join_staff(totals_df, analyst_ids_df), client_ids_df
        )
        updates_df = resolved_df.withColumn("month_key", dates.serial_to_key())
        return [
            upsert(
                store,
                LIVE_PROGRESS,
                updates_df.select(*LIVE_PROGRESS.schema.names),
                merge_totals,
            )
        ]

    return StreamJob(
        "progress", feed, _dated_entries(feed, tables, settings), store, process_batch
    )


def stream_month_progress(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    location: str | None = None,
) -> DataFrame:
    """Aggregate the time entry stream into monthly progress and return the stored table."""
    tables = Tables.open(spark, source)
    store = Store(spark, location)
    progress_job(
        replay_feed(tables, "time_entries", store), store, tables, settings
    ).catch_up()
    return store.read(LIVE_PROGRESS).withColumn("hours", double("hours"))


def averages_job(
    feed: Feed, store: Store, tables: Tables, settings: Settings
) -> StreamJob:
    """Build a job that updates each client's trailing average for every affected `run_month`."""

    def merge_averages(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        combined_df = existing_df.drop("average").unionByName(updates_df)
        totals_df = combined_df.groupBy("client", "run_month").agg(
            total("total_hours").alias("total_hours")
        )
        return totals_df.withColumn(
            "average", safe_divide("total_hours", F.lit(settings.months))
        )

    def process_batch(batch_df: DataFrame) -> list[Change]:
        affected_months = F.sequence(
            F.col("month") + 1, F.col("month") + settings.months
        )
        updates_df = (
            rollups.client_hours(batch_df, tables.projects, "month")
            .withColumn("month", F.explode(affected_months))
            .withColumn("run_month", dates.serial_to_number())
            .selectExpr("client", "run_month", "hours AS total_hours")
        )
        return [upsert(store, LIVE_AVERAGES, updates_df, merge_averages)]

    return StreamJob(
        "averages", feed, _dated_entries(feed, tables, settings), store, process_batch
    )


def stream_trailing_averages(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    location: str | None = None,
) -> DataFrame:
    """Aggregate the time entry stream into trailing averages and return the stored table."""
    tables = Tables.open(spark, source)
    store = Store(spark, location)
    averages_job(
        replay_feed(tables, "time_entries", store), store, tables, settings
    ).catch_up()
    return store.read(LIVE_AVERAGES).withColumn("total_hours", double("total_hours"))


def alerts_job(
    feed: Feed, store: Store, tables: Tables, settings: Settings
) -> StreamJob:
    """Build a job that appends an alert when a maintenance project's monthly hours reach a threshold.

    Only entries of projects with contract hours are kept in operator state. A project that gains
    contract hours later is counted from the next restart.
    """
    contracts_df = materialize(
        filters.filter_contracted_projects(tables.projects, terms.is_maintenance())
    )
    salt_col = F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))).alias("salt")
    # These keys and the stored alerts are tiny on disk, so Spark would broadcast millions of rows.
    salted_keys_df = contracts_df.select("project_id", salt_col).hint("merge")

    def process_batch(batch_df: DataFrame) -> list[Change]:
        triggered_df = (
            join_projects(batch_df, contracts_df)
            .withColumn("threshold", F.explode(F.lit(list(THRESHOLDS))))
            .where(F.col("hours") * 100 >= F.col("contract_hours") * F.col("threshold"))
        )
        existing_df = store.read(
            ALERTS, get_affected_partitions(ALERTS, batch_df)
        ).hint("merge")
        alert_keys = ["project_id", "month_key", "threshold"]
        return [ALERTS.append(triggered_df.join(existing_df, alert_keys, "left_anti"))]

    totals_df = (
        _dated_entries(feed, tables, settings)
        .where(F.col("project_id").isNotNull() & (F.col("hours") > 0))
        .withColumn("salt", F.pmod(F.hash("entry_id"), F.lit(SALT_BUCKETS)))
        .join(salted_keys_df, ["project_id", "salt"], "left_semi")
        .dropDuplicates(["entry_id"])
        .groupBy("project_id", dates.month_key())
        .agg(F.sum("hours").alias("hours"))
    )
    return StreamJob(
        "alerts",
        feed,
        totals_df,
        store,
        process_batch,
        output_mode="update",
        stateful=True,
    )


def stream_contract_alerts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    location: str | None = None,
) -> DataFrame:
    """Check the time entry stream against monthly contract hours and return the stored alerts."""
    tables = Tables.open(spark, source)
    store = Store(spark, location)
    alerts_job(
        replay_feed(tables, "time_entries", store), store, tables, settings
    ).catch_up()
    return store.read(ALERTS)
