"""Ingest raw time entries into a clean table partitioned by month, quarantining invalid rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions import dates
from hourbook.functions.hours import double, total
from hourbook.operators.filters import deduplicate_entries
from hourbook.sources.schemas import TEXT, TIME_ENTRIES, extend_schema
from hourbook.sources.scratch import materialize
from hourbook.sources.store import Change, Store, Table
from hourbook.sources.tables import Source, Tables

ACCEPTED = "accepted"
HOURS_IN_A_DAY = 24

CLEAN_ENTRIES = Table(
    "clean_entries", extend_schema(TIME_ENTRIES, month_key=TEXT), split_by="month_key"
)
QUARANTINE = Table(
    "quarantine", extend_schema(TIME_ENTRIES, month_key=TEXT, verdict=TEXT)
)


def bad_date() -> Column:
    """Flag invalid dates. This check always comes first, as such rows have no month partition."""
    return F.when(~dates.is_valid_date_key(), "bad_date")


def validate_entries(
    entries: DataFrame, projects: DataFrame, staff: DataFrame
) -> DataFrame:
    """Add a `verdict` column with each entry's first failed check, or 'accepted'.

    Entries are joined to the orphaned foreign keys rather than the full dimension tables, because
    those keys are usually few enough for Spark to broadcast.
    """

    def find_orphan_keys(key: str, dimension: DataFrame) -> DataFrame:
        orphan_keys = entries.select(key).distinct().join(dimension, key, "left_anti")
        return materialize(orphan_keys.withColumn(f"unknown_{key}", F.lit(True)))

    verdict = (
        bad_date()
        .when(F.isnull("staff_id") | F.col("unknown_staff_id"), "no_staff")
        .when(F.isnull("project_id") | F.col("unknown_project_id"), "no_project")
        .when(F.abs("hours") <= HOURS_IN_A_DAY, ACCEPTED)
        .otherwise("bad_hours")
    )
    return (
        entries.join(find_orphan_keys("staff_id", staff), "staff_id", "left")
        .join(find_orphan_keys("project_id", projects), "project_id", "left")
        .select(*entries.columns, verdict.alias("verdict"))
    )


def route_entries(
    validated: DataFrame, write: Callable[[Table, DataFrame], Change]
) -> list[Change]:
    """Route accepted entries to the clean table and rejected entries to quarantine.

    `write` sets the write mode: either `Table.replace` or `Table.append`.
    """
    entries = validated.withColumn(
        "month_key", F.when(dates.is_valid_date_key(), dates.month_key())
    )
    is_accepted = F.col("verdict") == ACCEPTED
    return [
        write(CLEAN_ENTRIES, entries.where(is_accepted)),
        write(QUARANTINE, entries.where(~is_accepted)),
    ]


def read_landed_entries(store: Store) -> DataFrame:
    """Return the union of clean and quarantined entries, each with its verdict."""
    clean = store.read(CLEAN_ENTRIES).withColumn("verdict", F.lit(ACCEPTED))
    return clean.unionByName(store.read(QUARANTINE))


def land_time_entries(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Ingest each entry exactly once and return a summary of written rows by verdict and month.

    Both tables are overwritten in a single commit, so a retry after a failure adds no duplicates.
    """
    tables = Tables.open(spark, source)
    store = Store(spark, location)
    validated = validate_entries(tables.time_entries, tables.projects, tables.staff)
    store.commit(*route_entries(deduplicate_entries(validated), Table.replace))
    return (
        read_landed_entries(store)
        .groupBy("verdict", "month_key")
        .agg(
            F.count("*").alias("entries"),
            double("hours", total()),
            F.max("entry_id").alias("last_entry_id"),
        )
    )
