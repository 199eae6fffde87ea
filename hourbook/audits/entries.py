"""Time entry audits: duplicate submissions, excessive daily hours, gaps and audit sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.functions import dates
from hourbook.functions.hours import double, null_to_zero, total
from hourbook.operators.filters import deduplicate_entries
from hourbook.operators.joins import join_clients, spread
from hourbook.operators.ordering import top_n_per_group, with_previous
from hourbook.operators.rollups import dated_entries, logged_entries, aggregate_hours
from hourbook.plans.landing import HOURS_IN_A_DAY
from hourbook.settings import DEFAULTS, Period, Settings
from hourbook.sources.scratch import checkpoint, materialize
from hourbook.sources.tables import Source, Tables


def double_submissions(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    max_gap_seconds: int = 300,
) -> DataFrame:
    """Find entries that duplicate the preceding entry under a new id, inflating the hours.

    Almost all entries are unique on staff, project, date and hours. A single aggregation finds
    the duplicate keys, so only those entries need to be sorted.
    """
    dedup_keys = ["staff_id", "project_id", "date_key", "hours"]
    logged = logged_entries(Tables.open(spark, source), settings)
    entries = logged.dropna(subset=[*dedup_keys, "recorded_at"])
    groups = entries.groupBy(*dedup_keys).agg(
        (F.min("entry_id") < F.max("entry_id")).alias("repeated")
    )
    duplicates = materialize(groups.where("repeated").select(*dedup_keys))
    # Without the checkpoint, the join would share a stage with the `distinct` and not be split.
    candidates = deduplicate_entries(
        checkpoint(entries.join(duplicates, dedup_keys, "left_semi"))
    )
    order_cols = ["recorded_at", "entry_id"]
    gap = (F.col("recorded_at") - F.col("previous.recorded_at")).cast("decimal(20,6)")
    return (
        with_previous(candidates, dedup_keys, order=order_cols, columns=order_cols)
        .where(gap <= max_gap_seconds)
        .select(
            "entry_id",
            F.col("previous.entry_id").alias("previous_entry_id"),
            "staff_id",
            "project_id",
            "date_key",
            double("hours"),
            double("gap_seconds", gap),
        )
    )


def overbooked_staff_days(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    long_day_hours: int = 12,
) -> DataFrame:
    """Find days on which a staff member exceeded `long_day_hours`, with the largest entry's id."""
    day_keys = ["staff_id", "date_key"]
    entries = dated_entries(Tables.open(spark, source), settings).dropna(
        subset="staff_id"
    )
    over_threshold = aggregate_hours(entries, *day_keys).where(
        F.col("hours") > long_day_hours
    )
    long_days = materialize(over_threshold.select(*day_keys))
    largest_first = F.struct(-null_to_zero("hours"), "entry_id")
    severity = F.when(F.col("hours") > HOURS_IN_A_DAY, "impossible").otherwise("long")
    return (
        entries.join(long_days, day_keys, "left_semi")
        .groupBy("staff_id", dates.to_date().alias("work_date"))
        .agg(
            double("hours", total()),
            F.count("*").alias("entries"),
            F.count_distinct("project_id").alias("project_count"),
            F.min_by("entry_id", largest_first).alias("largest_entry_id"),
        )
        .withColumn("severity", severity)
    )


def missing_timesheet_spans(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gaps of working days with no entries between each person's first and last logged day.

    Weekend entries don't split a gap, so they matter only as the first or last logged day.
    """
    history_period = Period(settings.history_start, settings.yesterday)
    entries = dated_entries(Tables.open(spark, source), settings, history_period)
    by_staff_month = entries.dropna(subset="staff_id").groupBy("staff_id", "month")
    # Shuffle days as monthly bitmasks, and explode them only after partitioning by staff_id.
    day_masks = spread(
        by_staff_month.agg(F.bit_or(dates.day_bit()).alias("days")), "staff_id"
    )
    staff_window = Window.partitionBy("staff_id").orderBy("day")
    day, previous_day = F.col("day"), F.col("before")
    is_boundary = (
        F.lag("day").over(staff_window).isNull()
        | F.lead("day").over(staff_window).isNull()
    )
    return (
        day_masks.withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .where(F.getbit("days", F.col("offset") + 1) == 1)
        .select("staff_id", F.date_add(dates.serial_to_date(), "offset").alias("day"))
        .withColumn("matters", dates.is_working_day(day) | is_boundary)
        .where("matters")
        .withColumn("before", F.lag("day").over(staff_window))
        .select(
            "staff_id",
            dates.next_working_day(previous_day).alias("first_day"),
            dates.next_working_day(day, step=-1).alias("last_day"),
            dates.working_days_between(previous_day, day).alias("working_days"),
        )
        .where(F.col("working_days") > 0)
    )


def audit_sample(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    size: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Sample each client's recent entries uniformly for a manual review of billed hours.

    The entries with the lowest id hashes are selected, so the sample is deterministic. Only the
    top `size` per project are joined. `weight` is the number of entries a sampled row represents.
    """
    tables = Tables.open(spark, source)
    recent = logged_entries(tables, settings, settings.trailing_months).dropna(
        subset="project_id"
    )
    entries = deduplicate_entries(recent, "project_id", "hours")
    hash_order = [F.xxhash64("entry_id", F.lit(seed)), "entry_id"]
    candidates = join_clients(
        top_n_per_group(entries, ["project_id"], hash_order, size), tables.projects
    )
    populations = (
        join_clients(aggregate_hours(entries, "project_id"), tables.projects)
        .groupBy("client")
        .agg(F.sum("entries").alias("population"))
    )
    weight = F.col("population") / F.least("population", F.lit(size))
    return (
        top_n_per_group(candidates, ["client"], hash_order, size, "draw")
        .join(populations, "client")
        .select(
            "client",
            "draw",
            "entry_id",
            double("hours"),
            "population",
            weight.alias("weight"),
        )
    )
