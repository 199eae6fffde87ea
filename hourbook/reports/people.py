"""Workload reports per analyst and staff member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.functions import dates, terms
from hourbook.functions.hours import (
    double,
    null_to_zero,
    safe_divide,
    to_hundredths,
    total,
)
from hourbook.operators import rollups
from hourbook.operators.joins import (
    find_skewed_keys,
    join_clients,
    join_projects,
    join_staff,
    spread,
)
from hourbook.operators.ordering import top_n_per_group
from hourbook.settings import DEFAULTS, Settings
from hourbook.sources.tables import Source, Tables

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def analysts(tables: Tables) -> DataFrame:
    """Return the `staff_id` to `analyst_id` mapping, excluding unmapped staff."""
    return tables.staff.join(tables.analyst_map, "staff_code").select(
        "staff_id", "analyst_id"
    )


def analyst_client_hours(tables: Tables, settings: Settings) -> DataFrame:
    """Sum recent `hours` by analyst and client, keeping only positive totals."""
    entries = rollups.logged_entries(tables, settings, settings.trailing_months)
    analyst_hours = join_staff(
        rollups.aggregate_hours(entries, "project_id", "staff_id"), analysts(tables)
    )
    client_hours = join_clients(analyst_hours, tables.projects)
    return (
        rollups.roll_up_totals(client_hours, "analyst_id", "client")
        .where(F.col("hours") > 0)
        .drop("entries")
    )


def analyst_monthly_load(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each analyst's monthly hours by project type, with client and active-day counts."""
    tables = Tables.open(spark, source)
    staff_hours = (
        rollups.dated_entries(tables, settings)
        .groupBy("project_id", "staff_id", "month")
        .agg(F.sum("hours").alias("hours"), F.bit_or(dates.day_bit()).alias("days"))
    )
    projects = tables.projects.select(
        "project_id", "client", terms.inferred_type().alias("type")
    )
    hours_by_type = (
        double(f"{client_type}_hours", total(where=F.col("type") == client_type))
        for client_type in terms.CLIENT_TYPES
    )
    skewed_keys = find_skewed_keys(tables.time_entries, "project_id")
    client_hours = join_projects(
        join_staff(staff_hours, analysts(tables)), projects, skewed_keys
    )
    # Nearly every row is a distinct client within its group, so map-side aggregation saves nothing.
    return (
        spread(
            client_hours.withColumn("month_key", dates.serial_to_key()),
            "analyst_id",
            "month_key",
        )
        .groupBy("analyst_id", "month_key")
        .agg(
            double("hours", total()),
            *hours_by_type,
            F.count_distinct("client").alias("client_count"),
            F.bit_count(F.bit_or("days")).cast("bigint").alias("active_days"),
        )
    )


def top_clients_per_analyst(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, count: int = 3
) -> DataFrame:
    """Return each analyst's top clients by recent hours, with their share of the analyst's total."""
    client_hours = analyst_client_hours(Tables.open(spark, source), settings)
    analyst_totals = client_hours.groupBy("analyst_id").agg(total().alias("whole"))
    return (
        top_n_per_group(
            client_hours, ["analyst_id"], [F.desc("hours"), "client"], count
        )
        .join(analyst_totals, "analyst_id")
        .withColumn("share", safe_divide("hours", "whole"))
        .select("analyst_id", "place", "client", double("hours"), "share")
    )


def _load_staff_entries(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    """Load logged entries that have a staff ID as `staff_id`, `day` and `hundredths` of an hour."""
    entries = rollups.dated_entries(Tables.open(spark, source), settings).dropna(
        subset="staff_id"
    )
    return entries.select(
        "staff_id",
        dates.to_date().alias("day"),
        null_to_zero(to_hundredths()).alias("hundredths"),
    )


def _daily_totals_by_staff(entries: DataFrame) -> DataFrame:
    """Sum `hundredths` for each `staff_id` and `day` with entries, partitioned by `staff_id`.

    Totals are pivoted to one row per week for the shuffle, so the staff ID and date repeat less
    often. Partitioning raw entries by `staff_id` would cause skew, sending all of a high-volume
    staff member's entries to one task.
    """
    weekday_aggs = (
        F.sum(F.when(F.weekday("day") == index, F.col("hundredths"))).alias(name)
        for index, name in enumerate(WEEKDAYS)
    )
    weekly_totals = entries.groupBy(
        "staff_id", F.trunc("day", "week").alias("monday")
    ).agg(*weekday_aggs)
    exploded_days = F.posexplode(F.array(*WEEKDAYS)).alias("weekday", "hundredths")
    return (
        spread(weekly_totals, "staff_id")
        .select("staff_id", "monday", exploded_days)
        .dropna(subset="hundredths")
        .select("staff_id", F.date_add("monday", "weekday").alias("day"), "hundredths")
    )


def staff_peak_load(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    days: int = 28,
    heavy_hours: int = 180,
) -> DataFrame:
    """Return each staff member's peak rolling load and how many days it exceeded `heavy_hours`."""
    daily_totals = _daily_totals_by_staff(_load_staff_entries(spark, source, settings))
    rolling_window = (
        Window.partitionBy("staff_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    load = F.col("load")
    return (
        daily_totals.withColumn("load", F.sum("hundredths").over(rolling_window))
        .groupBy("staff_id")
        .agg(
            (F.max(load) / 100).alias("peak_hours"),
            dates.to_date_key(F.min_by("day", F.struct(-load, "day"))).alias(
                "peak_end_key"
            ),
            F.count_if(load > heavy_hours * 100).alias("heavy_days"),
        )
    )


def staff_week_sheet(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot hours by weekday for each staff member and ISO week. Days without entries are null."""
    hundredths = F.col("hundredths")
    weekday_aggs = (
        (F.sum(F.when(F.weekday("day") == index, hundredths)) / 100).alias(name)
        for index, name in enumerate(WEEKDAYS)
    )
    return (
        _load_staff_entries(spark, source, settings)
        .groupBy("staff_id", F.trunc("day", "week").alias("monday"))
        .agg(*weekday_aggs, (F.sum(hundredths) / 100).alias("hours"))
        .select(
            "staff_id",
            F.extract(F.lit("YEAROFWEEK"), "monday").alias("iso_year"),
            F.weekofyear("monday").alias("iso_week"),
            *WEEKDAYS,
            "hours",
        )
    )
