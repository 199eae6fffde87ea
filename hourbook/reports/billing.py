"""Billing reports: usage against monthly allowances and prepaid packages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.functions import dates, terms
from hourbook.functions.hours import double, null_to_zero, safe_divide, total
from hourbook.operators import rollups
from hourbook.operators.filters import (
    deduplicate_entries,
    filter_contracted_projects,
    filter_status,
    in_period,
)
from hourbook.operators.joins import join_projects
from hourbook.operators.ordering import running_total_within, running_totals
from hourbook.plans import monthly
from hourbook.settings import DEFAULTS, RUNNING, Period, Settings
from hourbook.sources.scratch import checkpoint, materialize
from hourbook.sources.tables import Source, Tables


def contract_utilization(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each maintenance client's recent hours with its allowance and rank by excess hours."""
    counted_hours = monthly.trailing_hours(Tables.open(spark, source), settings)
    used = null_to_zero("total_hours")
    allowed = F.col("contract_hours") * settings.months
    clients = checkpoint(
        rollups.active_client_attributes(counted_hours)
        .where(terms.is_maintenance() & (F.col("contract_hours") > 0))
        .withColumn("excess_hours", used - allowed)
    )
    tie_counts = clients.groupBy("excess_hours").agg(F.count("*").alias("tied"))
    ranks = running_totals(tie_counts, [F.desc("excess_hours")], reached=F.col("tied"))
    band = (
        F.when(used > allowed, "over")
        .when(used * 2 < allowed, "under")
        .otherwise("within")
    )
    return clients.join(ranks, "excess_hours").select(
        "client",
        double("total_hours", used),
        double("contract_hours"),
        safe_divide(used, allowed).alias("utilization"),
        double("excess_hours"),
        band.alias("band"),
        (F.col("reached") - F.col("tied") + 1).alias("excess_rank"),
    )


def package_burn_down(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each prepaid package's daily balance. `ran_out` flags the first day it is exhausted."""
    tables = Tables.open(spark, source)
    packages = filter_contracted_projects(tables.projects, terms.is_package())
    daily_hours = rollups.aggregate_hours(
        rollups.dated_entries(tables, settings), "project_id", "date_key"
    )
    running_window = Window.partitionBy("project_id").orderBy("date_key")
    is_exhausted = F.col("remaining_hours") <= 0
    return (
        join_projects(daily_hours, packages)
        .withColumn("day_hours", null_to_zero("hours"))
        .withColumn("used_hours", F.sum("day_hours").over(running_window))
        .withColumn("remaining_hours", F.col("contract_hours") - F.col("used_hours"))
        .select(
            "project_id",
            "date_key",
            *map(double, ("day_hours", "used_hours", "remaining_hours")),
            (is_exhausted & (F.count_if(is_exhausted).over(running_window) == 1)).alias(
                "ran_out"
            ),
        )
    )


def package_runout_forecast(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast when each running package with hours left will run out, to allow timely renewal.

    The burn rate covers the trailing months plus the month to date, or the days since the
    package's first entry if that period is shorter. `days_left` is null without recent usage, and
    `runs_out_on` is also null if it would exceed the maximum supported date (year 9999).
    """
    tables = Tables.open(spark, source)
    packages = filter_contracted_projects(
        filter_status(tables.projects, [RUNNING]), terms.is_package()
    )
    lookback = Period(settings.trailing_months.first, settings.yesterday)
    usage = (
        rollups.dated_entries(tables, settings)
        .where(F.col("date_key") <= lookback.last_key)
        .groupBy("project_id")
        .agg(
            total().alias("used"),
            total(where=in_period(lookback)).alias("used_recently"),
            F.min("date_key").alias("date_key"),
        )
    )
    remaining = F.col("contract_hours") - null_to_zero("used")
    recent_usage = null_to_zero("used_recently")
    elapsed_days = F.datediff(
        F.lit(settings.run_date), F.greatest(dates.to_date(), F.lit(lookback.first))
    )
    days_left = F.when(
        recent_usage > 0,
        F.floor(safe_divide(remaining * elapsed_days * 100, recent_usage * 100)),
    )
    valid_offset = F.when(
        days_left <= (date.max - settings.run_date).days, days_left
    ).cast("int")
    return (
        packages.join(usage, "project_id", "left")
        .where(remaining > 0)
        .select(
            "project_id",
            "client",
            double("remaining_hours", remaining),
            safe_divide(recent_usage, elapsed_days).alias("daily_hours"),
            days_left.alias("days_left"),
            F.date_add(F.lit(settings.run_date), valid_offset).alias("runs_out_on"),
        )
    )


def overage_by_staff(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split maintenance hours into covered and overage hours per project, month and staff member.

    Entries consume the allowance in order of date, then entry ID. Daily totals identify the day it
    is exhausted. Earlier days are fully covered and later days are all overage, so only that day's
    entries need sorting.
    """
    tables = Tables.open(spark, source)
    period_keys = ["project_id", "month"]
    allowances = filter_contracted_projects(tables.projects, terms.is_maintenance())
    positive_entries = rollups.dated_entries(tables, settings).where(F.col("hours") > 0)
    deduplicated = deduplicate_entries(
        positive_entries, *period_keys, "date_key", "staff_id", "hours"
    )
    entries = materialize(deduplicated.join(allowances, "project_id", "left_semi"))
    exhaustion_days = materialize(_allowance_exhaustion_days(entries, allowances))
    joined = entries.join(exhaustion_days, period_keys, "left")

    hours = F.col("hours")
    last_day = F.col("last_day")
    on_last_day = F.col("date_key").eqNullSafe(last_day)
    cumulative = running_total_within(
        joined.where(on_last_day), period_keys, ["entry_id"], "hours", "used"
    )
    overage = F.greatest(
        F.least(hours, F.col("used") - F.col("left_that_day")), F.lit(0)
    )
    last_day_entries = cumulative.withColumn("overage", overage).drop("used")
    after_last_day = F.col("date_key") > last_day
    other_entries = joined.where(~on_last_day).withColumn(
        "overage", F.when(after_last_day, hours)
    )
    return (
        other_entries.unionByName(last_day_entries)
        .groupBy("project_id", dates.serial_to_key(), "staff_id")
        .agg(
            double("covered_hours", total() - total("overage")),
            double("overage_hours", total("overage")),
        )
    )


def _allowance_exhaustion_days(entries: DataFrame, allowances: DataFrame) -> DataFrame:
    """Return the day each project first exceeds its monthly allowance and that day's opening balance."""
    daily_hours = join_projects(
        rollups.aggregate_hours(entries, "project_id", "month", "date_key"), allowances
    )
    running_window = Window.partitionBy("project_id", "month").orderBy("date_key")
    opening_balance = (
        F.col("contract_hours") - F.sum("hours").over(running_window) + F.col("hours")
    )
    return (
        daily_hours.withColumn("left_that_day", opening_balance)
        .where(
            (F.col("left_that_day") >= 0) & (F.col("left_that_day") < F.col("hours"))
        )
        .selectExpr("project_id", "month", "date_key AS last_day", "left_that_day")
    )
