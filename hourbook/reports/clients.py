"""Client reports: rankings, totals by normalized name, and comparisons with plan and history."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.functions import dates
from hourbook.functions.hours import double, null_to_zero, safe_divide, total
from hourbook.functions.text import normalize_text
from hourbook.operators import filters, rollups, runs
from hourbook.operators.joins import join_projects
from hourbook.operators.ordering import running_totals
from hourbook.settings import DEFAULTS, PLANNED, Period, Settings
from hourbook.sources.scratch import checkpoint
from hourbook.sources.tables import Source, Tables

# A client gets the first tier whose threshold exceeds the cumulative share of higher-ranked clients.
TIER_A, TIER_B = Decimal("0.80"), Decimal("0.95")

# Maximum relative deviation from the monthly average for a projection to count as on track.
PACE_MARGIN = Decimal("0.2")


def client_abc_ranking(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank clients by recent hours, with their cumulative share and ABC tier."""
    tables = Tables.open(spark, source)
    entries = rollups.logged_entries(tables, settings, settings.trailing_months)
    hours = F.col("hours")
    grand_total = F.col("whole")
    clients = rollups.client_hours(entries, tables.projects).where(hours > 0)
    ranked = running_totals(
        clients, [hours.desc(), "client"], place=F.lit(1), reached=hours
    )
    preceding_hours = F.col("reached") - hours
    tier = (
        F.when(preceding_hours < grand_total * TIER_A, "A")
        .when(preceding_hours < grand_total * TIER_B, "B")
        .otherwise("C")
    )
    return ranked.withColumn("whole", ranked.agg(F.sum(hours)).scalar()).select(
        "client",
        double("hours"),
        "place",
        safe_divide(hours, grand_total).alias("share"),
        safe_divide("reached", grand_total).alias("cumulative_share"),
        tier.alias("tier"),
    )


def folded_client_hours(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum recent hours per client, ignoring case, accents and whitespace in names and labels.

    Entries are pre-aggregated by project and raw spelling to avoid normalizing every entry.
    """
    tables = Tables.open(spark, source)
    recent_entries = filters.filter_date_range(
        tables.time_entries, settings.trailing_months
    )
    projects = filters.filter_named_clients(tables.projects)
    label_totals = rollups.roll_up_totals(
        join_projects(
            rollups.aggregate_hours(recent_entries, "project_id", "scenario"), projects
        ),
        "client",
        "scenario",
        "status",
    )
    matches_scenario = normalize_text("scenario") == normalize_text(
        F.lit(settings.scenario)
    )
    matches_status = normalize_text("status").isin(
        [normalize_text(F.lit(status)) for status in settings.statuses]
    )
    spelling_totals = rollups.roll_up_totals(
        checkpoint(label_totals).where(matches_scenario & matches_status), "client"
    )
    return spelling_totals.groupBy(normalize_text("client").alias("folded_name")).agg(
        double("total_hours", total()),
        F.count("*").alias("spellings"),
        F.min_by("client", F.struct(-F.col("hours"), "client")).alias("main_spelling"),
    )


def month_pace(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project each client's month from elapsed business days and compare it with its average.

    There is no projection, and therefore no pace, until the month's first business day has ended.
    """
    tables = Tables.open(spark, source)
    month = settings.current_month
    elapsed_days = int(np.busday_count(month.first, settings.run_date))
    business_days = int(np.busday_count(month.first, month.last + timedelta(days=1)))
    lookback = Period(settings.trailing_months.first, settings.yesterday)
    is_current = F.col("month") == settings.month
    entries = rollups.dated_entries(tables, settings, lookback)
    clients = rollups.split_client_hours(
        entries, tables.projects, past=~is_current, current=is_current
    )

    # Cross-multiply instead of dividing to keep the comparison exact.
    scaled_projection = F.col("current") * (business_days * settings.months)
    scaled_baseline = F.col("past") * elapsed_days
    pace = (
        F.when(F.col("past") <= 0, "no_history")
        .when(scaled_projection > scaled_baseline * (1 + PACE_MARGIN), "ahead")
        .when(scaled_projection < scaled_baseline * (1 - PACE_MARGIN), "behind")
        .when(F.lit(elapsed_days > 0), "on_track")
    )
    return clients.fillna(0).select(
        "client",
        safe_divide("past", F.lit(settings.months)).alias("usual_hours"),
        double("month_hours", F.col("current")),
        safe_divide(F.col("current") * business_days, F.lit(elapsed_days)).alias(
            "projected_hours"
        ),
        pace.alias("pace"),
    )


def plan_versus_logged(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare planned and logged hours per client and month, keeping rows with only one of them."""
    tables = Tables.open(spark, source)
    scenario = F.col("scenario")
    is_planned_or_logged = scenario.isin(PLANNED, settings.scenario)
    entries = rollups.with_month(tables.time_entries.where(is_planned_or_logged))
    monthly_totals = rollups.split_client_hours(
        entries,
        tables.projects,
        "month",
        plan=scenario == PLANNED,
        log=scenario != PLANNED,
    )
    planned = null_to_zero("plan")
    logged = null_to_zero("log")
    coverage = (
        F.when(F.isnull("log"), "plan_only")
        .when(F.isnull("plan"), "logged_only")
        .otherwise("both")
    )
    return monthly_totals.select(
        "client",
        dates.serial_to_key(),
        double("planned_hours", planned),
        double("logged_hours", logged),
        double("gap_hours", logged - planned),
        F.when(planned > 0, safe_divide(logged, planned)).alias("attainment"),
        coverage.alias("coverage"),
    )


def weekly_progress_curve(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each client's monthly hours as of each weekly run, and the delta from the prior run.

    The weekly job overwrites its snapshot, so this history is not otherwise available.
    """
    tables = Tables.open(spark, source)
    periods = runs.run_periods(tables.job_runs, settings.months)
    weekly_runs = periods.where(F.col("job") == runs.WEEKLY_JOB)
    month_window = Window.partitionBy("period_start").orderBy("started_at", "run_id")
    previous_start = F.lag("started_at").over(month_window)
    calendar = runs.Calendar(weekly_runs.withColumn("previous_start", previous_start))
    entries = calendar.narrow(rollups.logged_entries(tables, settings))
    project_hours = rollups.aggregate_hours(
        entries, runs.period_key(), runs.first_start(weekly_runs), "project_id"
    )
    visible_hours = calendar.join(project_hours).where(
        ~runs.recorded_after("started_at")
    )
    is_new = F.isnull("previous_start") | runs.recorded_after("previous_start")
    run_totals = rollups.split_client_hours(
        visible_hours,
        tables.projects,
        "run_id",
        "period_start",
        seen=F.lit(True),
        new=is_new,
    )
    return run_totals.select(
        "run_id",
        "client",
        dates.month_key("period_start"),
        double("hours", F.col("seen")),
        double("added_hours", null_to_zero("new")),
    )
