"""Reconcile job totals with recorded hours: periods, filters, client rules and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions import dates
from hourbook.functions.hours import double, null_to_zero, total
from hourbook.operators import filters, runs
from hourbook.operators.periods import (
    current_month_bounds,
    date_keys,
    trailing_month_bounds,
)
from hourbook.operators.rollups import roll_up_totals, logged_entries, aggregate_hours
from hourbook.settings import DEFAULTS, Settings
from hourbook.sources.tables import Source, Tables


def date_periods(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each distinct entry date key with the period bounds for a run on that date."""
    entries = Tables.open(spark, source).time_entries
    totals_by_key = aggregate_hours(entries, F.col("date_key").alias("raw_key"))
    days = totals_by_key.withColumn("day", dates.to_date("raw_key"))
    periods = date_keys(
        trailing_month_bounds(current_month_bounds(days), settings.months)
    )
    bounds = ("month_start", "month_end", "trailing_start", "trailing_end")
    return periods.select(
        F.col("raw_key").alias("date_key"),
        "entries",
        F.col("day").isNotNull().alias("is_real"),
        "iso_date",
        "month_key",
        *(dates.to_date_key(bound).alias(bound) for bound in bounds),
    )


def _add_membership_flag(
    df: DataFrame, subset: DataFrame, join_key: str, flag: str
) -> DataFrame:
    """Add a boolean column marking the rows in `subset`, which must be unique on `join_key`."""
    flags = subset.select(join_key, F.lit(True).alias(flag))
    return df.join(flags, join_key, "left").fillna({flag: False})


def entry_filter_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the entries and hours dropped by each monthly job filter, and those that remain.

    Each entry is attributed to the first filter it fails, so the rows sum to the table totals.
    """
    tables = Tables.open(spark, source)
    in_period = filters.in_period(settings.trailing_months)
    is_logged = F.col("scenario") == settings.scenario
    # Entries failing the period or scenario filter need no join; null keys reduce them to few rows.
    keys = (
        F.when(in_period & is_logged, F.col(key)).alias(key)
        for key in ("project_id", "staff_id")
    )
    totals = aggregate_hours(
        tables.time_entries, in_period.alias("timely"), is_logged.alias("logged"), *keys
    )
    allowed_projects = filters.filter_client_rules(tables.projects, tables.client_rules)
    team_staff = filters.filter_staff(tables.staff, tables.team_codes)
    projects = _add_membership_flag(
        tables.projects, allowed_projects, "project_id", "passes_rules"
    )
    staff = _add_membership_flag(tables.staff, team_staff, "staff_id", "on_team")
    checks = {
        "period": F.col("timely"),
        "scenario": F.col("logged"),
        "no_project": F.col("passes_rules").isNotNull(),
        "no_staff": F.col("on_team").isNotNull(),
        "team": F.col("on_team"),
        "status": F.col("status").isin(*settings.statuses),
        "no_client": F.col("client").isNotNull(),
        "client_rule": F.col("passes_rules"),
        "counted": F.lit(False),
    }
    stage = F.coalesce(
        *(F.when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )
    joined = totals.join(projects, "project_id", "left").join(staff, "staff_id", "left")
    steps = spark.tvf.posexplode(F.lit(list(checks))).toDF("index", "stage")
    return steps.join(
        roll_up_totals(joined, stage.alias("stage")), "stage", "left"
    ).select(
        (F.col("index") + 1).alias("step"),
        "stage",
        null_to_zero("entries").alias("entries"),
        double("hours", null_to_zero("hours")),
    )


def client_rule_impact(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the project counts and trailing-period hours kept and dropped by each client's rules.

    Rules that keep nothing are too strict, and rules that drop nothing have no effect.
    """
    tables = Tables.open(spark, source)
    rules = tables.client_rules
    eligible = filters.filter_status(tables.projects, settings.statuses)
    hours = aggregate_hours(
        logged_entries(tables, settings, settings.trailing_months), "project_id"
    )
    is_kept = F.col("kept")
    impact = (
        _add_membership_flag(
            eligible, filters.filter_client_rules(eligible, rules), "project_id", "kept"
        )
        .join(hours, "project_id", "left")
        .groupBy("client")
        .agg(
            F.count_if(is_kept).alias("projects_kept"),
            F.count_if(~is_kept).alias("projects_dropped"),
            double("hours_kept", total(where=is_kept)),
            double("hours_dropped", total(where=~is_kept)),
        )
    )
    rule_counts = (
        rules.distinct().groupBy("client").agg(F.count("*").alias("rule_count"))
    )
    return rule_counts.join(impact, "client", "left").fillna(0)


def late_hours_by_run(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each run's period hours into on-time and late (recorded after the run started)."""
    tables = Tables.open(spark, source)
    periods = runs.run_periods(tables.job_runs, settings.months)
    calendar = runs.Calendar(periods)
    is_late = runs.recorded_after("started_at")
    last_late_date = F.to_date(F.max(F.when(is_late, F.col("last"))))
    totals = (
        calendar.narrow(logged_entries(tables, settings))
        .groupBy(runs.period_key(), runs.first_start(periods), "staff_id")
        .agg(
            F.sum("hours").alias("hours"),
            F.count("*").alias("entries"),
            F.max("recorded_at").alias("last"),
        )
    )
    metrics = (
        calendar.join(totals)
        .groupBy("run_id")
        .agg(
            double("seen_hours", total(where=~is_late)),
            double("late_hours", total(where=is_late)),
            total("entries", where=is_late).alias("late_entries"),
            F.count_distinct(F.when(is_late, F.col("staff_id"))).alias("late_staff"),
            F.datediff(last_late_date, F.to_date(F.max("started_at"))).alias(
                "days_to_complete"
            ),
        )
    )
    run_details = periods.select("run_id", "job", "period_start", "period_end")
    return run_details.join(metrics, "run_id", "left").fillna(0)
