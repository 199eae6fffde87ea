"""Initial steps shared by both jobs: reporting periods, filters and dimension joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourbook.functions import dates
from hourbook.operators import filters, joins, periods
from hourbook.settings import DEFAULTS, Settings
from hourbook.sources import jdbc
from hourbook.sources.tables import Source, Tables


def _entry_dates(spark: SparkSession, source: Source) -> DataFrame:
    date_keys_df = Tables.open(spark, source).time_entries.select("date_key").distinct()
    return date_keys_df.select(dates.to_date().alias("day")).dropna()


def date_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date key, month key and ISO date string for each distinct entry date."""
    return periods.date_keys(_entry_dates(spark, source))


def current_month_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reporting period of a weekly run on each distinct entry date."""
    return periods.current_month_bounds(_entry_dates(spark, source))


def trailing_month_bounds(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the reporting period of a monthly run on each distinct entry date."""
    return periods.trailing_month_bounds(_entry_dates(spark, source), settings.months)


def filter_date_range(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter time entries to the trailing months."""
    entries_df = Tables.open(spark, source).time_entries
    return filters.filter_date_range(entries_df, settings.trailing_months)


def filter_scenario(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter time entries to the configured scenario for logged work."""
    return filters.filter_scenario(
        Tables.open(spark, source).time_entries, settings.scenario
    )


def filter_staff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the staff who belong to at least one team."""
    tables = Tables.open(spark, source)
    return filters.filter_staff(tables.staff, tables.team_codes)


def filter_status(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the projects with an allowed status."""
    return filters.filter_status(Tables.open(spark, source).projects, settings.statuses)


def filter_project_name(
    spark: SparkSession, source: Source, text: str = "Bolsa de horas"
) -> DataFrame:
    """Return the projects whose name contains `text`, to preview the effect of a client rule."""
    return filters.filter_project_name(Tables.open(spark, source).projects, text)


def filter_client_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Return the projects that satisfy their client's rules."""
    tables = Tables.open(spark, source)
    return filters.filter_client_rules(tables.projects, tables.client_rules)


def join_projects(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join time entries to projects, adding the client and status."""
    tables = Tables.open(spark, source)
    projects_df = tables.projects.select("project_id", "client", "status")
    skewed_keys = joins.find_skewed_keys(tables.time_entries, "project_id")
    return joins.join_projects(tables.time_entries, projects_df, skewed_keys)


def join_staff(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join time entries to staff, adding the staff code."""
    tables = Tables.open(spark, source)
    return joins.join_staff(tables.time_entries, tables.staff)


def parameterized_query(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the joined source rows for both jobs, using SQL with bound period and scenario."""
    tables = Tables.open(spark, source)
    return jdbc.extract_entries(tables, settings.both_periods, settings.scenario)
