"""Weekly job steps: aggregate hours, build the month's snapshot and identify new clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourbook.functions import ids
from hourbook.functions.hours import double
from hourbook.operators import filters, progress, registry, rollups, runs
from hourbook.operators.listing import stack
from hourbook.plans import weekly
from hourbook.settings import DEFAULTS, Settings
from hourbook.sources.state import State
from hourbook.sources.tables import Source, Tables


def hours_by_client_staff(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the month's eligible hours by client name and staff code."""
    activity_df = weekly.month_activity(Tables.open(spark, source), settings)
    return activity_df.select("client", "staff_code", double("hours"))


def client_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Build the client lookup table, keeping the last registry row for each exact name."""
    return registry.client_lookup(Tables.open(spark, source).client_registry)


def resolve_client_ids(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the client id to the month's hours, keeping unmatched rows."""
    registry_df = Tables.open(spark, source).client_registry
    return progress.resolve_client_ids(
        hours_by_client_staff(spark, source, settings), registry_df
    )


def resolve_analyst_ids(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the analyst id for each staff code to the month's hours, keeping unmatched rows."""
    analysts_df = Tables.open(spark, source).analyst_map
    return progress.resolve_analyst_ids(
        hours_by_client_staff(spark, source, settings), analysts_df
    )


def hours_by_resolved_ids(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate hours and entry counts by client and analyst id, for rows that have both ids."""
    resolved_df = weekly.resolved_activity(Tables.open(spark, source), settings)
    return progress.hours_by_resolved_ids(resolved_df).withColumn(
        "hours", double("hours")
    )


def replace_month_snapshot(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the progress rows for all months after replacing the current month's snapshot."""
    state = State.of(Tables.open(spark, source))
    hours_df = hours_by_resolved_ids(spark, source, settings)
    return progress.replace_month_snapshot(state, hours_df, settings).progress


def progress_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored progress rows with the keys used for them in state documents."""
    return progress.progress_keys(Tables.open(spark, source).stored_progress)


def except_registered(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the month's clients that have no exact name match in the registry."""
    names_df = (
        hours_by_client_staff(spark, source, settings).select("client").distinct()
    )
    return registry.except_registered(
        names_df, Tables.open(spark, source).client_registry
    )


def projects_of_clients(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all projects of the month's unregistered clients."""
    projects_df = Tables.open(spark, source).projects
    return registry.projects_of_clients(
        projects_df, except_registered(spark, source, settings)
    )


def contract_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the max contract hours, kind and modality of each new client's eligible projects."""
    projects_df = projects_of_clients(spark, source, settings)
    eligible_df = filters.filter_status(projects_df, settings.statuses)
    return rollups.contract_profile(eligible_df).withColumn(
        "contract_hours", double("contract_hours")
    )


def enrich_new_clients(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the client type and contract that each new client would be registered with."""
    profile_df = weekly.client_contract_profile(spark, source, settings)
    return registry.enrich_new_clients(
        except_registered(spark, source, settings), profile_df
    )


def id_numbers_lenient(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the number from each client id using the weekly job's lenient rule."""
    registry_df = Tables.open(spark, source).client_registry
    return registry_df.select(
        "pos", "client_id", ids.lenient_number().alias("id_number")
    )


def max_client_number(spark: SparkSession, source: Source) -> DataFrame:
    """Return the maximum client id number and next registry position, as computed by each job."""
    registry_df = Tables.open(spark, source).client_registry
    parsers = {runs.MONTHLY_JOB: ids.strict_number, runs.WEEKLY_JOB: ids.lenient_number}
    return stack(
        "job",
        {job: registry.max_client_number(registry_df, parsers[job]) for job in parsers},
    )
