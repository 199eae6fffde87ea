"""Intermediate steps of the monthly job, from aggregating hours to merging the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions import ids
from hourbook.functions.hours import double
from hourbook.operators import registry, rollups
from hourbook.plans import monthly
from hourbook.settings import DEFAULTS, Settings
from hourbook.sources.schemas import CLIENT_REGISTRY
from hourbook.sources.tables import Source, Tables


def hours_by_client(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each client's total eligible hours over the trailing months."""
    hours_df = monthly.trailing_hours(Tables.open(spark, source), settings)
    return rollups.hours_by_client(hours_df).select("client", double("total_hours"))


def active_client_attributes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each client's hours and the max contract hours, kind and modality of its projects."""
    hours_df = monthly.trailing_hours(Tables.open(spark, source), settings)
    double_cols = {name: double(name) for name in ("total_hours", "contract_hours")}
    return rollups.active_client_attributes(hours_df).withColumns(double_cols)


def normalize_aggregates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each client's hours and contract terms, with nulls normalized for the registry."""
    return rollups.normalize_aggregates(
        active_client_attributes(spark, source, settings)
    )


def normalize_text(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's client, kind and modality, normalized for comparison."""
    projects_df = Tables.open(spark, source).projects
    normalized_df = rollups.normalize_text(
        projects_df, names=["client"], labels=["kind", "modality"]
    )
    return normalized_df.select("project_id", "client", "kind", "modality")


def classify_clients(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each client's inferred type, with the kind and modality it is derived from."""
    classified_df = rollups.classify_clients(
        normalize_aggregates(spark, source, settings)
    )
    return classified_df.select("client", "kind", "modality", "inferred_type")


def monthly_average(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each client's rounded monthly average, with the total it is derived from."""
    totals_df = normalize_aggregates(spark, source, settings).select(
        "client", "total_hours"
    )
    return rollups.monthly_average(totals_df, settings.months)


def preview_clients(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sample of clients shown in the job's report."""
    return monthly.sample_clients(
        monthly.summarize(Tables.open(spark, source), settings)
    )


def first_client_per_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return the registry rows the job can update: the first row for each trimmed name."""
    return registry.first_client_per_name(Tables.open(spark, source).client_registry)


def match_clients_trimmed(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each active client's matching registry position, or null if unmatched."""
    tables = Tables.open(spark, source)
    names_df = monthly.summarize(tables, settings).select(
        "client", registry.match_name("client")
    )
    return registry.match_clients_trimmed(names_df, tables.client_registry)


def _matched_rows(tables: Tables, settings: Settings) -> DataFrame:
    clients_df = tables.client_registry
    return registry.join_updates(clients_df, _matched_updates(tables, settings)).dropna(
        subset="match_name"
    )


def _matched_updates(tables: Tables, settings: Settings) -> DataFrame:
    updates_df = registry.net_updates(monthly.summarize(tables, settings))
    return registry.match_clients_trimmed(updates_df, tables.client_registry)


def route_average(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return `avg_hours` and `monthly_hours` for each matched row, with the new average applied."""
    updated_df = registry.route_average(
        _matched_rows(Tables.open(spark, source), settings)
    )
    return updated_df.select("pos", "avg_hours", "monthly_hours")


def update_client_type(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the client type of each matched row after the update."""
    updated_df = registry.update_client_type(
        _matched_rows(Tables.open(spark, source), settings)
    )
    return updated_df.select("pos", "client_type")


def update_contract_hours(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the contract hours of each matched row after the update."""
    updated_df = registry.update_contract_hours(
        _matched_rows(Tables.open(spark, source), settings)
    )
    return updated_df.select("pos", "contract_hours")


def id_numbers_strict(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number that the monthly job parses from each client ID."""
    clients_df = Tables.open(spark, source).client_registry
    return clients_df.select("pos", "client_id", ids.strict_number().alias("id_number"))


def assign_client_ids(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the position and ID of each client that the job would append."""
    tables = Tables.open(spark, source)
    new_clients_df = (
        _matched_updates(tables, settings).where(F.isnull("pos")).select("client")
    )
    return registry.assign_client_ids(
        new_clients_df, tables.client_registry, ids.strict_number
    )


def new_client_defaults(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the new client rows with default values, before any updates are applied."""
    new_clients_df = assign_client_ids(spark, source, settings)
    return registry.new_client_defaults(new_clients_df, settings.run_date).select(
        *CLIENT_REGISTRY.names
    )


def append_clients(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the registry with the rows from `new_client_defaults` appended."""
    clients_df = Tables.open(spark, source).client_registry
    return registry.append_clients(
        clients_df, new_client_defaults(spark, source, settings)
    )


def merge_client_registry(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the merged registry that the job would save."""
    tables = Tables.open(spark, source)
    summary_df = monthly.summarize(tables, settings)
    return registry.merge_client_registry(
        tables.client_registry, summary_df, settings.run_date
    )
