"""Client registry audits: malformed ids, stale rows, duplicates and conflicts between jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions import dates, ids
from hourbook.functions.hours import null_to_zero
from hourbook.functions.text import empty_to_null
from hourbook.operators import aliases, registry, rollups
from hourbook.operators.documents import explode_clients
from hourbook.operators.filters import filter_named_clients
from hourbook.operators.joins import join_clients, join_lookup
from hourbook.plans import monthly
from hourbook.settings import DEFAULTS, Settings, to_date_key
from hourbook.sources.tables import Source, Tables


def _distinct_client_names(tables: Tables) -> DataFrame:
    return filter_named_clients(tables.projects).select("client").distinct()


def client_id_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report how each job parses every client id, how many rows share it, and the next ids."""
    clients = Tables.open(spark, source).client_registry

    def next_id(rule: ids.IdRule) -> Column:
        max_number = registry.max_client_number(clients, rule)
        return max_number.select(ids.increment_id(F.col("max_number"))).scalar()

    id_counts = clients.groupBy("client_id").agg(F.count("*").alias("id_rows"))
    return join_lookup(clients, id_counts, "client_id", "left").select(
        "pos",
        "client_id",
        ids.strict_number().alias("strict_number"),
        ids.lenient_number().alias("lenient_number"),
        null_to_zero("id_rows").alias("id_rows"),
        next_id(ids.strict_number).alias("next_monthly_id"),
        next_id(ids.lenient_number).alias("next_weekly_id"),
    )


def classification_conflicts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find clients whose type or contract hours differ between the monthly and weekly jobs.

    The monthly job considers only projects with recent hours; the weekly job considers them all.
    """
    tables = Tables.open(spark, source)
    monthly_profiles = monthly.summarize(tables, settings).selectExpr(
        "client", "inferred_type AS monthly_type", "contract_hours AS monthly_contract"
    )
    weekly_profiles = rollups.profile_clients(
        tables.projects, settings.statuses
    ).selectExpr(
        "client", "inferred_type AS weekly_type", "contract_hours AS weekly_contract"
    )
    types_differ = F.col("monthly_type") != F.col("weekly_type")
    contracts_differ = ~F.col("monthly_contract").eqNullSafe(F.col("weekly_contract"))
    conflict = (
        F.when(~contracts_differ, "type")
        .when(~types_differ, "contract")
        .otherwise("both")
    )
    return (
        monthly_profiles.join(weekly_profiles, "client")
        .where(types_differ | contracts_differ)
        .select(
            "client",
            "monthly_type",
            "weekly_type",
            "monthly_contract",
            "weekly_contract",
        )
        .withColumn("conflict", conflict)
    )


def stale_registry_clients(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find registry rows that still have an average but are no longer updated by the monthly job.

    The reason is 'shadowed' if an earlier row has the same name, and otherwise 'inactive'.
    """
    tables = Tables.open(spark, source)
    clients = tables.client_registry
    name_key = registry.match_name("client")
    active = (
        monthly.trailing_hours(tables, settings)
        .groupBy(name_key)
        .agg(F.lit(True).alias("active"))
    )
    is_before_run = F.col("date_key") < to_date_key(settings.run_date)
    past_entries = rollups.dated_entries(tables, settings).where(is_before_run)
    max_date_key = F.max("date_key").alias("date_key")
    latest_per_project = past_entries.groupBy("project_id").agg(max_date_key)
    last_logged = (
        join_clients(latest_per_project, tables.projects)
        .groupBy(name_key)
        .agg(max_date_key)
    )
    activity_by_name = (
        registry.first_client_per_name(clients)
        .selectExpr("match_name", "pos AS first_pos")
        .join(active, "match_name", "left")
        .join(last_logged, "match_name", "left")
    )
    with_hours = clients.where((F.col("avg_hours") > 0) | (F.col("monthly_hours") > 0))
    is_shadowed = F.col("pos") > F.col("first_pos")
    is_inactive = F.isnull("active")
    reason = F.when(is_shadowed, "shadowed").otherwise("inactive").alias("reason")
    return (
        join_lookup(
            with_hours.select("*", registry.match_name("name")),
            activity_by_name,
            "match_name",
        )
        .where(is_shadowed | is_inactive)
        .select(
            "pos", "client_id", "name", reason, dates.to_date().alias("last_logged")
        )
    )


def registry_match_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find client names whose monthly registry match differs from the weekly match, if any."""
    tables = Tables.open(spark, source)
    monthly_lookup = registry.first_client_per_name(tables.client_registry).selectExpr(
        "match_name", "pos AS monthly_pos", "client_id AS monthly_id"
    )
    weekly_lookup = registry.client_lookup(tables.client_registry).selectExpr(
        "client", "pos AS weekly_pos", "client_id AS weekly_id"
    )
    names = _distinct_client_names(tables).join(weekly_lookup, "client", "left")
    return (
        join_lookup(
            names.select("*", registry.match_name("client")),
            monthly_lookup,
            "match_name",
        )
        .where(~F.col("monthly_pos").eqNullSafe(F.col("weekly_pos")))
        .select("client", "monthly_pos", "monthly_id", "weekly_pos", "weekly_id")
    )


def suggest_registry_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Fuzzy-match each unregistered name to the closest registered client."""
    tables = Tables.open(spark, source)
    unregistered = registry.except_registered(
        _distinct_client_names(tables), tables.client_registry
    )
    return aliases.match_closest_client(unregistered, tables.client_registry)


def client_alias_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each registry row to a group of rows that refer to the same client."""
    return aliases.group_aliases(Tables.open(spark, source).client_registry)
