"""One-off registry maintenance: initial load, job dry runs and client deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions import ids
from hourbook.operators import progress, registry, rollups, runs
from hourbook.operators.aliases import group_aliases
from hourbook.operators.listing import count_rows, stack
from hourbook.plans import monthly, weekly
from hourbook.settings import DEFAULTS, Settings
from hourbook.sources.schemas import LONG, TEXT, schema
from hourbook.sources.scratch import checkpoint
from hourbook.sources.state import (
    CLIENTS,
    State,
    load_state,
    read_or_initial,
    state_changes,
)
from hourbook.sources.store import Store, Table
from hourbook.sources.tables import Source, Tables

RUN_COUNTS = Table("run_counts", schema(job=TEXT, metric=TEXT, value=LONG))
ID_MAP = Table("client_id_map", schema(old_id=TEXT, new_id=TEXT))


def bootstrap_client_registry(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    location: str | None = None,
) -> DataFrame:
    """Build, write and return the initial registry from the projects table, in name order.

    Raises `FileExistsError` if the location holds a registry that is already in use, since
    reassigning ids would orphan its stored hours.
    """
    tables = Tables.open(spark, source)
    store = Store(spark, location)
    if store.has(CLIENTS) and store.marks.get("bootstrapped_as") != store.version:
        raise FileExistsError(
            f"{store.location} already holds a registry that is in use"
        )
    profile = rollups.profile_clients(tables.projects, settings.statuses)
    new_clients = profile.withColumnRenamed("inferred_type", "client_type")
    with_ids = registry.assign_client_ids(
        new_clients, CLIENTS.empty(spark), ids.strict_number
    )
    clients = registry.new_client_defaults(with_ids, settings.run_date)
    store.commit(CLIENTS.replace(clients), bootstrapped_as=store.version + 1)
    return store.read(CLIENTS).drop("monthly_hours", "extra")


def run_counts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    location: str | None = None,
) -> DataFrame:
    """Write and return each job's dry-run load, update and insert counts. State is unchanged."""
    tables = Tables.open(spark, source)
    store = Store(spark, location)
    clients = read_or_initial(store, CLIENTS, tables)
    activity = weekly.month_activity(tables, settings)
    resolved = checkpoint(progress.resolve_ids(activity, clients, tables.analyst_map))
    unresolved = progress.unresolved_clients(resolved)
    counts = {
        runs.MONTHLY_JOB: monthly.merge_counts(
            monthly.summarize(tables, settings), clients
        ),
        runs.WEEKLY_JOB: count_rows(
            clients_loaded=registry.client_lookup(clients),
            progress_pairs=progress.hours_by_resolved_ids(resolved),
            unknown_clients=unresolved,
            unknown_analysts=progress.unresolved_analysts(resolved),
            clients_added=unresolved.where(F.col("reason") == "unregistered"),
        ),
    }
    metrics = {
        job: df.unpivot([], None, "metric", "value") for job, df in counts.items()
    }
    store.commit(RUN_COUNTS.replace(stack("job", metrics)))
    return store.read(RUN_COUNTS)


def monthly_registry_changes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview the stored registry values that the monthly job would overwrite.

    Returns one row per registry row and changed `field`, with the old and new values as strings.
    """
    tables = Tables.open(spark, source)
    clients = tables.client_registry
    summary = monthly.summarize(tables, settings)
    updates = registry.match_clients_trimmed(registry.net_updates(summary), clients)
    before = registry.join_updates(clients, updates).withColumn(
        "old", F.struct(*registry.UPDATED_COLUMNS)
    )
    field_structs = (
        F.struct(
            F.lit(field).alias("field"),
            F.col("old")[field].cast("string").alias("old_value"),
            F.col(field).cast("string").alias("new_value"),
        )
        for field in registry.UPDATED_COLUMNS
    )
    after = registry.apply_updates(before)
    unpivoted = after.select(
        "pos", "client_id", "name", F.inline(F.array(*field_structs))
    )
    return unpivoted.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def consolidate_registry(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Assign duplicate clients a canonical id, remap their hours and return the merged history.

    Every row keeps its name, so all aliases still resolve. The registry, the history and the
    mapping of retired ids are committed atomically. Reruns are idempotent.
    """
    store = Store(spark, location)
    state = load_state(store, initial=Tables.open(spark, source))
    grouped = checkpoint(state.clients.join(group_aliases(state.clients), "pos"))
    clients = grouped.withColumn("client_id", F.coalesce("main_id", "client_id"))
    is_retired = (F.col("client_id") != "") & (F.col("client_id") != F.col("main_id"))
    id_map = grouped.where(is_retired).select("client_id", "main_id").distinct()
    id_map = id_map.toDF(*ID_MAP.schema.names)
    history = checkpoint(
        state.progress.join(id_map, F.col("client_id") == F.col("old_id"), "left")
        .groupBy(
            "month_key",
            F.coalesce("new_id", "client_id").alias("client_id"),
            "analyst_id",
        )
        .agg(F.sum("hours").alias("hours"), F.count("*").alias("merged_rows"))
    )
    merged_state = State(clients, state.snapshots, history)
    store.commit(*state_changes(store, merged_state), ID_MAP.append(id_map))
    return history
