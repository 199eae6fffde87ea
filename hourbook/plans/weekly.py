"""Weekly job: snapshot the month's hours per client and analyst, and register new clients."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.hours import double
from hourbook.operators import progress, registry, rollups
from hourbook.operators.listing import count_rows, list_state
from hourbook.settings import DEFAULTS, Settings
from hourbook.sources.schemas import DOUBLE, TEXT, schema
from hourbook.sources.scratch import checkpoint
from hourbook.sources.state import (
    CLIENTS,
    PROGRESS,
    State,
    load_state,
    read_or_initial,
    state_changes,
)
from hourbook.sources.store import Store, Table
from hourbook.sources.tables import Source, Tables

log = logging.getLogger(__name__)

# Detail tables for the latest run. They can be too large to log, so they are saved with the state.
NEW_CLIENTS = Table(
    "new_clients",
    schema(client_id=TEXT, name=TEXT, client_type=TEXT, contract_hours=DOUBLE),
)
UNKNOWN_ANALYSTS = Table(
    "unknown_analysts", schema(client=TEXT, staff_code=TEXT, hours=DOUBLE)
)


@dataclass(frozen=True)
class WeeklyReport:
    """Row counts for a weekly run. See the `NEW_CLIENTS` and `UNKNOWN_ANALYSTS` tables for details."""

    month_key: str
    pairs: int
    new_clients: int
    unknown_analysts: int

    def __str__(self) -> str:
        return (
            f"{self.month_key}: {self.pairs} pairs of client and analyst, "
            f"{self.new_clients} new clients (table {NEW_CLIENTS.name}), "
            f"{self.unknown_analysts} pairs without an analyst id (table {UNKNOWN_ANALYSTS.name})"
        )


@dataclass(frozen=True, eq=False)
class WeeklyOutcome:
    """The uncommitted result of one weekly run.

    Attributes:
        state: The state after the run.
        resolved: The month's activity, with IDs resolved against the pre-run registry.
        new_clients: The rows that the run appended to the registry.
    """

    state: State
    resolved: DataFrame
    new_clients: DataFrame


def month_hours(
    tables: Tables, settings: Settings, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate counted hours by project and staff member for the run's full calendar month."""
    entries = rollups.logged_entries(tables, settings, settings.current_month)
    return rollups.counted_hours(entries, tables, settings, per=group_cols)


def month_activity(
    tables: Tables, settings: Settings, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the month's counted hours by client name and staff code."""
    return rollups.hours_by_client_staff(
        month_hours(tables, settings, group_cols), group_cols
    )


def resolved_activity(tables: Tables, settings: Settings) -> DataFrame:
    """Return the month's activity with IDs looked up in the client registry and analyst map."""
    activity = month_activity(tables, settings)
    return progress.resolve_ids(activity, tables.client_registry, tables.analyst_map)


def advance(
    state: State, activity: DataFrame, tables: Tables, settings: Settings
) -> WeeklyOutcome:
    """Apply one weekly run to `state`.

    The snapshot and the new clients are both derived from the pre-run registry, so a new client's
    hours first appear in the following run.
    """
    resolved = checkpoint(
        progress.resolve_ids(activity, state.clients, tables.analyst_map)
    )
    new_clients = registry.build_new_client_rows(
        resolved, state.clients, tables.projects, settings
    )
    updated_state = replace(
        state, clients=registry.append_clients(state.clients, new_clients)
    )
    pair_hours = progress.hours_by_resolved_ids(resolved)
    return WeeklyOutcome(
        progress.replace_month_snapshot(updated_state, pair_hours, settings),
        resolved,
        new_clients,
    )


def run_weekly(tables: Tables, settings: Settings, store: Store) -> WeeklyReport:
    """Overwrite the month's snapshot and append new clients in one atomic commit.

    A failed run raises and leaves the store unchanged.
    """
    state = load_state(store, initial=tables)
    outcome = advance(state, month_activity(tables, settings), tables, settings)
    store.commit(
        *state_changes(store, outcome.state, months=[settings.month_key]),
        NEW_CLIENTS.replace(outcome.new_clients),
        UNKNOWN_ANALYSTS.replace(progress.unresolved_analysts(outcome.resolved)),
    )
    counts = count_rows(
        pairs=store.read(PROGRESS, [settings.month_key]),
        new_clients=store.read(NEW_CLIENTS),
        unknown_analysts=store.read(UNKNOWN_ANALYSTS),
    )
    report = WeeklyReport(settings.month_key, *counts.first())
    log.info("Weekly refresh saved to %s. %s", store.location, report)
    return report


def weekly_refresh(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    location: str | None = None,
) -> DataFrame:
    """Run the weekly job and return the saved state as client, snapshot and progress records."""
    store = Store(spark, location)
    run_weekly(Tables.open(spark, source), settings, store)
    return list_state(load_state(store))


def weekly_refresh_settled(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    location: str | None = None,
) -> DataFrame:
    """Run the weekly job to convergence, so that a closed month includes new clients' hours.

    The first run registers every active client name, so the second adds no clients and a third
    would be a no-op. Two runs over a single scan of the entries therefore always converge.
    Returns the month's saved client-analyst pairs; `recovered` flags those the first run omitted.
    """
    tables = Tables.open(spark, source)
    store = Store(spark, location)
    state = load_state(store, initial=tables)
    first_run = advance(state, month_activity(tables, settings), tables, settings)
    activity = first_run.resolved.drop("client_id", "registered")
    resolved = progress.resolve_client_ids(activity, first_run.state.clients)
    pair_hours = progress.hours_by_resolved_ids(resolved)
    final_state = progress.replace_month_snapshot(first_run.state, pair_hours, settings)
    store.commit(*state_changes(store, final_state, months=[settings.month_key]))
    recovered_clients = first_run.new_clients.select(
        "client_id", F.lit(True).alias("recovered")
    )
    return (
        store.read(PROGRESS, [settings.month_key])
        .join(recovered_clients, "client_id", "left")
        .fillna({"recovered": False})
        .select("client_id", "analyst_id", "hours", "recovered")
    )


def register_new_clients(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    location: str | None = None,
) -> DataFrame:
    """Append the clients first seen this month and return the saved registry."""
    tables = Tables.open(spark, source)
    store = Store(spark, location)
    clients = read_or_initial(store, CLIENTS, tables)
    activity = month_activity(tables, settings)
    new_clients = registry.build_new_client_rows(
        activity, clients, tables.projects, settings
    )
    store.commit(CLIENTS.replace(registry.append_clients(clients, new_clients)))
    return store.read(CLIENTS)


def month_progress(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """The current month's hours for each registered client and known analyst."""
    pair_hours = progress.hours_by_resolved_ids(
        resolved_activity(Tables.open(spark, source), settings)
    )
    keyed_hours = progress.progress_keys(pair_hours)
    return keyed_hours.select(
        "client_id", "analyst_id", "progress_key", double("hours")
    )


def unknown_clients(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return this month's clients without a usable ID, and their hours omitted from the snapshot."""
    tables = Tables.open(spark, source)
    clients = rollups.roll_up_totals(month_hours(tables, settings), "client")
    return progress.unresolved_clients(
        progress.resolve_client_ids(clients, tables.client_registry)
    )


def unknown_analysts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return team members with no analyst ID, whose hours for known clients are dropped this month."""
    return progress.unresolved_analysts(
        resolved_activity(Tables.open(spark, source), settings)
    )


def client_contract_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the contract and type that the weekly job would register for each client."""
    return rollups.profile_clients(
        Tables.open(spark, source).projects, settings.statuses
    )
