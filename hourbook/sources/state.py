"""Firm-wide state that the monthly and weekly jobs persist between runs."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.sources import schemas
from hourbook.sources.store import Change, Store, Table
from hourbook.sources.tables import Tables

CLIENTS = Table("client_registry", schemas.CLIENT_REGISTRY)
SNAPSHOTS = Table("month_snapshots", schemas.MONTH_SNAPSHOTS)
PROGRESS = Table("stored_progress", schemas.STORED_PROGRESS, split_by="month_key")


@dataclass(frozen=True, eq=False)
class State:
    """The ordered client registry, the monthly snapshots, and their hours per client and analyst.

    Snapshots are a separate table because a month can be saved without any hours.
    """

    clients: DataFrame
    snapshots: DataFrame
    progress: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> State:
        """Build the state from the input tables."""
        return cls(
            tables.client_registry, tables.month_snapshots, tables.stored_progress
        )


def read_or_initial(store: Store, table: Table, initial: Tables | None) -> DataFrame:
    """Read a stored table, falling back to the input table of the same name if never committed."""
    if initial is None or store.has(table):
        return store.read(table)
    return getattr(initial, table.name)


def load_state(store: Store, initial: Tables | None = None) -> State:
    """Load the persisted state. A new store starts from `initial` if given, otherwise empty."""
    clients_df, snapshots_df, progress_df = (
        read_or_initial(store, table, initial)
        for table in (CLIENTS, SNAPSHOTS, PROGRESS)
    )
    # Spark reads an empty partition value back as null, but the month key itself is never null.
    return State(clients_df, snapshots_df, progress_df.fillna({"month_key": ""}))


def with_saved_state(tables: Tables, store: Store) -> Tables:
    """Return the input tables with their state tables read from the store, for audits and reports."""
    state = load_state(store, initial=tables)
    return tables.replacing(
        client_registry=state.clients,
        month_snapshots=state.snapshots,
        stored_progress=state.progress,
    )


def state_changes(
    store: Store, state: State, months: Collection[str] | None = None
) -> list[Change]:
    """Return the changes to commit in order to persist the full state.

    If given, `months` must list every month whose hours differ from the stored ones. Only those
    partitions are overwritten; the files of all other months are kept.
    """
    changes = [CLIENTS.replace(state.clients), SNAPSHOTS.replace(state.snapshots)]
    if months is None or not store.has(PROGRESS):
        changes.append(PROGRESS.replace(state.progress))
    elif months:
        changed_df = state.progress.where(F.col("month_key").isin(*months))
        changes.append(PROGRESS.replace_parts(changed_df, months))
    return changes
