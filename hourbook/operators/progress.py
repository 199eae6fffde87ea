"""Build monthly snapshots by resolving client names and staff codes to client and analyst ids."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions import ids
from hourbook.functions.hours import double
from hourbook.functions.text import empty_to_null
from hourbook.operators.joins import join_lookup
from hourbook.operators.registry import client_lookup
from hourbook.operators.rollups import roll_up_totals
from hourbook.settings import Settings
from hourbook.sources.state import State


def resolve_client_ids(
    df: DataFrame, clients: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Add `client_id` and a `registered` flag by matching `client` to exact registry names.

    The id is null if the last registry row with that name has none; earlier rows are ignored.
    """
    join_keys = [*per, "client"]
    lookup = client_lookup(clients, per).select(
        *join_keys,
        empty_to_null("client_id").alias("client_id"),
        F.lit(True).alias("registered"),
    )
    return join_lookup(df, lookup, join_keys, "left").fillna({"registered": False})


def resolve_analyst_ids(df: DataFrame, analyst_map: DataFrame) -> DataFrame:
    """Add the `analyst_id` for each `staff_code`; null if it is unmapped."""
    analysts = analyst_map.select(
        "staff_code", empty_to_null("analyst_id").alias("analyst_id")
    )
    return df.join(analysts, "staff_code", "left")


def resolve_ids(
    df: DataFrame, clients: DataFrame, analyst_map: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Add both ids using `resolve_client_ids` and `resolve_analyst_ids`."""
    return resolve_analyst_ids(resolve_client_ids(df, clients, per), analyst_map)


def hours_by_resolved_ids(resolved: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum hours by client id and analyst id, combining names or codes that share an id."""
    id_cols = ["client_id", "analyst_id"]
    return roll_up_totals(resolved.dropna(subset=id_cols), *per, *id_cols)


def unresolved_clients(resolved: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return clients excluded from the snapshot, with the `reason`: 'unregistered' or 'no_id'."""
    reason = (
        F.when(F.col("registered"), "no_id").otherwise("unregistered").alias("reason")
    )
    excluded = roll_up_totals(
        resolved.where(F.col("client_id").isNull()), *per, "client", reason
    )
    return excluded.select(*per, "client", "reason", "entries", double("hours"))


def unresolved_analysts(resolved: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return hours excluded from the snapshot that have a client id but no analyst id."""
    excluded = resolved.where(
        F.col("client_id").isNotNull() & F.col("analyst_id").isNull()
    )
    return excluded.select(*per, "client", "staff_code", double("hours"))


def progress_keys(pairs: DataFrame) -> DataFrame:
    """Add the `progress_key` that identifies each client-analyst pair in a document."""
    return pairs.withColumn("progress_key", ids.progress_key())


def replace_months(
    state: State, months: Sequence[str], snapshots: DataFrame, progress: DataFrame
) -> State:
    """Return the state with only the given months overwritten, even if they have no new rows."""
    is_other_month = ~F.col("month_key").isin(list(months))
    new_progress = progress.select(
        "month_key", "client_id", "analyst_id", double("hours")
    )
    return replace(
        state,
        snapshots=state.snapshots.where(is_other_month).unionByName(snapshots),
        progress=state.progress.where(is_other_month).unionByName(new_progress),
    )


def replace_month_snapshot(state: State, pairs: DataFrame, settings: Settings) -> State:
    """Return the state with the run's month overwritten by `pairs` and dated with the run date."""
    month = F.lit(settings.month_key).alias("month_key")
    snapshot = pairs.sparkSession.range(0, 1, numPartitions=1).select(
        month, F.lit(settings.run_date).alias("snapshot_date")
    )
    return replace_months(
        state, [settings.month_key], snapshot, pairs.select("*", month)
    )
