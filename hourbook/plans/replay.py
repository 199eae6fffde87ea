"""Rebuild lost state by replaying the run calendar, using point-in-time data for each run.

Running the jobs sequentially would scan the entries once per run. Registry rows are never deleted
and their fields are last-write-wins, so a batch of runs can be computed from a single scan:

- A name is inserted by the first weekly run that sees it. A monthly run inserts it earlier if it
  is the first to see any variant with the same trimmed name.
- Monthly summaries are merged in run order, in the same way as the rows of a single run.
- A month's snapshot comes from its last weekly run and covers only the clients registered before
  that run.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions import ids
from hourbook.operators import progress, registry, rollups, runs
from hourbook.operators.listing import list_state
from hourbook.settings import DEFAULTS, Settings
from hourbook.sources.scratch import checkpoint, materialize
from hourbook.sources.state import State, load_state, state_changes
from hourbook.sources.store import Store
from hourbook.sources.tables import Source, Tables

log = logging.getLogger(__name__)

RUNS_PER_SAVE = 32

# Sort order for client inserts and updates.
TURN_ORDER = ("turn", "client")


@dataclass(frozen=True)
class Run:
    """A job run from the calendar. `turn` is its zero-based index within the batch."""

    turn: int
    run_id: int
    weekly: bool
    started_at: str
    run_date: date
    month_key: str
    period_start: int
    period_end: int


def replay(
    tables: Tables,
    settings: Settings,
    store: Store,
    runs_per_save: int = RUNS_PER_SAVE,
    until: datetime | None = None,
) -> None:
    """Rebuild the state by applying the calendar runs not yet committed to the store.

    The store must be empty or hold an earlier replay. The state is committed atomically with the
    last completed run, so an interrupted replay can resume without applying a run twice.

    Args:
        runs_per_save: Number of runs per batch. Each batch uses one entry scan and one commit.
        until: Exclude runs that started after this timestamp.
    """
    if store.version != store.marks.get("replayed_as", 0):
        raise FileExistsError(
            f"{store.location} holds a state that other jobs have saved"
        )
    calendar = runs.run_periods(tables.job_runs, settings.months)
    if until is not None:
        calendar = calendar.where(
            F.col("started_at") <= _timestamp_literal(until.isoformat())
        )
    while batch := next_runs(calendar, store.marks.get("last_run"), runs_per_save):
        state = apply_runs(load_state(store), batch, tables, settings)
        months = {run.month_key for run in batch if run.weekly}
        last_run = {"started_at": batch[-1].started_at, "run_id": batch[-1].run_id}
        changes = state_changes(store, state, months)
        store.commit(*changes, last_run=last_run, replayed_as=store.version + 1)
        log.info("Replayed %d runs, up to %s", len(batch), last_run)


def replay_job_runs(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    location: str | None = None,
) -> DataFrame:
    """Replay the full run calendar from an empty state and return the resulting state."""
    store = Store(spark, location)
    replay(Tables.open(spark, source), settings, store)
    return list_state(load_state(store), client_columns=["avg_hours", "monthly_hours"])


def apply_runs(
    state: State, batch: Sequence[Run], tables: Tables, settings: Settings
) -> State:
    """Return the state that results from applying a batch of runs in order."""
    batch_df = tables.spark.createDataFrame(
        pa.Table.from_pylist([asdict(run) for run in batch])
    )
    run_hours = _visible_hours_per_run(batch_df, batch, tables, settings)
    summaries = checkpoint(
        rollups.summarize_clients(
            run_hours.where(~F.col("weekly")), settings.months, per=["turn"]
        )
    )
    new_clients = _find_new_clients(summaries, run_hours.where("weekly"), state.clients)
    new_rows = _build_registry_rows(
        new_clients.join(F.broadcast(batch_df), "turn"), state.clients, tables, settings
    )

    all_clients = registry.append_clients(state.clients, new_rows)
    net_updates = registry.net_updates(summaries, order=TURN_ORDER)
    matched_updates = registry.match_clients_trimmed(net_updates, all_clients)
    clients = registry.apply_updates(
        registry.join_updates(all_clients, matched_updates)
    )

    last_run_by_month = {run.month_key: run.turn for run in batch if run.weekly}
    is_last_run = F.col("turn").isin(list(last_run_by_month.values()))
    pairs = _build_snapshot_pairs(
        run_hours.where(is_last_run), all_clients, new_rows, tables
    )
    snapshots = batch_df.where(is_last_run).selectExpr(
        "month_key", "run_date AS snapshot_date"
    )
    return progress.replace_months(
        replace(state, clients=clients), list(last_run_by_month), snapshots, pairs
    )


def _timestamp_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def next_runs(calendar: DataFrame, last_run: dict | None, batch_size: int) -> list[Run]:
    """Return up to `batch_size` runs after `last_run`, ordered by `started_at` and `run_id`."""
    if last_run:
        started_at = F.col("started_at")
        last_started_at = _timestamp_literal(last_run["started_at"])
        tiebreaker = (started_at == last_started_at) & (
            F.col("run_id") > last_run["run_id"]
        )
        calendar = calendar.where((started_at > last_started_at) | tiebreaker)
    return [
        Run(
            turn=index,
            run_id=row.run_id,
            weekly=row.job == runs.WEEKLY_JOB,
            started_at=row.started_at.isoformat(),
            run_date=row.started_at.date(),
            month_key=f"{row.started_at:%Y%m}",
            period_start=row.period_start,
            period_end=row.period_end,
        )
        for index, row in enumerate(
            calendar.orderBy("started_at", "run_id").take(batch_size)
        )
    ]


def _visible_hours_per_run(
    batch_df: DataFrame, batch: Sequence[Run], tables: Tables, settings: Settings
) -> DataFrame:
    """Return the counted hours as of each run, pre-aggregated before the join fans them out."""
    calendar = runs.Calendar(batch_df)
    recorded_at = F.col("recorded_at")
    first_run_index = F.when(recorded_at.isNull(), 0)
    for run in batch:
        first_run_index = first_run_index.when(
            recorded_at <= _timestamp_literal(run.started_at), run.turn
        )
    entries = calendar.narrow(rollups.logged_entries(tables, settings))
    visible_entries = entries.where(
        ~runs.recorded_after(_timestamp_literal(batch[-1].started_at))
    )
    group_keys = [runs.period_key(), first_run_index.alias("first_turn")]
    hours = rollups.counted_hours(visible_entries, tables, settings, by=group_keys)
    pruned = materialize(hours.drop("project_id", "project_name", "status", "staff_id"))
    return calendar.join(pruned).where(F.col("first_turn") <= F.col("turn"))


def _find_new_clients(
    summaries: DataFrame, weekly_hours: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return each `client` to insert, with the index (`turn`) of the run that inserts it."""
    first_seen = weekly_hours.groupBy("client").agg(F.min("turn").alias("turn"))
    unmatched_exact = registry.except_registered(first_seen, clients)
    candidates = summaries.select("client", "turn").unionByName(unmatched_exact)
    first_variant = F.min(F.struct("turn", "client")).alias("first")
    unmatched_trimmed = (
        candidates.groupBy(registry.match_name("client"))
        .agg(first_variant)
        .join(registry.first_client_per_name(clients), "match_name", "left_anti")
        .select("first.*")
    )
    return (
        unmatched_exact.unionByName(unmatched_trimmed)
        .groupBy("client")
        .agg(F.min("turn").alias("turn"))
    )


def _build_registry_rows(
    new_clients: DataFrame, clients: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Build the registry rows to insert for new clients.

    The weekly job parses stored ids leniently and may find a higher maximum than the monthly job.
    If so, the id sequence skips past that maximum at the first row inserted by a weekly run, and
    both jobs continue from there.
    """
    profile = rollups.profile_clients(tables.projects, settings.statuses)
    weekly_only_cols = {
        name: F.when(F.col("weekly"), F.col(name))
        for name in ("client_type", "contract_hours")
    }
    enriched = checkpoint(
        registry.enrich_new_clients(new_clients, profile).withColumns(weekly_only_cols)
    )
    new_rows = registry.assign_client_ids(
        enriched, clients, ids.strict_number, order=TURN_ORDER
    )
    lenient_max = (
        registry.max_client_number(clients, ids.lenient_number)
        .select("max_number")
        .scalar()
    )
    offset = F.col("pos") - new_rows.where("weekly").agg(F.min("pos")).scalar() + 1
    needs_new_id = (offset > 0) & (ids.parse_issued_id() - offset < lenient_max)
    client_id = F.when(needs_new_id, ids.increment_id(lenient_max, offset)).otherwise(
        F.col("client_id")
    )
    return registry.new_client_defaults(
        new_rows.withColumn("client_id", client_id), F.col("run_date")
    )


def _build_snapshot_pairs(
    run_hours: DataFrame, clients: DataFrame, new_rows: DataFrame, tables: Tables
) -> DataFrame:
    """Return each run's client-analyst hours, excluding clients registered in or after that run."""
    resolved = progress.resolve_ids(run_hours, clients, tables.analyst_map)
    pairs = progress.hours_by_resolved_ids(resolved, per=["month_key", "turn"])
    new_ids = new_rows.selectExpr("client_id AS new_id", "turn AS issued_in")
    not_yet_registered = (F.col("client_id") == F.col("new_id")) & (
        F.col("issued_in") >= F.col("turn")
    )
    return pairs.join(new_ids, not_yet_registered, "left_anti")
