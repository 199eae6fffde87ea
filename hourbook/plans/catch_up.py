"""Recover from an outage by applying missed job runs to the persisted state.

The monthly job is scheduled on the first of each month and the weekly job on Mondays. A run is
missed if it was scheduled but is absent from the run calendar, or if no snapshot has been saved on
or after its run date. All runs from the first missed one onward are reapplied in order, so that
values from later runs still take precedence.
"""

from __future__ import annotations

import logging
from datetime import date, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.operators import runs
from hourbook.operators.listing import list_state, stack
from hourbook.operators.ordering import number_rows
from hourbook.plans.replay import RUNS_PER_SAVE, apply_runs, next_runs
from hourbook.settings import DEFAULTS, Settings
from hourbook.sources.schemas import JOB_RUNS
from hourbook.sources.scratch import checkpoint
from hourbook.sources.state import load_state, state_changes
from hourbook.sources.store import Store, Table
from hourbook.sources.tables import Source, Tables

log = logging.getLogger(__name__)

DUE_AT = time(9)

# Catch-up queue, numbered sequentially by `run_id`. The `APPLIED` mark is the last applied run id.
CAUGHT_UP = Table("caught_up_runs", JOB_RUNS)
APPLIED = "runs_caught_up"


def catch_up(
    tables: Tables, settings: Settings, store: Store, runs_per_save: int = RUNS_PER_SAVE
) -> None:
    """Apply the first missed run and all subsequent runs up to the run date.

    The run queue is persisted first, and each later commit records the last applied run. An
    interrupted catch-up therefore resumes from the same queue and never applies a run twice.
    """
    _apply_pending_runs(tables, settings, store, runs_per_save)
    queued = store.read(CAUGHT_UP)
    snapshots = load_state(store, initial=tables).snapshots
    due = runs_to_apply(tables.job_runs, queued, snapshots, settings.run_date)
    if not due.isEmpty():
        store.commit(
            CAUGHT_UP.append(due.withColumn("run_id", F.col("place") + queued.count()))
        )
        _apply_pending_runs(tables, settings, store, runs_per_save)
    elif not store.version:
        store.commit(*state_changes(store, load_state(store, initial=tables)))


def runs_to_apply(
    job_runs: DataFrame, applied_runs: DataFrame, snapshots: DataFrame, end_date: date
) -> DataFrame:
    """Return the first missed run and all later runs through `end_date`, numbered by `place`."""
    day = F.to_date("started_at").alias("day")
    recorded = job_runs.where(F.col("job").isin(runs.MONTHLY_JOB, runs.WEEKLY_JOB))
    recorded = recorded.select("*", day).where(F.col("day") <= end_date)
    days = recorded.agg(
        F.explode(F.sequence(F.min("day"), F.lit(end_date))).alias("day")
    )
    schedule = {
        runs.MONTHLY_JOB: days.where(F.dayofmonth("day") == 1),
        runs.WEEKLY_JOB: days.where(F.weekday("day") == 0),
    }
    started_at = F.concat_ws(" ", "day", F.lit(DUE_AT.isoformat())).cast(
        "timestamp_ntz"
    )
    unrecorded = stack("job", schedule).join(recorded, ["job", "day"], "left_anti")
    unrecorded = unrecorded.withColumns(
        {"started_at": started_at, "started_by": F.lit("catch-up")}
    )
    calendar = checkpoint(recorded.unionByName(unrecorded, allowMissingColumns=True))

    is_saved = F.col("day") <= snapshots.agg(F.max("snapshot_date")).scalar()
    missed = calendar.where(F.isnull("run_id") | ~F.coalesce(is_saved, F.lit(False)))
    missed = missed.join(applied_runs, ["job", "started_at"], "left_anti")
    sort_key = F.struct("started_at", "job", "run_id")
    return number_rows(
        calendar.where(sort_key >= missed.agg(F.min(sort_key)).scalar()), [sort_key]
    )


def catch_up_job_runs(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    location: str | None = None,
) -> DataFrame:
    """Apply missed runs and return the persisted state plus one 'run' record per applied run."""
    store = Store(spark, location)
    catch_up(Tables.open(spark, source), settings, store)
    state = list_state(load_state(store), client_columns=["avg_hours", "monthly_hours"])
    applied_runs = store.read(CAUGHT_UP).selectExpr(
        "'run' AS record",
        "run_id AS pos",
        "job AS name",
        "to_date(started_at) AS dated",
    )
    return state.unionByName(applied_runs, allowMissingColumns=True)


def _apply_pending_runs(
    tables: Tables, settings: Settings, store: Store, runs_per_save: int
) -> None:
    if not store.has(CAUGHT_UP):
        return
    queued = runs.run_periods(store.read(CAUGHT_UP), settings.months)

    def get_pending_runs() -> DataFrame:
        return queued.where(F.col("run_id") > store.marks.get(APPLIED, 0))

    while batch := next_runs(get_pending_runs(), None, runs_per_save):
        state = apply_runs(load_state(store, initial=tables), batch, tables, settings)
        months = {run.month_key for run in batch if run.weekly}
        store.commit(
            *state_changes(store, state, months), **{APPLIED: batch[-1].run_id}
        )
        log.info("Caught up on %d runs, up to %s", len(batch), batch[-1].started_at)
