"""Backfill trailing averages and restate monthly progress from the current time entries."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions import dates
from hourbook.operators import progress, rollups, runs
from hourbook.settings import DEFAULTS, Settings
from hourbook.sources.schemas import DOUBLE, TEXT, schema
from hourbook.sources.state import load_state, state_changes
from hourbook.sources.store import Store, Table
from hourbook.sources.tables import Source, Tables

# Stored and restated hours that differ by less than this are treated as equal.
TOLERANCE = 0.005

TRAILING_AVERAGES = Table(
    "trailing_averages",
    schema(
        run_month=TEXT,
        client=TEXT,
        total_hours=DOUBLE,
        contract_hours=DOUBLE,
        inferred_type=TEXT,
        average=DOUBLE,
    ),
    split_by="run_month",
)


def backfill_trailing_averages(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    location: str | None = None,
    run_months: Sequence[str] | None = None,
) -> DataFrame:
    """Write and return the client summary for every month in which the monthly job ran.

    The registry keeps only the latest average, so this rebuilds the overwritten history. All months
    are computed in a single scan. If `run_months` (YYYYMM) is given, only those partitions are
    recomputed and overwritten.
    """
    tables = Tables.open(spark, source)
    store = Store(spark, location)
    monthly_runs = tables.job_runs.where(F.col("job") == runs.MONTHLY_JOB)
    periods = runs.run_periods(monthly_runs, settings.months).select(
        F.date_format("started_at", "yyyyMM").alias("run_month"),
        "period_start",
        "period_end",
    )
    if run_months is not None:
        periods = periods.where(F.col("run_month").isin(list(run_months)))
    calendar = runs.Calendar(periods.distinct())
    entries = calendar.narrow(rollups.logged_entries(tables, settings))
    hours = rollups.counted_hours(entries, tables, settings, by=[runs.period_key()])
    history = rollups.summarize_clients(
        calendar.join(hours), settings.months, per=["run_month"]
    )
    if run_months is None:
        store.commit(TRAILING_AVERAGES.replace(history))
    else:
        store.commit(TRAILING_AVERAGES.replace_parts(history, run_months))
    return store.read(TRAILING_AVERAGES)


def restate_progress_history(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    location: str | None = None,
) -> DataFrame:
    """Recompute every stored month from current entries and return a diff per client-analyst pair.

    The weekly job never reprocesses past months, so they lack late-arriving entries and registry
    corrections. All months are overwritten in a single commit.
    """
    tables = Tables.open(spark, source)
    store = Store(spark, location)
    state = load_state(store, initial=tables)
    months = [month for (month,) in state.snapshots.select("month_key").collect()]
    entries = _filter_months(rollups.dated_entries(tables, settings), months)
    hours = rollups.counted_hours(entries, tables, settings, by=[dates.month_key()])
    resolved = progress.resolve_ids(hours, state.clients, tables.analyst_map)
    pairs = progress.hours_by_resolved_ids(resolved, per=["month_key"])
    restated = progress.replace_months(state, months, state.snapshots, pairs)
    store.commit(*state_changes(store, restated, months))
    in_scope = F.col("month_key").isin(months)
    return _compare_progress(
        state.progress.where(in_scope), load_state(store).progress.where(in_scope)
    )


def _filter_months(entries: DataFrame, months: Sequence[str]) -> DataFrame:
    month_numbers = [
        int(month) for month in months if re.fullmatch("[0-9]{6}", month)
    ] or [0]
    pushdown_filter = F.col("date_key").between(
        min(month_numbers) * 100, max(month_numbers) * 100 + 99
    )
    return entries.where(pushdown_filter & dates.month_number().isin(month_numbers))


def _compare_progress(stored: DataFrame, restated: DataFrame) -> DataFrame:
    join_keys = ["month_key", "client_id", "analyst_id"]
    before = stored.selectExpr(
        *join_keys, "hours AS stored_hours", "true AS was_stored"
    )
    after = restated.selectExpr(*join_keys, "hours AS restated_hours")
    change_type = (
        F.when(F.col("was_stored").isNull(), "added")
        .when(F.col("restated_hours").isNull(), "removed")
        .when(
            F.abs(F.col("stored_hours") - F.col("restated_hours")) < TOLERANCE, "same"
        )
        .otherwise("changed")
    )
    joined = before.join(after, join_keys, "full")
    return joined.select(
        *join_keys, "stored_hours", "restated_hours", change_type.alias("change")
    )
