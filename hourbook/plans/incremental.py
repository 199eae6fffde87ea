"""Maintain monthly hours per project by upserting incremental loads of time entries."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions import dates
from hourbook.functions.hours import double, total
from hourbook.operators import filters
from hourbook.operators.rollups import aggregate_hours
from hourbook.settings import LOGGED
from hourbook.sources.schemas import INT, LONG, TEXT, TOTAL_HOURS, schema
from hourbook.sources.store import Store, Table
from hourbook.sources.upsert import upsert

log = logging.getLogger(__name__)

MONTH_TOTALS = Table(
    "month_totals",
    schema(
        month_key=TEXT, project_id=LONG, entries=LONG, hours=TOTAL_HOURS, last_load=INT
    ),
    split_by="month_key",
)


def split_into_loads(
    entries: DataFrame, cutoffs: Sequence[date]
) -> dict[int, DataFrame]:
    """Split entries by `recorded_at` into loads numbered from 1. Null timestamps go to load 1."""
    recorded_at = F.col("recorded_at")
    loads = {}
    for load_id, cutoff in enumerate(sorted(cutoffs), start=1):
        cutoff_ts = F.lit(cutoff).cast("timestamp_ntz")
        loads[load_id] = entries.where(recorded_at.isNull() | (recorded_at < cutoff_ts))
        entries = entries.where(recorded_at >= cutoff_ts)
    return loads | {len(loads) + 1: entries}


def merge_load(
    store: Store, load_id: int, entries: DataFrame, scenario: str = LOGGED
) -> bool:
    """Upsert a load into the stored totals. Return True if merged, or False if already processed.

    Only the month partitions affected by the load are read and rewritten, including closed months.
    The load id is committed atomically with them, so a failure cannot lose or double-count a load.
    All duplicates of an entry must be in the same load, which holds when loads are split by time.
    """
    processed_loads = store.marks.get("loads", [])
    if load_id in processed_loads:
        log.info("Load %d is already in %s", load_id, store.location)
        return False
    valid_entries = filters.filter_real_dates(
        filters.filter_scenario(entries, scenario)
    )
    project_entries = valid_entries.dropna(subset="project_id")
    deduplicated = filters.deduplicate_entries(
        project_entries, "date_key", "project_id", "hours"
    )
    totals = aggregate_hours(deduplicated, dates.month_key(), "project_id")
    change = upsert(
        store,
        MONTH_TOTALS,
        totals.withColumn("last_load", F.lit(load_id)),
        _merge_month_totals,
    )
    store.commit(change, loads=[*processed_loads, load_id])
    return True


def month_totals(store: Store) -> DataFrame:
    """Return the stored totals per month and project."""
    totals = store.read(MONTH_TOTALS)
    return totals.select(
        "month_key", "project_id", "entries", double("hours"), "last_load"
    )


def _merge_month_totals(saved: DataFrame, load: DataFrame) -> DataFrame:
    return (
        saved.unionByName(load)
        .groupBy("month_key", "project_id")
        .agg(
            total("entries").alias("entries"),
            total("hours").alias("hours"),
            F.max("last_load").alias("last_load"),
        )
    )
