"""Monthly job that refreshes each client's average hours, contract and type in the registry."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.hours import double
from hourbook.operators import registry, rollups
from hourbook.operators.collation import IGNORE_CASE_AND_ACCENTS, compare_under
from hourbook.operators.filters import filter_status
from hourbook.operators.joins import join_projects
from hourbook.session import run_concurrently
from hourbook.settings import DEFAULTS, Period, Settings
from hourbook.sources.scratch import checkpoint
from hourbook.sources.state import CLIENTS, load_state, state_changes
from hourbook.sources.store import Store
from hourbook.sources.tables import Source, Tables

log = logging.getLogger(__name__)

SAMPLE_SIZE = 3


@dataclass(frozen=True)
class MonthlyReport:
    """Metrics for a monthly run.

    Attributes:
        received: Number of clients with counted hours in the period.
        matched: Number of existing registry rows updated.
        added: Number of registry rows inserted.
        samples: The first few clients, with `total_hours` and `contract_hours`.
    """

    period: Period
    received: int
    matched: int
    added: int
    samples: list[Row]

    def __str__(self) -> str:
        lines = [
            f"{self.period}: {self.received} clients received, "
            f"{self.matched + self.added} updated, of which {self.added} new"
        ]
        for client, hours, contract in self.samples:
            lines.append(f"  {client!r}: {hours} hours, contract {contract}")
        return "\n".join(lines)


def trailing_hours(
    tables: Tables, settings: Settings, per: Sequence[str] = ()
) -> DataFrame:
    """Return the hours included in the trailing averages, per project and staff member."""
    entries = rollups.logged_entries(tables, settings, settings.trailing_months)
    return rollups.counted_hours(entries, tables, settings, per=per)


def summarize(tables: Tables, settings: Settings, per: Sequence[str] = ()) -> DataFrame:
    """Return the firm-wide client summary, or one per team if `per` is given."""
    return rollups.summarize_clients(
        trailing_hours(tables, settings, per), settings.months, per
    )


def sample_clients(summary: DataFrame, count: int = SAMPLE_SIZE) -> DataFrame:
    """Return the first `count` clients by name, for spot-checking a run."""
    return (
        summary.orderBy("client")
        .limit(count)
        .select("client", "total_hours", "contract_hours")
    )


def merge_counts(summary: DataFrame, clients: DataFrame) -> DataFrame:
    """Return one row with counts of clients received and of rows a merge would match and insert."""
    name_counts = summary.groupBy(registry.match_name("client")).count()
    return registry.match_clients_trimmed(name_counts, clients).agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("clients_received"),
        F.count("pos").alias("clients_matched"),
        F.count_if(F.col("pos").isNull()).alias("clients_added"),
    )


def run_monthly(tables: Tables, settings: Settings, store: Store) -> MonthlyReport:
    """Upsert the client summary into the registry and commit the full state atomically.

    A failed run raises and leaves the store unchanged. Reruns are idempotent.
    """
    state = load_state(store, initial=tables)
    summary = checkpoint(summarize(tables, settings))
    clients, counts, samples = run_concurrently(
        tables.spark,
        lambda: registry.merge_client_registry(
            state.clients, summary, settings.run_date
        ),
        lambda: merge_counts(summary, state.clients).first(),
        lambda: sample_clients(summary).collect(),
    )
    store.commit(*state_changes(store, replace(state, clients=clients), months=()))
    report = MonthlyReport(settings.trailing_months, *counts, samples)
    log.info("Monthly refresh saved to %s. %s", store.location, report)
    return report


def monthly_refresh(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    location: str | None = None,
) -> DataFrame:
    """Run the monthly job and return the persisted registry."""
    store = Store(spark, location)
    run_monthly(Tables.open(spark, source), settings, store)
    return store.read(CLIENTS)


def monthly_client_summary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each client's average hours over the trailing full months, with contract and type."""
    return summarize(Tables.open(spark, source), settings)


def collated_client_summary(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    collation: str = IGNORE_CASE_AND_ACCENTS,
) -> DataFrame:
    """Return the client summary under a warehouse collation, by default ignoring case and accents."""
    return summarize(compare_under(Tables.open(spark, source), collation), settings)


def basic_client_hours(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return hours per client over the trailing full months, for all staff, without client rules.

    Projects without a client are grouped into a separate row.
    """
    tables = Tables.open(spark, source)
    entries = rollups.logged_entries(tables, settings, settings.trailing_months)
    projects = filter_status(tables.projects, settings.statuses)
    totals = rollups.hours_by_client(
        join_projects(rollups.aggregate_hours(entries, "project_id"), projects)
    )
    return totals.select("client", double("total_hours"))
