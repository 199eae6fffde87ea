"""Aggregate time entries into hours, contract terms and type per client.

Entries are always pre-aggregated on their integer keys before any join. Even a project with a third
of the table is reduced to one row per staff member in each scan task, so no raw entry is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions import dates, terms
from hourbook.functions.hours import null_to_zero, round_to_tenth, total
from hourbook.functions.text import strip_collation, label, null_to_empty, strip
from hourbook.operators import filters
from hourbook.operators.joins import (
    find_skewed_keys,
    join_clients,
    join_projects,
    join_staff,
)
from hourbook.settings import Period, Settings
from hourbook.sources.tables import Tables


def logged_entries(
    tables: Tables, settings: Settings, period: Period | None = None
) -> DataFrame:
    """Return entries for actual work (the configured scenario), optionally limited to a period."""
    entries = filters.filter_scenario(tables.time_entries, settings.scenario)
    return entries if period is None else filters.filter_date_range(entries, period)


def dated_entries(
    tables: Tables, settings: Settings, period: Period | None = None
) -> DataFrame:
    """Return logged entries with valid dates, adding the `month` serial number."""
    return with_month(logged_entries(tables, settings, period))


def with_month(entries: DataFrame) -> DataFrame:
    """Drop entries with invalid dates and add the `month` serial number."""
    return filters.filter_real_dates(entries).withColumn("month", dates.month_serial())


def aggregate_hours(entries: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum `hours` (null if all are null) and count `entries` by the given keys."""
    return entries.groupBy(*keys).agg(
        F.sum("hours").alias("hours"), F.count("*").alias("entries")
    )


def roll_up_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Re-aggregate `hours` and `entries` to a coarser grain, with 0 hours where all are null."""
    return totals.groupBy(*keys).agg(
        total().alias("hours"), total("entries").alias("entries")
    )


def client_hours(entries: DataFrame, projects: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `hours` and `entries` by client and `keys` across all the given projects."""
    return roll_up_totals(
        join_clients(aggregate_hours(entries, "project_id", *keys), projects),
        "client",
        *keys,
    )


def client_months(tables: Tables, settings: Settings, period: Period) -> DataFrame:
    """Aggregate a period's `hours` and `entries` by `client` and `month`, omitting empty months."""
    return client_hours(
        dated_entries(tables, settings, period), tables.projects, "month"
    )


def client_month_activity(
    entries: DataFrame, projects: DataFrame, **amounts: Column
) -> DataFrame:
    """Aggregate dated entries by `client` and `month`, summing `hours` and any extra `amounts`.

    Also returns `first_key`, `last_key` and `days`, a bitmask with one bit per day worked.
    """
    date_key = F.col("date_key")
    activity_cols = {
        "days": dates.day_bit(),
        "first_key": date_key,
        "last_key": date_key,
    }
    enriched = entries.withColumns(activity_cols | amounts)
    agg_funcs = {"days": F.bit_or, "first_key": F.min, "last_key": F.max}
    agg_funcs |= dict.fromkeys(["hours", *amounts], F.sum)
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    per_project = enriched.groupBy("project_id", "month").agg(*agg_exprs)
    return (
        join_clients(per_project, projects).groupBy("client", "month").agg(*agg_exprs)
    )


def split_client_hours(
    entries: DataFrame, projects: DataFrame, *keys: str, **conditions: Column
) -> DataFrame:
    """Like `client_hours`, with one conditional sum per keyword; null where no entry matches."""
    sums = (
        F.sum(F.when(cond, null_to_zero("hours"))).alias(name)
        for name, cond in conditions.items()
    )
    joined = join_clients(entries.groupBy("project_id", *keys).agg(*sums), projects)
    return joined.groupBy("client", *keys).agg(
        *(F.sum(name).alias(name) for name in conditions)
    )


def counted_projects(tables: Tables, settings: Settings) -> DataFrame:
    """Return eligible projects: those with a client and an allowed status that pass its rules."""
    allowed = filters.filter_status(tables.projects, settings.statuses)
    return filters.filter_client_rules(allowed, tables.client_rules)


def counted_hours(
    entries: DataFrame,
    tables: Tables,
    settings: Settings,
    by: Sequence[Column | str] = (),
    per: Sequence[str] = (),
) -> DataFrame:
    """Aggregate team members' entries on eligible projects by project and staff member.

    Args:
        entries: Entries already filtered to a scenario and period.
        by: Additional grouping keys, derived from the entries.
        per: Columns of `team_codes` that identify a team. Staff count toward each of their teams.
    """
    team = filters.filter_staff(tables.staff, tables.team_codes, per)
    team_hours = join_staff(
        aggregate_hours(entries, "project_id", "staff_id", *by), team
    )
    # With additional keys, a project that everyone works on can remain skewed after aggregation.
    skewed_keys = find_skewed_keys(entries, "project_id") if by else ()
    return join_projects(team_hours, counted_projects(tables, settings), skewed_keys)


def hours_by_client(joined: DataFrame) -> DataFrame:
    """Return `total_hours` per client; null where all hours are null."""
    return joined.groupBy("client").agg(F.sum("hours").alias("total_hours"))


def hours_by_client_staff(hours_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate `hours` and `entries` by client and staff code."""
    return roll_up_totals(hours_df, *per, "client", "staff_code")


def _max_contract_terms() -> list[Column]:
    """Return the maximum of each contract term. The three may come from different projects."""
    labels = (strip_collation(F.max(name)).alias(name) for name in ("kind", "modality"))
    return [F.max("contract_hours").alias("contract_hours"), *labels]


def active_client_attributes(hours_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each client's `total_hours` and the contract terms of its projects with entries."""
    total_hours = F.sum("hours").alias("total_hours")
    return hours_df.groupBy(*per, "client").agg(total_hours, *_max_contract_terms())


def contract_profile(projects: DataFrame) -> DataFrame:
    """Return each client's `project_count` and contract terms, regardless of logged hours."""
    with_client = filters.filter_named_clients(projects)
    return with_client.groupBy("client").agg(
        F.count("*").alias("project_count"), *_max_contract_terms()
    )


def normalize_aggregates(clients: DataFrame) -> DataFrame:
    """Normalize client aggregates to the registry's storage format.

    Null totals become 0, contract hours of 0 become null, and null labels become ''.
    """
    exprs = {
        "total_hours": null_to_zero("total_hours").cast("double"),
        "contract_hours": F.nullifzero("contract_hours").cast("double"),
        "kind": null_to_empty("kind"),
        "modality": null_to_empty("modality"),
    }
    return clients.withColumns(
        {name: exprs[name] for name in clients.columns if name in exprs}
    )


def normalize_text(
    df: DataFrame, names: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Trim the given columns and replace nulls with ''. Only `labels` are also lowercased."""
    return df.withColumns(
        {column: strip(null_to_empty(column)) for column in names}
        | {column: label(null_to_empty(column)) for column in labels}
    )


def classify_clients(clients: DataFrame) -> DataFrame:
    """Add `inferred_type`, derived from `kind` and `modality`."""
    return clients.withColumn("inferred_type", terms.inferred_type())


def monthly_average(totals: DataFrame, months: int) -> DataFrame:
    """Add the monthly `average`, rounded to one decimal. Months without hours are included."""
    average = round_to_tenth(F.col("total_hours").cast("double") / months)
    return totals.withColumn("average", average)


def summarize_clients(
    hours_df: DataFrame, months: int, per: Sequence[str] = ()
) -> DataFrame:
    """Build the monthly job's client summary: total hours, contract hours, type and average."""
    if per:
        # `max` on strings forces a sort-based aggregation, so pre-aggregate the fanned-out rows.
        grouped = hours_df.groupBy(*per, "client", "contract_hours", "kind", "modality")
        hours_df = grouped.agg(F.sum("hours").alias("hours"))
    clients = classify_clients(
        normalize_aggregates(active_client_attributes(hours_df, per))
    )
    return monthly_average(clients, months).select(
        *per, "client", "total_hours", "contract_hours", "inferred_type", "average"
    )


def profile_clients(projects: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Build the weekly job's client profiles from the terms of projects in the given statuses."""
    profile = contract_profile(filters.filter_status(projects, statuses))
    return classify_clients(normalize_aggregates(profile))
