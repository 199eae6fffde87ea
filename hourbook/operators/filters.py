"""Filters for time entries, staff and projects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions import dates
from hourbook.operators.joins import spread
from hourbook.settings import Period


def in_period(period: Period) -> Column:
    """Compare `date_key` to the period as an integer, so invalid dates like 20260230 can match."""
    return F.col("date_key").between(period.first_key, period.last_key)


def filter_date_range(entries: DataFrame, period: Period) -> DataFrame:
    """Keep entries in the period. The range predicate pushes down to the Parquet or JDBC scan."""
    return entries.where(in_period(period))


def filter_real_dates(entries: DataFrame) -> DataFrame:
    """Keep entries whose `date_key` is a valid calendar date."""
    return entries.where(dates.is_valid_date_key())


def filter_scenario(entries: DataFrame, scenario: str) -> DataFrame:
    """Keep entries for the given scenario."""
    return entries.where(F.col("scenario") == scenario)


def deduplicate_entries(
    entries: DataFrame, *columns: str, by: Sequence[str] = ("entry_id",)
) -> DataFrame:
    """Deduplicate entries, selecting `entry_id` and the given columns (all columns by default).

    Rows with the same id are exact duplicates, so `distinct` is sufficient and remains a hash
    aggregation. The rows are first repartitioned on `by`, a subset of the selected columns.
    Duplicates are rare, so partial aggregation would hold each scan task's entire input in memory
    while removing almost nothing.
    """
    return spread(
        entries.select("entry_id", *columns) if columns else entries, *by
    ).distinct()


def filter_staff(
    staff: DataFrame, team_codes: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Keep staff whose code is on an allow-list. With `per`, return one row per matching list."""
    if not per:
        return staff.join(team_codes, "staff_code", "left_semi").select(*staff.columns)
    return staff.join(team_codes.select(*per, "staff_code").distinct(), "staff_code")


def filter_status(projects: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Keep projects with one of the given statuses."""
    return projects.where(F.col("status").isin(*statuses))


def filter_named_clients(projects: DataFrame) -> DataFrame:
    """Keep projects with a non-null client. An empty string is a valid client name."""
    return projects.where(F.col("client").isNotNull())


def filter_contracted_projects(projects: DataFrame, kind_filter: Column) -> DataFrame:
    """Return id, client and contract hours of matching projects with a contract, in any status."""
    contracted = projects.where(kind_filter & (F.col("contract_hours") > 0))
    return contracted.select("project_id", "client", "contract_hours")


def _name_contains(text: Column | str) -> Column:
    return F.col("project_name").contains(text)


def filter_project_name(projects: DataFrame, text: str) -> DataFrame:
    """Keep projects whose name contains the literal text; '%' and '_' are not wildcards."""
    return projects.where(_name_contains(text))


def filter_client_rules(projects: DataFrame, rules: DataFrame) -> DataFrame:
    """Keep projects whose client has no rules, or that match at least one of the client's rules.

    A null rule field matches anything. Projects without a client are dropped. Anti and semi joins
    return each project at most once however many rules match, and both support Spark's skew join
    optimization.
    """
    with_client = filter_named_clients(projects)
    unique_rules = rules.withColumnRenamed("client", "ruled_client").distinct()
    same_client = F.col("client") == F.col("ruled_client")
    name = F.col("name_contains")
    status = F.col("required_status")
    match = (name.isNull() | _name_contains(name)) & (
        status.isNull() | (status == F.col("status"))
    )
    unrestricted = with_client.join(unique_rules, same_client, "left_anti")
    return unrestricted.unionByName(
        with_client.join(unique_rules, same_client & match, "left_semi")
    )
