"""Data skew tests: a project with a large share of all entries must be spread across tasks."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from hourbook import Tables
from hourbook.operators import rollups
from hourbook.reports import people
from hourbook.settings import DEFAULTS
from hourbook.steps import selection
from tests.support import (
    assert_rows,
    make_time_entry,
    get_physical_plan,
    project,
    make_records,
    write_inputs,
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Tables:
    """Build skewed inputs: project 0 has 2,000 one-hour entries and 1,000 others have two each."""
    folder = write_inputs(
        tmp_path_factory.mktemp("busy"),
        time_entries=[
            make_time_entry(n, 1, n % 2 * (n // 4 + 1), 20260302, 1)
            for n in range(4_000)
        ],
        projects=[project(n, "Beta" if n else "Alpha") for n in range(1_001)],
        staff=make_records("staff_id staff_code", (1, "AA")),
        team_codes=make_records("doc_id staff_code", (1, "AA")),
        analyst_map=make_records("staff_code analyst_id", ("AA", "ana")),
    )
    return Tables(spark, folder)


def test_join_spreads_skewed_project_across_partitions(spark, tables, like_a_cluster):
    joined_df = selection.join_projects(spark, tables)
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 1_000
    expected = [(n, "Beta" if n % 2 else "Alpha") for n in range(4_000)]
    assert_rows(joined_df.select("entry_id", "client"), expected)


def test_analyst_monthly_load_splits_skewed_project(spark, tables, like_a_cluster):
    workload_df = people.analyst_monthly_load(spark, tables)
    assert not re.search(
        r"hashpartitioning\(project_id#\w+, \d", get_physical_plan(workload_df)
    )
    assert_rows(workload_df, [("ana", "202603", 4000.0, 0.0, 0.0, 4000.0, 2, 1)])


def test_period_summaries_split_skewed_project_and_sort_only_aggregates(
    tables, like_a_cluster
):
    hours_df = rollups.counted_hours(
        tables.time_entries, tables, DEFAULTS, by=["date_key"]
    )
    summaries_df = rollups.summarize_clients(hours_df, 1, per=["date_key"])
    plan = get_physical_plan(summaries_df)
    assert not re.search(r"hashpartitioning\(project_id#\w+, \d", plan)
    assert re.findall(r"(\w+)Aggregate", plan[: plan.index("Join")])[-1] == "Hash"
    assert_rows(
        summaries_df.select("client", "total_hours"),
        [("Alpha", 2000.0), ("Beta", 2000.0)],
    )
