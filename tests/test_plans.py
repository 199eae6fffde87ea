"""Tests for physical plan properties that matter at scale but are not visible in query results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from hourbook import Tables
from hourbook.audits import coverage
from hourbook.operators.joins import join_lookup
from hourbook.plans import monthly, weekly
from hourbook.reports import clients, dashboard, people
from hourbook.session import configured
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "query, first, last",
    [
        (monthly.monthly_client_summary, 20260201, 20260430),
        (weekly.month_progress, 20260501, 20260531),
    ],
)
def test_single_scan_with_filter_pushdown_and_column_pruning(
    spark, sample_folder, query, first, last
):
    plan_lines = get_physical_plan(query(spark, sample_folder)).splitlines()
    (scan,) = (line for line in plan_lines if "time_entries.parquet" in line)
    assert f"GreaterThanOrEqual(date_key,{first})" in scan
    assert f"LessThanOrEqual(date_key,{last})" in scan
    assert "EqualTo(scenario,Registro Horas)" in scan
    assert "entry_id" not in scan and "recorded_at" not in scan


@pytest.mark.parametrize(
    "query", [monthly.monthly_client_summary, weekly.month_progress]
)
def test_jobs_avoid_forced_broadcast_and_aggregate_before_shuffle(
    spark, sample_folder, like_a_cluster, query
):
    plan = get_physical_plan(query(spark, sample_folder))
    assert "Broadcast" not in plan and "SinglePartition" not in plan
    operators = re.findall(r"[+:]- (\w+)", plan[: plan.index("time_entries.parquet")])
    assert operators[-5:] == [
        "Exchange",
        "HashAggregate",
        "Project",
        "Filter",
        "FileScan",
    ]


def test_lookup_join_splits_skewed_partition(spark, sample_folder):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1_000).alias("key")
    )
    df = spark.range(0, 100_000, numPartitions=8).select("id", skewed_key)
    with configured(spark, spark_conf):
        joined_df = join_lookup(df, df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 100_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_folder):
    plan = get_physical_plan(
        people.top_clients_per_analyst(spark, Tables(spark, sample_folder))
    )
    assert re.search(r"WindowGroupLimit .*, 3, Partial", plan)


def test_heavy_projects_uses_no_python_udfs(spark, sample_folder):
    plan = get_physical_plan(dashboard.heavy_projects(spark, sample_folder))
    assert "partial_approx_top_k" in plan and not re.search("Pandas|Python|Arrow", plan)


@pytest.mark.parametrize(
    "query", [coverage.late_hours_by_run, clients.weekly_progress_curve]
)
def test_entries_are_aggregated_before_fan_out_join_with_runs(
    spark, sample_folder, query
):
    plan = get_physical_plan(query(spark, sample_folder))
    operators_above_scan = re.findall(
        r"- \w*(Join|Aggregate)", plan[: plan.index("time_entries.parquet")]
    )
    assert operators_above_scan[-3:] == ["Join", "Aggregate", "Aggregate"]
