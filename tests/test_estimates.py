"""Tests that sketches and samples stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

from hourbook import Tables
from hourbook.audits.entries import audit_sample
from hourbook.reports import dashboard
from hourbook.session import configured
from tests.support import assert_rows, make_time_entry, select, write_inputs


def test_active_counts_are_within_five_percent(spark, folder):
    exact_sql = """
        WITH served AS (
            SELECT *, date_trunc('month', day) AS month FROM dated JOIN named USING (project_id)
            WHERE staff_id IS NOT NULL
        ),
        spans AS (SELECT DISTINCT month_key, month, unnest([1, 3]) AS months FROM served)
        SELECT spans.month_key, months, count(*), count(DISTINCT staff_id), count(DISTINCT client),
            count(DISTINCT (staff_id, client))
        FROM spans JOIN served
            ON served.month <= spans.month AND served.month > spans.month - to_months(months)
        GROUP BY ALL
    """
    estimates = sorted(dashboard.approx_active_counts(spark, folder).collect())
    for estimate, exact in zip(
        estimates, sorted(select(folder, exact_sql)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert all(
            abs(a - b) <= max(2, 0.05 * b) for a, b in zip(estimate[3:], exact[3:])
        )
        assert min(estimate[3:]) > 0


def test_quantiles_are_within_rank_error_bound(spark, folder):
    values = defaultdict(list)
    measures_sql = "SELECT month_key, hours::DOUBLE, recorded_at::DATE - day FROM dated"
    for month_key, *measures in select(folder, measures_sql):
        for name, value in zip(("hours", "delay_days"), measures):
            if value is not None:
                values[month_key, name].append(value)
    rows = dashboard.approx_entry_quantiles(spark, folder).collect()
    expected_keys = [
        (*key, percentile) for key in values for percentile in (50, 90, 99)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected_keys)
    for row in rows:
        sorted_values = sorted(values[row.month_key, row.measure])
        min_rank = bisect_left(sorted_values, row.estimate) + 1
        max_rank = bisect_right(sorted_values, row.estimate)
        tolerance = 0.005 * len(sorted_values) + 1
        assert row.value_count == len(sorted_values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= row.percentile / 100 * len(sorted_values)
            <= max_rank + tolerance
        )


def assert_heavy_projects_found(spark, folder):
    exact_sql = """
        SELECT month_key, project_id, count(*), sum(count(*)) OVER (PARTITION BY month_key)
        FROM dated WHERE project_id IS NOT NULL GROUP BY month_key, project_id
    """
    rows = dashboard.heavy_projects(spark, folder).collect()
    heavy_hitters = {(row.month_key, row.project_id): row for row in rows}
    assert len(heavy_hitters) == len(rows) > 0
    for month_key, project_id, count, month_total in select(folder, exact_sql):
        if row := heavy_hitters.pop((month_key, project_id), None):
            assert row.month_entries == month_total and count >= 0.005 * month_total
            assert 0 <= count - row.estimated_entries <= 0.0025 * month_total
        else:
            assert count < 0.01 * month_total
    assert not heavy_hitters


def test_heavy_projects(spark, folder):
    assert_heavy_projects_found(spark, folder)


def test_heavy_hitter_is_found_among_many_rare_projects(spark, tmp_path):
    project_ids = [2**62 + 1] * 100 + [-2] * 49 + list(range(9_851))
    entries = [
        make_time_entry(entry_id, 1, project_id, 20260302, 1)
        for entry_id, project_id in enumerate(project_ids)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 401}):
        assert_heavy_projects_found(spark, write_inputs(tmp_path, time_entries=entries))


def test_audit_sample_is_uniform_and_deterministic(spark, folder):
    population = defaultdict(dict)
    recent_sql = "SELECT client, entry_id, hours::DOUBLE FROM recent JOIN named USING (project_id)"
    for client, entry_id, hours in select(folder, recent_sql):
        population[client][entry_id] = hours
    rows = audit_sample(spark, folder).collect()

    expected_draws = [
        (name, n + 1)
        for name, stratum in population.items()
        for n in range(min(5, len(stratum)))
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected_draws)
    assert len({row.entry_id for row in rows}) == len(rows)
    relative_ranks = []
    for row in rows:
        stratum = population[row.client]
        assert (row.hours, row.population) == (stratum[row.entry_id], len(stratum))
        assert row.weight == len(stratum) / min(5, len(stratum))
        relative_ranks.append(
            (sorted(stratum).index(row.entry_id) + 0.5) / len(stratum)
        )
    assert abs(mean(relative_ranks) - 0.5) < 1 / len(rows) ** 0.5

    tables = Tables(spark, folder)
    repartitioned_tables = tables.replacing(
        time_entries=tables.time_entries.repartition(7)
    )
    assert_rows(audit_sample(spark, repartitioned_tables), rows)
