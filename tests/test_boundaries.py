"""Boundary tests for reports and audits, with hand-calculated expected rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from hourbook.catalog import find_queries
from hourbook.settings import CLOSED, LOGGED, RUNNING
from tests import small_firm
from tests.support import (
    assert_rows,
    make_time_entry,
    project,
    make_records,
    write_inputs,
)

HOURS_PACKAGE_FIELDS = {"kind": "proyecto", "modality": "Paquete de horas"}
CLIENT_PROJECTS = [
    project(project_id, name) for project_id, name in enumerate("ABCD", start=1)
]
RUNS = make_records(
    "run_id job started_at",
    (1, "monthly", datetime(2026, 5, 1, 9)),
    (2, "weekly", datetime(2026, 5, 4, 9)),
    (3, "weekly", datetime(2026, 5, 11, 9)),
)
RUN_BOUNDARY_ENTRIES = [
    (1, 1, 20260430, 1, LOGGED, "2026-05-01T09:00:00"),
    (1, 1, 20260230, 2, LOGGED, "2026-05-01T09:00:00.000001"),
    (1, 1, 20260430, 4, LOGGED, "2026-05-03T23:59:59"),
    (1, 1, 20260431, 100, LOGGED, "2026-05-02T00:00:00"),
    (2, 1, 20260531, 8, LOGGED, None),
    (2, 1, 20260504, 16, LOGGED, "2026-05-11T09:00:00"),
    (None, 2, 20260504, 32, LOGGED, "2026-05-04T09:00:01"),
    (3, 3, 20260504, 64, LOGGED, "2026-06-01T00:00:00"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner for (staff_id, project_id, date_key, hours) tuples, with ids from 1."""

    def run_query(name, entries, projects=CLIENT_PROJECTS, **tables):
        rows = [
            make_time_entry(entry_id, *row)
            for entry_id, row in enumerate(entries, start=1)
        ]
        folder = write_inputs(tmp_path, time_entries=rows, projects=projects, **tables)
        return find_queries()[name](spark, folder)

    return run_query


def test_double_submissions_are_flagged_within_300_seconds(run):
    times = ["10:00:00", "10:05:00", "10:10:01", "10:10:01"]
    entries = [(1, 1, 20260302, 2, LOGGED, f"2026-03-02T{time}") for time in times]
    expected = [(2, 1, 1, 1, 20260302, 2.0, 300.0), (4, 3, 1, 1, 20260302, 2.0, 0.0)]
    assert_rows(run("double_submissions", entries), expected)


def test_engagement_period_splits_on_gap_over_30_days(run):
    entries = [
        (1, 1, date_key, 1) for date_key in (20260101, 20260131, 20260131, 20260303)
    ]
    expected = [
        ("A", 1, 20260101, 20260131, 2, 3.0, None),
        ("A", 2, 20260303, 20260303, 1, 1.0, 31),
    ]
    assert_rows(run("client_engagement_spells", entries), expected)


def test_overage_starts_after_allowance_is_exhausted(run):
    entries = [
        (2, 1, 20260303, "0.01"),
        (1, 1, 20260302, 10),
        (1, 1, 20260401, 6),
        (None, 1, 20260401, 7),
    ]
    expected = [
        (1, "202603", 1, 10.0, 0.0),
        (1, "202603", 2, 0.0, 0.01),
        (1, "202604", 1, 6.0, 0.0),
        (1, "202604", None, 4.0, 3.0),
    ]
    maintenance_projects = [project(1, "A", contract=10, kind="mantencion")]
    assert_rows(run("overage_by_staff", entries, maintenance_projects), expected)


def test_weekend_entry_does_not_split_timesheet_gap(run):
    wednesday = 20260304
    saturday = 20260307
    next_wednesday = 20260311
    entries = [
        (1, 1, date_key, 8) for date_key in (wednesday, saturday, next_wednesday)
    ]
    entries += [(2, 1, saturday - 1, 8), (2, 1, saturday + 2, 8)]
    assert_rows(
        run("missing_timesheet_spans", entries),
        [(1, date(2026, 3, 5), date(2026, 3, 10), 4)],
    )


def test_burn_down_flags_only_first_package_exhaustion(run):
    entries = [(1, 1, 20260301, 10), (1, 1, 20260302, -4), (1, 1, 20260303, 5)]
    expected = [
        (1, 20260301, 10.0, 10.0, 0.0, True),
        (1, 20260302, -4.0, 6.0, 4.0, False),
        (1, 20260303, 5.0, 11.0, -1.0, False),
    ]
    assert_rows(
        run(
            "package_burn_down",
            entries,
            [project(1, "A", contract=10, **HOURS_PACKAGE_FIELDS)],
        ),
        expected,
    )


def test_forecast_returns_runout_date_15_years_ahead(run):
    packages = [
        project(1, "A", contract=549, **HOURS_PACKAGE_FIELDS),
        project(2, "B", contract=1_000_001, **HOURS_PACKAGE_FIELDS),
    ]
    forecast_df = run(
        "package_runout_forecast", [(1, 1, 20260501, 1), (1, 2, 20260501, 1)], packages
    )
    expected = [
        (1, "A", 548.0, 0.1, 5480, date(2041, 5, 12)),
        (2, "B", 1e6, 0.1, 10**7, None),
    ]
    assert_rows(forecast_df, expected)


def test_entry_recorded_at_run_start_is_not_late(run):
    expected = [
        (1, "monthly", 20260201, 20260430, 1.0, 6.0, 2, 1, 2),
        (2, "weekly", 20260501, 20260531, 8.0, 112.0, 3, 2, 28),
        (3, "weekly", 20260501, 20260531, 56.0, 64.0, 1, 1, 21),
    ]
    assert_rows(run("late_hours_by_run", RUN_BOUNDARY_ENTRIES, job_runs=RUNS), expected)


def test_progress_curve_adds_hours_recorded_since_previous_run(run):
    expected = [
        (2, "A", "202605", 8.0, 8.0),
        (3, "A", "202605", 24.0, 16.0),
        (3, "B", "202605", 32.0, 32.0),
    ]
    assert_rows(
        run("weekly_progress_curve", RUN_BOUNDARY_ENTRIES, job_runs=RUNS), expected
    )


def test_month_is_outlier_only_beyond_five_median_absolute_deviations(run):
    baseline = [9, 9, 10, 10, 11, 11]
    monthly_hours = {
        1: [*baseline, 15],
        2: [*baseline, "15.01"],
        3: [9, 10, 11, 12, 90],
        4: [10] * 6 + [90],
    }
    entries = [
        (1, project_id, 20250101 + 100 * month_offset, hours)
        for project_id in monthly_hours
        for month_offset, hours in enumerate(monthly_hours[project_id])
    ]
    assert_rows(
        run("unusual_client_months", entries), [("B", "202507", 15.01, 10.0, 1.0, 5.01)]
    )


def test_cube_distinguishes_null_values_from_subtotals(run):
    projects = [project(1, "A", kind=" Proyecto"), project(2, None, status=CLOSED)]
    cube_df = run(
        "hours_cube",
        [(1, 1, 20260301, 1), (1, 2, 20260302, 2), (None, 2, 20260302, None)],
        projects,
    )
    month_rows = [
        (0, RUNNING, "proyecto", 1.0, 1, 1, 1),
        (0, CLOSED, None, 2.0, 2, 0, 1),
        (1, RUNNING, None, 1.0, 1, 1, 1),
        (1, CLOSED, None, 2.0, 2, 0, 1),
        (2, None, "proyecto", 1.0, 1, 1, 1),
        (2, None, None, 2.0, 2, 0, 1),
        (3, None, None, 3.0, 3, 1, 1),
    ]
    expected = [(level, "202603", *rest) for level, *rest in month_rows]
    assert_rows(
        cube_df, expected + [(level + 4, None, *rest) for level, *rest in month_rows]
    )


def test_peak_load_uses_28_day_window_and_flags_over_180_hours(run):
    second_entries = {1: (20260328, 80), 2: (20260328, "80.01"), 3: (20260329, 100)}
    entries = [
        (staff_id, 1, *day)
        for staff_id in second_entries
        for day in ((20260301, 100), second_entries[staff_id])
    ]
    expected = [
        (1, 180.0, 20260328, 0),
        (2, 180.01, 20260328, 1),
        (3, 100.0, 20260301, 0),
    ]
    assert_rows(run("staff_peak_load", entries), expected)


def test_abc_tier_ends_at_exact_cumulative_share_threshold(run):
    entries = [
        (1, project_id, 20260301, hours)
        for project_id, hours in enumerate([40, 40, 15, 5], start=1)
    ]
    expected = [
        ("A", 40.0, 1, 0.4, 0.4, "A"),
        ("B", 40.0, 2, 0.4, 0.8, "A"),
        ("C", 15.0, 3, 0.15, 0.95, "B"),
        ("D", 5.0, 4, 0.05, 1.0, "C"),
    ]
    assert_rows(run("client_abc_ranking", entries), expected)


def test_dry_run_counts_for_small_firm(spark, tmp_path):
    expected = [
        ("monthly", "clients_received", 4),
        ("monthly", "clients_matched", 3),
        ("monthly", "clients_added", 1),
        ("weekly", "clients_loaded", 4),
        ("weekly", "progress_pairs", 2),
        ("weekly", "unknown_clients", 2),
        ("weekly", "unknown_analysts", 1),
        ("weekly", "clients_added", 2),
    ]
    assert_rows(
        find_queries()["run_counts"](spark, small_firm.write_tables(tmp_path)), expected
    )
