"""Tests that peak loads are exact to the day, even though rows are shuffled in weekly buckets."""

from __future__ import annotations

from hourbook.reports.people import staff_peak_load
from tests.support import (
    assert_rows,
    make_time_entry,
    get_shuffle_metrics,
    write_inputs,
)


def test_shuffles_one_row_per_staff_member_per_week(spark, tmp_path):
    rows = [make_time_entry(i, 1, 1, 20260302 + i % 28, 1) for i in range(280)]
    peaks_df = staff_peak_load(spark, write_inputs(tmp_path, time_entries=rows))
    assert_rows(peaks_df, [(1, 280.0, 20260329, 10)])
    assert [shuffle.rows for shuffle in get_shuffle_metrics(peaks_df)] == [4, 4]


def test_handles_nulls_duplicates_and_extreme_dates(spark, tmp_path):
    daily_hours = [
        (1, 20251231, 100),
        (1, 20260102, None),
        (1, 20260104, -20),
        (2, 10000101, 1),
        (2, 99991231, 1),
        (3, 19691228, 1),
        (3, 19691231, 2),
        (3, 19700101, 3),
        (4, 20260304, -1),
        (5, 20260305, None),
        (6, 20260230, 8),
        (6, None, 8),
        (None, 20260302, 8),
    ]
    rows = [
        make_time_entry(i, staff_id, 1, *values)
        for i, (staff_id, *values) in enumerate(daily_hours)
    ]
    expected = [
        (1, 200.0, 20251231, 2),
        (2, 2.0, 10000101, 0),
        (3, 12.0, 19700101, 0),
        (4, -2.0, 20260304, 0),
        (5, 0.0, 20260305, 0),
    ]
    assert_rows(
        staff_peak_load(spark, write_inputs(tmp_path, time_entries=rows * 2)), expected
    )


def test_rolling_window_supports_partial_weeks(spark, tmp_path):
    rows = [make_time_entry(day, 1, 1, 20260300 + day, day) for day in (6, 7, 8, 9, 12)]
    folder = write_inputs(tmp_path, time_entries=rows)
    assert_rows(
        staff_peak_load(spark, folder, days=3, heavy_hours=20), [(1, 24.0, 20260309, 2)]
    )


def test_empty_input_returns_no_peaks(spark, tmp_path):
    assert_rows(staff_peak_load(spark, write_inputs(tmp_path)), [])
