"""Tests that anomaly scoring minimizes shuffles of entry-level rows."""

from __future__ import annotations

from hourbook.learning.anomalies import entry_anomaly_scores
from tests.support import (
    assert_rows,
    make_time_entry,
    get_physical_plan,
    project,
    write_inputs,
)


def test_entries_join_all_baselines_in_one_shuffle(spark, tmp_path, like_a_cluster):
    rows = [
        make_time_entry(n, 1, project_id, 20260302, 1)
        for n, project_id in enumerate([1, 1, 9, None])
    ]
    folder = write_inputs(
        tmp_path, time_entries=rows * 2, projects=[project(1, "Alpha")]
    )
    scores_df = entry_anomaly_scores(spark, folder)
    plan_above_scan, _, scan = get_physical_plan(scores_df).partition("FileScan")
    assert "entry_id" in scan.splitlines()[0] and plan_above_scan.count("Exchange") == 1
    expected = [(0, 1.0), (1, 1.0), (2, 2.0), (3, 2.0)]
    assert_rows(scores_df.select("entry_id", "project_score"), expected)
