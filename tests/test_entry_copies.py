"""Tests for time entry deduplication."""

from __future__ import annotations

from hourbook import Tables
from hourbook.operators.filters import deduplicate_entries
from tests.support import assert_rows, make_time_entry, get_physical_plan, write_inputs


def test_deduplicates_without_map_side_aggregation(spark, tmp_path):
    rows = [make_time_entry(entry_id, None, 1, 20260302, 1) for entry_id in (1, 2, 1)]
    entries_df = Tables(spark, write_inputs(tmp_path, time_entries=rows)).time_entries
    deduplicated_df = deduplicate_entries(entries_df, "staff_id")
    assert (
        "Aggregate" not in get_physical_plan(deduplicated_df).rpartition("Exchange")[2]
    )
    assert_rows(deduplicated_df, [(1, None), (2, None)])
