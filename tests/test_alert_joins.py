"""Tests that the alert stream does not broadcast data that grows with the number of projects."""

from __future__ import annotations

from hourbook import Tables
from hourbook.settings import DEFAULTS
from hourbook.sources.store import Store
from hourbook.streaming import totals
from tests import small_firm
from tests.support import assert_rows, make_time_entry
from tests.test_streaming import append_feed_file


def test_monitored_projects_are_not_broadcast(spark, tmp_path, capsys):
    tables = Tables(spark, small_firm.write_tables(tmp_path / "in"))
    store = Store(spark, tmp_path)
    feed = append_feed_file(
        tmp_path / "feed", "time_entries", [make_time_entry(1, 1, 1, 20260302, 16)]
    )
    query = totals.alerts_job(feed, store, tables, DEFAULTS).start()
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert_rows(store.read(totals.ALERTS), [(1, "202603", 80, "Alpha", 20.0)])
