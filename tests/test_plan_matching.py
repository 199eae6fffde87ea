"""Tests for matching planned and logged entries across micro-batches via a persisted table."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from hourbook.settings import DEFAULTS, LOGGED, PLANNED
from hourbook.sources.schemas import INT, schema
from hourbook.sources.store import Store, Table
from hourbook.streaming.entries import (
    MATCHABLE_ENTRIES,
    PLAN_MATCHES,
    plan_matching_job,
)
from tests.support import assert_rows, make_time_entry
from tests.test_streaming import append_feed_file


def test_each_match_is_written_once_without_operator_state(spark, tmp_path):
    planned = [
        make_time_entry(i, 1, 1, 20260230, 2, PLANNED, "2026-03-01") for i in (1, 2)
    ]
    logged = [
        make_time_entry(i, 1, 1, 20260230, None, recorded="2026-03-02") for i in (3, 4)
    ]
    batches = [
        ([planned[0], logged[0]] * 2, [(1, 3)]),
        ([planned[1]], [(1, 3), (2, 3)]),
        ([*logged, planned[0]], [(1, 3), (2, 3), (1, 4), (2, 4)]),
    ]
    for rows, expected_pairs in batches:
        feed = append_feed_file(tmp_path / "feed", "time_entries", rows)
        store = Store(spark, tmp_path)
        query = plan_matching_job(feed, store, DEFAULTS).start()
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
        assert_rows(
            store.read(PLAN_MATCHES), [(*pair, 2.0, None) for pair in expected_pairs]
        )


def test_batch_is_read_once_and_written_sorted_by_scenario(spark, tmp_path):
    store = Store(spark, tmp_path)
    for entry_ids in (range(6), range(6, 12)):
        scenarios = zip(entry_ids, [LOGGED, PLANNED] * 3)
        rows = [
            make_time_entry(n, n // 2, 1, 20260302, 1, scenario, "2026-03-02")
            for n, scenario in scenarios
        ]
        feed = append_feed_file(tmp_path / "feed", "time_entries", rows)
        query = plan_matching_job(feed, store, DEFAULTS).start()
        query.awaitTermination()
        assert query.lastProgress["numInputRows"] == len(rows)
        saved_batch = pq.read_table(store.folders(MATCHABLE_ENTRIES)[-1])
        assert saved_batch["scenario"].to_pylist() == [PLANNED] * 3 + [LOGGED] * 3
    assert_rows(
        store.read(PLAN_MATCHES), [(n + 1, n, 1.0, 1.0) for n in range(0, 12, 2)]
    )


def test_null_keys_duplicates_and_empty_batches_add_no_matches(spark, tmp_path):
    planned = [make_time_entry(1, 1, 1, 20260302, None, PLANNED, "2026-03-01")]
    planned += [make_time_entry(2, 1, 1, 0, 2, PLANNED, "2026-03-01")]
    logged = [
        make_time_entry(3, 1, 1, 20260302, 3, LOGGED, "2026-04-30"),
        make_time_entry(4, 1, 1, 20260302, 4, LOGGED, "2026-04-30T00:00:01"),
        make_time_entry(5, 1, 1, 0, 5, LOGGED, "2026-03-01"),
    ]
    required_columns = ("staff_id", "project_id", "date_key", "recorded_at", "scenario")
    invalid_rows = [
        row | {"entry_id": 10 * i + row["entry_id"], column: None}
        for i, column in enumerate(required_columns, start=1)
        for row in (planned[0], logged[0])
    ]
    store = Store(spark, tmp_path)
    for rows in (
        invalid_rows,
        logged * 2,
        [],
        planned[:1],
        [*planned, *invalid_rows],
        logged,
    ):
        feed = append_feed_file(tmp_path / "feed", "time_entries", rows)
        plan_matching_job(feed, store, DEFAULTS).catch_up()
    assert_rows(store.read(PLAN_MATCHES), [(1, 3, None, 3.0), (2, 5, 2.0, 5.0)])


def test_staged_rows_become_visible_on_commit_without_rewrite(spark, tmp_path):
    table = Table("days", schema(day=INT, month=INT), split_by="month")
    store = Store(spark, tmp_path)
    rows = [(1, 202603), (2, 202604)]
    staged_change = store.write_ahead(
        table.append(spark.createDataFrame(rows, table.schema))
    )
    assert_rows(staged_change.rows, rows)
    assert staged_change.parts == {"202603", "202604"}
    assert not Store(spark, tmp_path).has(table)
    store.commit(staged_change)
    assert_rows(Store(spark, tmp_path).read(table), rows)
    assert len(list((tmp_path / "days").iterdir())) == 1


def test_rejects_store_missing_previously_processed_entries(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(plan_matching=0)
    with pytest.raises(ValueError, match="new location"):
        plan_matching_job(
            append_feed_file(tmp_path / "feed", "time_entries", []), store, DEFAULTS
        )
