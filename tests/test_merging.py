"""Tests that compacting a table's appends bounds its directory count and preserves its rows."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from hourbook.plans import landing
from hourbook.sources.schemas import INPUTS, LONG, TEXT, schema
from hourbook.sources.store import Store, Table
from hourbook.streaming.entries import landing_job
from hourbook.streaming.runner import Feed
from tests.support import assert_rows

SCHEMA = schema(number=LONG, month_key=TEXT)


@pytest.mark.parametrize("split_by", [None, "month_key"])
def test_appends_are_compacted_by_generation(spark, tmp_path, split_by):
    table = Table("numbers", SCHEMA, split_by)
    store = Store(spark, tmp_path)
    folders_per_partition = []
    for number in range(5):
        df = spark.sql(f"VALUES ({number}, '202605'), ({number}, NULL)").toDF(
            *SCHEMA.names
        )
        store.commit(table.append(df), last=number)
        store.merge_appends(table, every=2)
        folders_per_partition.append(len(store.folders(table)) / (2 if split_by else 1))
    assert folders_per_partition == [1, 1, 2, 1, 2]
    reopened = Store(spark, tmp_path)
    assert reopened.marks == {"last": 4}
    assert_rows(
        reopened.read(table), [(n, key) for n in range(5) for key in ("202605", None)]
    )
    assert Store(spark, tmp_path, version=2).read(table).count() == 4


def test_compaction_rejects_threshold_of_one(spark, tmp_path):
    with pytest.raises(ValueError):
        Store(spark, tmp_path).merge_appends(Table("numbers", SCHEMA), every=1)


@pytest.mark.parametrize("after", [False, True])
def test_stream_recovers_from_failure_before_or_after_compaction(
    spark, tmp_path, stop_at_commit, after
):
    feed = Feed(str(tmp_path / "feed"), files_per_batch=1, partitions=2)
    entries_df = spark.range(0, 3, numPartitions=3).selectExpr(
        "id entry_id", "20260504 date_key"
    )
    entries_df.to(INPUTS["time_entries"]).write.parquet(feed.folder)

    def run_landing_job() -> Store:
        store = Store(spark, tmp_path / "store")
        replace(landing_job(feed, store), merge_every=2).catch_up()
        return store

    with stop_at_commit(3, after), pytest.raises(StreamingQueryException):
        run_landing_job()
    store = run_landing_job()
    assert_rows(
        landing.read_landed_entries(store).select("entry_id"), [(0,), (1,), (2,)]
    )
    assert len(store.folders(landing.CLEAN_ENTRIES)) == (2 if after else 1)
    assert len(store.folders(landing.QUARANTINE)) == 1
