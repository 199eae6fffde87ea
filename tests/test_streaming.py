"""Test that streams match batch results regardless of arrival order, batch size and restarts."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from hourbook import Tables
from hourbook.session import run_concurrently
from hourbook.settings import DEFAULTS
from hourbook.sources.schemas import INPUTS
from hourbook.sources.state import CLIENTS
from hourbook.sources.store import Store
from hourbook.statements import build_statement
from hourbook.streaming import clients, entries, totals
from hourbook.streaming.runner import Feed, replay_feed
from tests import model, small_firm
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_time_entry,
    read_inputs,
    make_records,
    select,
    write_inputs,
)


def append_feed_file(folder: Path, table: str, rows: list[dict]) -> Feed:
    """Write the rows to a new Parquet file and return a feed that reads one file per micro-batch."""
    folder.mkdir(exist_ok=True)
    file = folder / f"{len(list(folder.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(INPUTS[table])), file)
    return Feed(str(folder), files_per_batch=1, partitions=2)


STREAMING_QUERIES = [
    entries.stream_land_entries,
    entries.stream_plan_matching,
    totals.stream_month_progress,
    totals.stream_trailing_averages,
    totals.stream_contract_alerts,
    clients.stream_register_clients,
    clients.stream_document_sync,
]


@pytest.mark.parametrize(
    "query", STREAMING_QUERIES[:5], ids=lambda query: query.__name__
)
def test_recovers_from_failures_before_and_after_commit(
    spark, awkward_folder, tmp_path, stop_at_commit, query
):
    for commit_number, after_commit in ((2, False), (1, True)):
        with stop_at_commit(commit_number, after_commit), pytest.raises(
            StreamingQueryException
        ):
            query(spark, awkward_folder, location=tmp_path)
    assert list(Store(spark, tmp_path).marks.values()) == [1]
    result_df = query(spark, awkward_folder, location=tmp_path)
    assert assert_matches_sql(result_df, awkward_folder, build_statement(query)) > 0


def test_alert_is_emitted_in_batch_that_reaches_threshold(spark, tmp_path):
    tables = Tables(spark, small_firm.write_tables(tmp_path / "in"))
    first_entry = make_time_entry(1, 1, 1, 20260302, "15.99")
    batches = [
        ([first_entry], []),
        (
            [
                first_entry,
                make_time_entry(2, 1, 1, 20260303, "0.01"),
                make_time_entry(3, 1, 1, 20260303, -9),
            ],
            [80],
        ),
        (
            [
                make_time_entry(4, None, 1, 20260301, 4),
                make_time_entry(5, 1, 2, 20260301, 500),
            ],
            [80, 100],
        ),
        ([make_time_entry(6, 1, 1, 20260331, 50)], [80, 100]),
    ]
    for rows, thresholds in batches:
        feed = append_feed_file(tmp_path / "feed", "time_entries", rows)
        store = Store(spark, tmp_path)
        totals.alerts_job(feed, store, tables, DEFAULTS).catch_up()
        expected = [(1, "202603", threshold, "Alpha", 20.0) for threshold in thresholds]
        assert_rows(store.read(totals.ALERTS), expected)


def assert_new_clients(result_df, folder: str) -> None:
    new_clients_sql = """
        SELECT client, min(entry_id) FROM logged JOIN named USING (project_id)
        ANTI JOIN last_by_name USING (client) GROUP BY client
    """
    expected = select(folder, new_clients_sql)
    [(max_existing_id,)] = select(folder, "SELECT last_lenient FROM registry_end")
    assert_rows(result_df.drop("client_id"), expected)
    expected_ids = [
        (f"c{max_existing_id + offset + 1}",) for offset in range(len(expected))
    ]
    assert_rows(result_df.select("client_id"), expected_ids)


def test_every_new_client_is_registered_once(spark, folder):
    assert_new_clients(clients.stream_register_clients(spark, folder), folder)


def test_client_ids_are_stable_across_batches(spark, awkward_folder, tmp_path):
    inputs = read_inputs(awkward_folder)
    tables = Tables(spark, awkward_folder)
    rows = inputs["time_entries"]
    Random(2).shuffle(rows)
    registry_snapshots = [set(tables.client_registry.collect())]
    for batch in (rows[:15], rows[:60], rows):
        feed = append_feed_file(tmp_path / "feed", "time_entries", batch)
        store = Store(spark, tmp_path)
        clients.registration_job(feed, store, tables, DEFAULTS).catch_up()
        registry_snapshots.append(set(store.read(CLIENTS).collect()))
        assert registry_snapshots[-2] < registry_snapshots[-1]
    assert_new_clients(clients.read_stream_registered_clients(store), awkward_folder)
    assert len({row.pos for row in registry_snapshots[-1]}) == len(
        registry_snapshots[-1]
    )


def assert_mirror_matches_versions(
    result_df, store: Store, versions: list[dict]
) -> None:
    latest_by_doc, unusable_versions = {}, []
    for row in sorted(versions, key=lambda row: row["doc_version"]):
        if (
            client_list := model.extract_client_list(model.parse_json_body(row["body"]))
        ) is None:
            unusable_versions.append(row)
        else:
            latest_by_doc[row["doc_id"]] = [
                client | row for client in model.to_registry_rows(client_list)
            ]
    assert_rows(result_df, sum(latest_by_doc.values(), []))
    assert_rows(
        store.read(clients.UNUSABLE_VERSIONS).drop("verdict"), unusable_versions
    )


def test_mirror_keeps_latest_usable_version_per_document(spark, folder, tmp_path):
    result_df = clients.stream_document_sync(spark, folder, tmp_path)
    assert_mirror_matches_versions(
        result_df, Store(spark, tmp_path), read_inputs(folder)["state_documents"]
    )


def test_stale_version_does_not_restore_deleted_clients(spark, tmp_path):
    one_client = '{"clients": [{"id": "c1"}]}'
    two_clients = '{"clients": [{"id": "c1"}, {"id": "c2"}]}'
    batches = [
        (
            [(1, 1, two_clients), (2, 1, two_clients)],
            [(1, 1, "c1"), (1, 1, "c2"), (2, 1, "c1"), (2, 1, "c2")],
        ),
        ([(1, 5, '{"clients": []}'), (2, 3, one_client)], [(2, 3, "c1")]),
        ([(1, 4, two_clients), (2, 3, one_client), (2, 9, "[]")], [(2, 3, "c1")]),
    ]
    for versions, expected in batches:
        rows = make_records("doc_id doc_version body", *versions)
        feed = append_feed_file(tmp_path / "feed", "state_documents", rows)
        store = Store(spark, tmp_path)
        clients.mirror_job(feed, store, compact_every=2).catch_up()
        mirrored_df = clients.read_mirrored_clients(store)
        assert_rows(mirrored_df.select("doc_id", "doc_version", "client_id"), expected)


def test_incremental_batch_writes_only_updated_documents(spark, tmp_path):
    body = '{"clients": [{"id": "c1"}]}'
    store = Store(spark, tmp_path)
    for versions in (
        [(doc_id, 1, body) for doc_id in range(500)],
        [(7, 2, body), (8, 1, body)],
    ):
        rows = make_records("doc_id doc_version body", *versions)
        clients.mirror_job(
            append_feed_file(tmp_path / "feed", "state_documents", rows), store
        ).catch_up()
    written_dfs = map(spark.read.parquet, store.folders(clients.MIRROR_ROWS))
    assert [df.count() for df in written_dfs] == [500, 1]


def test_client_ids_stay_unique_beyond_int64_range(spark, tmp_path):
    existing_clients = make_records(
        "pos client_id name", (0, f"c{2**63 - 1}", "Old"), (1, "c" + "9" * 19, "Odd")
    )
    tables = Tables(
        spark,
        small_firm.write_tables(tmp_path / "in", client_registry=existing_clients),
    )
    for project_id in (1, 2):
        feed = append_feed_file(
            tmp_path / "feed",
            "time_entries",
            [make_time_entry(project_id, 1, project_id, 0, 1)],
        )
        clients.registration_job(
            feed, Store(spark, tmp_path), tables, DEFAULTS
        ).catch_up()
    registered_df = clients.read_stream_registered_clients(Store(spark, tmp_path))
    assert_rows(
        registered_df, [("Alpha", f"c{2**63}", 1), ("Beta", f"c{2**63 + 1}", 2)]
    )


def test_supports_source_growing_from_one_file_to_many(spark, awkward_folder, tmp_path):
    run_scenario = partial(rerun_on_a_growing_source, spark, awkward_folder)
    run_concurrently(
        spark,
        *(
            partial(run_scenario, tmp_path / query.__name__, query)
            for query in STREAMING_QUERIES
        ),
    )


def rerun_on_a_growing_source(
    spark, awkward_folder: str, tmp_path: Path, query
) -> None:
    table = (
        "state_documents" if query is clients.stream_document_sync else "time_entries"
    )
    inputs = read_inputs(awkward_folder)
    source = tmp_path / "source"
    source.mkdir(parents=True)
    for static_table in inputs.keys() - {table}:
        (source / f"{static_table}.parquet").symlink_to(
            f"{awkward_folder}/{static_table}.parquet"
        )
    cumulative_rows = []
    for chunk_ids in ([0], [1], [2, 3]):
        for chunk_id in chunk_ids:
            append_feed_file(
                source / f"{table}.parquet", table, inputs[table][chunk_id::4]
            )
            cumulative_rows += inputs[table][chunk_id::4]
        result_df = query(spark, str(source), location=tmp_path / "store")
        snapshot_folder = write_inputs(
            tmp_path / f"up-to-{chunk_id}", **inputs | {table: cumulative_rows}
        )
        if query is clients.stream_document_sync:
            assert_mirror_matches_versions(
                result_df, Store(spark, tmp_path / "store"), cumulative_rows
            )
        elif query is clients.stream_register_clients:
            assert_new_clients(result_df, snapshot_folder)
        else:
            assert_matches_sql(result_df, snapshot_folder, build_statement(query))


@pytest.mark.parametrize("from_file", [True, False])
def test_rejects_table_that_grows_without_new_files(spark, tmp_path, from_file):
    def build_feed(num_rows: int) -> Feed:
        rows = [
            make_time_entry(entry_id, 1, 1, 20260302, 1) for entry_id in range(num_rows)
        ]
        tables = Tables(spark, write_inputs(tmp_path / "in", time_entries=rows))
        tables = (
            tables if from_file else tables.replacing(time_entries=tables.time_entries)
        )
        return replay_feed(tables, "time_entries", Store(spark, tmp_path / "store"))

    feed = build_feed(6)
    assert (
        len(spark.read.parquet(feed.folder).inputFiles()),
        feed.files_per_batch,
    ) == (3, 1)
    with pytest.raises(ValueError, match="has grown"):
        build_feed(7)
