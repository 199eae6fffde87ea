"""Streaming jobs that maintain the firm-wide client registry and mirror the teams' client lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions import ids
from hourbook.operators import documents, filters, registry
from hourbook.operators.joins import join_lookup, join_projects
from hourbook.settings import DEFAULTS, Settings
from hourbook.sources.schemas import (
    DOUBLE,
    LONG,
    STATE_DOCUMENTS,
    TEXT,
    extend_schema,
    schema,
)
from hourbook.sources.scratch import checkpoint, materialize
from hourbook.sources.state import CLIENTS
from hourbook.sources.store import Change, Store, Table
from hourbook.sources.tables import Source, Tables
from hourbook.streaming.runner import Feed, StreamJob, replay_feed

MIRRORED_COLUMNS = {
    "client_id": TEXT,
    "name": TEXT,
    "client_type": TEXT,
    "contract_hours": DOUBLE,
}

# The minimum entry id per micro-batch for each client missing from the initial registry.
SIGHTINGS = Table("client_sightings", schema(client=TEXT, entry_id=LONG))

# Batches append to both mirror tables. Only rows of a document's latest recorded version are current.
MIRROR_ROWS = Table(
    "mirror_rows", schema(doc_id=LONG, pos=LONG, doc_version=LONG, **MIRRORED_COLUMNS)
)
MIRROR_VERSIONS = Table("mirror_versions", schema(doc_id=LONG, doc_version=LONG))
UNUSABLE_VERSIONS = Table(
    "unusable_versions", extend_schema(STATE_DOCUMENTS, verdict=TEXT)
)


def registration_job(
    feed: Feed, store: Store, tables: Tables, settings: Settings
) -> StreamJob:
    """Build a job that registers each new client when its first logged entry arrives.

    The registry is append-only, so an issued id never changes.
    """
    if not store.has(CLIENTS):
        store.commit(CLIENTS.replace(tables.client_registry))
    if "first_issued_pos" not in store.marks:
        registry_stats = registry.max_client_number(
            store.read(CLIENTS), ids.lenient_number
        ).first()
        store.commit(first_issued_pos=registry_stats.next_pos)
    named_projects_df = filters.filter_named_clients(tables.projects).drop(
        "project_name"
    )
    projects_df = materialize(
        registry.except_registered(named_projects_df, tables.client_registry)
    )
    min_entry_id = F.min("entry_id").alias("entry_id")

    def parse_id(client_id: str) -> Column:
        is_stream_issued = F.col("pos") >= store.marks["first_issued_pos"]
        return F.when(is_stream_issued, ids.parse_issued_id(client_id)).otherwise(
            ids.lenient_number(client_id)
        )

    def process_batch(batch_df: DataFrame) -> list[Change]:
        by_project_df = join_projects(
            batch_df.groupBy("project_id").agg(min_entry_id), projects_df
        )
        by_client_df = checkpoint(by_project_df.groupBy("client").agg(min_entry_id))
        registry_df = store.read(CLIENTS)
        new_df = registry.build_new_client_rows(
            by_client_df, registry_df, projects_df, settings, rule=parse_id
        )
        return [CLIENTS.append(new_df), SIGHTINGS.append(by_client_df)]

    logged_df = filters.filter_scenario(
        feed.read(store.spark, "time_entries"), settings.scenario
    )
    return StreamJob(
        "registration",
        feed,
        logged_df.select("entry_id", "project_id"),
        store,
        process_batch,
    )


def stream_register_clients(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    location: str | None = None,
) -> DataFrame:
    """Register clients from the time entry stream and return the newly registered clients."""
    tables = Tables.open(spark, source)
    store = Store(spark, location)
    registration_job(
        replay_feed(tables, "time_entries", store), store, tables, settings
    ).catch_up()
    return read_stream_registered_clients(store)


def read_stream_registered_clients(store: Store) -> DataFrame:
    """Return the clients registered by the stream, each with its minimum entry id so far."""
    seen_df = store.read(SIGHTINGS).withColumnRenamed("client", "name")
    first_entries_df = seen_df.groupBy("name").agg(
        F.min("entry_id").alias("first_entry_id")
    )
    return join_lookup(
        store.read(CLIENTS).select("name", "client_id"), first_entries_df, "name"
    )


def mirror_job(feed: Feed, store: Store, compact_every: int = 64) -> StreamJob:
    """Build a job that mirrors only the clients in each document's latest valid version.

    Each micro-batch writes only the documents it changes. After `compact_every` batches, the mirror
    tables are compacted to remove superseded rows.
    """

    def process_batch(batch_df: DataFrame) -> list[Change]:
        if len(store.folders(MIRROR_ROWS)) >= compact_every:
            clients_df = read_mirrored_clients(store)
            versions_df = _latest_mirrored_versions(store)
            store.commit(
                MIRROR_ROWS.replace(clients_df), MIRROR_VERSIONS.replace(versions_df)
            )
        validated_df = checkpoint(_validate_versions(batch_df))
        is_valid = F.col("verdict") == "ok"
        versions_df = validated_df.where(is_valid)
        latest_df = versions_df.groupBy("doc_id").agg(
            F.max("doc_version").alias("doc_version"),
            F.max_by("rows", "doc_version").alias("rows"),
        )
        existing_df = _latest_mirrored_versions(store).toDF("held_id", "held_version")
        is_stale = F.expr("doc_id = held_id AND doc_version <= held_version")
        updates_df = checkpoint(latest_df.join(existing_df, is_stale, "left_anti"))
        clients_df = updates_df.select(
            "*", F.posexplode("rows").alias("pos", "row")
        ).select("*", "row.*")
        quarantine_change = UNUSABLE_VERSIONS.append(validated_df.where(~is_valid))
        return [
            MIRROR_ROWS.append(clients_df),
            MIRROR_VERSIONS.append(updates_df),
            quarantine_change,
        ]

    return StreamJob(
        "mirror", feed, feed.read(store.spark, "state_documents"), store, process_batch
    )


def stream_document_sync(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Sync the stream of document versions to the mirror table and return its current clients."""
    store = Store(spark, location)
    feed = replay_feed(Tables.open(spark, source), "state_documents", store)
    mirror_job(feed, store).catch_up()
    return read_mirrored_clients(store)


def read_mirrored_clients(store: Store) -> DataFrame:
    """Return each document's clients as of the last committed micro-batch."""
    mirror_df = store.read(MIRROR_ROWS)
    current_df = join_lookup(
        mirror_df,
        _latest_mirrored_versions(store),
        ["doc_id", "doc_version"],
        "left_semi",
    )
    return current_df.select(*mirror_df.columns)


def _latest_mirrored_versions(store: Store) -> DataFrame:
    versions_df = store.read(MIRROR_VERSIONS)
    return versions_df.groupBy("doc_id").agg(F.max("doc_version").alias("doc_version"))


def _validate_versions(versions_df: DataFrame) -> DataFrame:
    """Return each version's validation result and its clients as `rows`, or else its raw body."""

    def to_client_struct(client: Column) -> Column:
        return F.struct(
            *(documents.read_client_member(client, name) for name in MIRRORED_COLUMNS)
        )

    return documents.parse_documents(versions_df).select(
        "doc_id",
        "doc_version",
        documents.verdict(checks_history=False),
        F.transform("clients", to_client_struct).alias("rows"),
        F.when(F.isnull("clients"), F.col("body")).alias("body"),
    )
