"""Audits of team document version history: validation, change detection and lost updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.functions.members import or_empty_object
from hourbook.operators import documents
from hourbook.operators.documents import CLIENT_MEMBERS, read_client_member
from hourbook.operators.ordering import with_previous
from hourbook.sources.schemas import DOUBLE, LONG, TEXT, schema
from hourbook.sources.scratch import checkpoint
from hourbook.sources.store import Store, Table
from hourbook.sources.tables import Source, Tables

COMPARED_COLUMNS = (
    "name",
    "client_type",
    "avg_hours",
    "monthly_hours",
    "contract_hours",
)
TERMS_COLUMNS = ("client_type", "contract_hours")

TERMS_HISTORY = Table(
    "client_terms_history",
    schema(
        doc_id=LONG,
        client_id=TEXT,
        from_version=LONG,
        to_version=LONG,
        client_type=TEXT,
        contract_hours=DOUBLE,
    ),
)


def validate_state_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return each saved version's validation result, client and month counts, and current flag."""
    versions = Tables.open(spark, source).state_documents
    current_versions = versions.groupBy("doc_id").agg(
        F.max("doc_version").alias("doc_version"), F.lit(True).alias("is_current")
    )
    month_count = F.when(
        F.col("verdict") == "ok", F.size(or_empty_object(F.col("history")))
    )
    validated = documents.parse_documents(versions).select("*", documents.verdict())
    with_counts = validated.select(
        "doc_id",
        "doc_version",
        "verdict",
        F.array_size("clients").cast("bigint").alias("client_count"),
        month_count.cast("bigint").alias("month_count"),
    )
    return (
        with_counts.join(current_versions, ["doc_id", "doc_version"], "left")
        .fillna({"is_current": False})
        .select(
            "doc_id",
            "doc_version",
            "verdict",
            "is_current",
            "client_count",
            "month_count",
        )
    )


def _clients_by_id(valid_versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each version with `by_id`, mapping each client id to its first record's columns."""

    def to_client_record(members: Column, pos: Column) -> Column:
        state = F.struct(*(read_client_member(members, column) for column in columns))
        return F.struct(
            read_client_member(members, "client_id"), pos, state.alias("state")
        )

    def is_first_occurrence(record: Column, index: Column) -> Column:
        is_duplicate = record.client_id.eqNullSafe(
            F.get("sightings", index - 1).client_id
        )
        return (record.client_id != "") & ~is_duplicate

    return (
        valid_versions.withColumn(
            "sightings", F.sort_array(F.transform("clients", to_client_record))
        )
        .withColumn("firsts", F.filter("sightings", is_first_occurrence))
        .select(
            "doc_id",
            "doc_version",
            F.map_from_arrays("firsts.client_id", "firsts.state").alias("by_id"),
        )
    )


def client_changes(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Diff consecutive valid versions, returning one row per version and changed client.

    `before` and `after` hold the compared columns, and are null where the client is absent. A
    document's first version adds all its clients and has no `previous_version`. Versions are
    compared as maps before exploding, so unchanged clients never produce rows.
    """
    valid_versions = documents.filter_valid_documents(
        documents.parse_documents(versions)
    )
    client_maps = checkpoint(_clients_by_id(valid_versions, columns))
    version_pairs = with_previous(
        client_maps, ["doc_id"], ["doc_version"], ["doc_version", "by_id"]
    )
    state_pairs = F.map_zip_with(
        F.coalesce("previous.by_id", F.create_map()),
        "by_id",
        lambda _, before, after: F.struct(before.alias("before"), after.alias("after")),
    )
    changed_pairs = F.map_filter(
        state_pairs, lambda _, pair: ~pair.before.eqNullSafe(pair.after)
    )
    return version_pairs.select(
        "doc_id",
        "doc_version",
        F.col("previous.doc_version").alias("previous_version"),
        F.explode(changed_pairs).alias("client_id", "pair"),
    ).select("doc_id", "doc_version", "previous_version", "client_id", "pair.*")


def _changes_after_first_version(spark: SparkSession, source: Source) -> DataFrame:
    changes = client_changes(
        Tables.open(spark, source).state_documents, COMPARED_COLUMNS
    )
    return changes.where(F.col("previous_version").isNotNull())


def _change_type(added: str, removed: str, changed: str) -> Column:
    is_added = F.col("before").isNull()
    is_removed = F.col("after").isNull()
    return F.when(is_added, added).when(is_removed, removed).otherwise(changed)


def document_version_changes(spark: SparkSession, source: Source) -> DataFrame:
    """List the clients added, removed or changed in each version, with the changed `members`."""
    changed_members = (
        F.when(~F.col("before")[column].eqNullSafe(F.col("after")[column]), member)
        for member, column in sorted(
            (CLIENT_MEMBERS[column][0], column) for column in COMPARED_COLUMNS
        )
    )
    members = F.when(F.col("change") == "changed", F.concat_ws(",", *changed_members))
    return (
        _changes_after_first_version(spark, source)
        .withColumn("change", _change_type("added", "removed", "changed"))
        .select(
            "doc_id", "doc_version", "client_id", "change", members.alias("members")
        )
    )


def lost_document_updates(spark: SparkSession, source: Source) -> DataFrame:
    """Find edits reverted by the next version, which indicates a write based on a stale read."""
    edits = checkpoint(_changes_after_first_version(spark, source))
    next_edits = edits.select(
        "doc_id",
        "client_id",
        F.col("previous_version").alias("lost_version"),
        F.col("doc_version").alias("undone_by"),
        F.col("after").alias("restored"),
    )
    join_keys = ["doc_id", "client_id", "lost_version"]
    return (
        edits.withColumnRenamed("doc_version", "lost_version")
        .join(next_edits, join_keys)
        .where(F.col("restored").eqNullSafe(F.col("before")))
        .select(
            *join_keys,
            "undone_by",
            _change_type("addition", "removal", "edit").alias("loss"),
        )
    )


def client_terms_history(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Save and return the SCD Type 2 history of each client's type and contract hours.

    Each row is valid from `from_version` (inclusive) to `to_version` (exclusive), which is null
    for current rows. A row is also closed when the client is removed.
    """
    changes = client_changes(Tables.open(spark, source).state_documents, TERMS_COLUMNS)
    client_window = Window.partitionBy("doc_id", "client_id").orderBy("doc_version")
    ranges = (
        changes.withColumn("to_version", F.lead("doc_version").over(client_window))
        .where(F.col("after").isNotNull())
        .select("*", "after.*", F.col("doc_version").alias("from_version"))
    )
    store = Store(spark, location)
    store.commit(TERMS_HISTORY.replace(ranges))
    return store.read(TERMS_HISTORY)
