"""Merge per-team documents into a single firm-wide registry and history.

Client ids are only unique within a document, so clients are matched by trimmed name and assigned
new ids. An analyst on several teams appears in several documents, so hours are never summed across
documents: for each month, client and analyst, the document with the latest snapshot is used.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions import ids
from hourbook.functions.text import empty_to_null, strip
from hourbook.operators import documents
from hourbook.operators.joins import join_lookup
from hourbook.operators.listing import stack
from hourbook.operators.ordering import top_n_per_group, number_rows
from hourbook.plans import exchange
from hourbook.sources.schemas import LONG, TEXT, schema
from hourbook.sources.scratch import Workspace
from hourbook.sources.state import State, load_state, state_changes
from hourbook.sources.store import Store, Table
from hourbook.sources.tables import Source, Tables

log = logging.getLogger(__name__)

PAIR_KEY = ["month_key", "client_id", "analyst_id"]

ID_MAP = Table(
    "client_id_map", schema(doc_id=LONG, pos=LONG, old_id=TEXT, client_id=TEXT)
)
PAIR_SOURCES = Table(
    "pair_sources", schema(doc_id=LONG, **dict.fromkeys(PAIR_KEY, TEXT))
)

# Depending on `record`, `item` holds the document verdict, client position or progress key.
EXCLUDED_RECORDS = Table(
    "left_out", schema(record=TEXT, doc_id=LONG, month_key=TEXT, item=TEXT)
)


def merge_documents(tables: Tables, store: Store) -> None:
    """Commit the merged state for the firm-wide jobs, plus the id map, lineage and exclusions."""
    with Workspace(tables.spark) as workspace:
        parsed = exchange.current_documents(tables)
        verdict = documents.verdict(checks_history=False)
        parsed = workspace.table(parsed.select("doc_id", "clients", "history", verdict))
        doc_clients = exchange.registry_rows(parsed).withColumnRenamed(
            "client_id", "old_id"
        )
        doc_clients = workspace.table(
            doc_clients.withColumn("name", empty_to_null(strip("name")))
        )

        deduplicated = top_n_per_group(
            doc_clients.dropna(subset="name"), ["name"], ["doc_id", "pos"], 1
        )
        numbered = number_rows(deduplicated.drop("place"), ["name"])
        row_num = F.col("place")
        clients = numbered.withColumns(
            {"pos": row_num - 1, "client_id": ids.increment_id(row_num, 0)}
        )
        id_map = workspace.table(
            doc_clients.join(clients.select("name", "client_id"), "name", "left")
        )

        months = documents.explode_months(parsed)
        pairs = workspace.table(
            _remap_client_ids(documents.explode_progress(months), id_map)
        )
        totals = (
            pairs.where("counts")
            .groupBy("doc_id", *PAIR_KEY)
            .agg(F.sum("hours").alias("hours"))
        )
        dated_totals = totals.join(months.drop("pairs"), ["doc_id", "month_key"])
        latest_first = [F.desc_nulls_last("snapshot_date"), "doc_id"]
        latest_pairs = workspace.table(
            top_n_per_group(dated_totals, PAIR_KEY, latest_first, 1)
        )
        snapshots = months.groupBy("month_key").agg(
            F.max("snapshot_date").alias("snapshot_date")
        )

        excluded = {
            "document": parsed.where("verdict != 'ok'").selectExpr(
                "doc_id", "verdict AS item"
            ),
            "client": doc_clients.where("name IS NULL").selectExpr(
                "doc_id", "string(pos) AS item"
            ),
            "pair": pairs.where("NOT counts").withColumnRenamed("progress_key", "item"),
        }
        store.commit(
            *state_changes(store, State(clients, snapshots, latest_pairs)),
            ID_MAP.replace(id_map.dropna(subset="client_id")),
            PAIR_SOURCES.replace(latest_pairs),
            EXCLUDED_RECORDS.replace(stack("record", excluded)),
        )
    excluded_counts = dict(
        store.read(EXCLUDED_RECORDS).groupBy("record").count().collect()
    )
    log.info(
        "Documents merged into %s. Left out: %s",
        store.location,
        excluded_counts or "nothing",
    )


def merge_team_documents(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Merge all documents and return the stored clients and hours with their source `doc_id`."""
    store = Store(spark, location)
    merge_documents(Tables.open(spark, source), store)
    state = load_state(store)
    client_sources = (
        store.read(ID_MAP).groupBy("client_id").agg(F.min("doc_id").alias("doc_id"))
    )
    names = state.clients.select("client_id", "name")
    clients = state.clients.withColumnRenamed("contract_hours", "hours")
    records = {
        "client": clients.join(client_sources, "client_id"),
        "progress": state.progress.join(store.read(PAIR_SOURCES), PAIR_KEY).join(
            names, "client_id"
        ),
    }
    key_cols = ("record", "client_id", "month_key", "analyst_id")
    return stack("record", records).select(
        *key_cols, "name", "client_type", "hours", "doc_id"
    )


def _remap_client_ids(pairs: DataFrame, id_map: DataFrame) -> DataFrame:
    """Map old client ids to new ids and flag valid pairs in the `counts` column.

    If several clients in a document share an old id, the first by position is used.
    """
    join_keys = ["doc_id", "old_id"]
    lookup = id_map.where("old_id != ''").groupBy(*join_keys)
    lookup = lookup.agg(F.min_by("client_id", "pos").alias("client_id"))
    remapped = join_lookup(
        pairs.withColumnRenamed("client_id", "old_id"), lookup, join_keys, "left"
    )
    has_ids = F.isnotnull("client_id") & empty_to_null("analyst_id").isNotNull()
    return remapped.withColumn("counts", has_ids & F.isnotnull("hours"))
