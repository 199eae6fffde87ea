"""Steps that parse, serialize and persist the state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.operators import assembly, documents
from hourbook.operators.listing import list_state
from hourbook.plans import exchange
from hourbook.sources.documents import read_document_files, write_document_files
from hourbook.sources.scratch import new_scratch_path
from hourbook.sources.state import State, load_state, state_changes
from hourbook.sources.store import Store
from hourbook.sources.tables import Source, Tables


def _parse_all_versions(spark: SparkSession, source: Source) -> DataFrame:
    return documents.parse_documents(Tables.open(spark, source).state_documents)


def scan_state_documents(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Write each document's latest version to its own file and read it back as the team jobs do."""
    output_dir = str(location or new_scratch_path(spark, "documents"))
    latest_df = documents.get_latest_versions(
        Tables.open(spark, source).state_documents
    )
    write_document_files(latest_df, output_dir)
    return read_document_files(spark, output_dir).select("doc_id", "body")


def filter_valid_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return the document versions whose client list is valid for the monthly job."""
    valid_df = documents.filter_valid_documents(_parse_all_versions(spark, source))
    return valid_df.select("doc_id", "doc_version", "body")


def explode_clients(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each document version into one row per client, as parsed by the jobs."""
    return documents.explode_clients(
        _parse_all_versions(spark, source), "doc_version"
    ).drop("members")


def build_progress_map(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize the stored hours per team and month to the JSON object used in state documents."""
    progress_df = exchange.state_by_team(Tables.open(spark, source)).progress
    return assembly.build_progress_map(progress_df, "month_key").withColumn(
        "pairs", F.to_json("pairs")
    )


def assemble_state_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Build the team documents that an export of the firm-wide state would write."""
    return exchange.team_documents(Tables.open(spark, source))


def sink_state(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Commit the full input state as a new store version and read it back as rows."""
    store = Store(spark, location)
    store.commit(*state_changes(store, State.of(Tables.open(spark, source))))
    return list_state(
        load_state(store), ["avg_hours", "monthly_hours", "auto_added", "extra"]
    )
