"""Checks for orphaned foreign keys and for labels that the jobs would not recognise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.text import normalize_text, empty_to_null
from hourbook.operators.listing import stack
from hourbook.settings import (
    DEFAULTS,
    MAINTENANCE_KIND,
    PROJECT_KIND,
    STATUSES,
    Settings,
)
from hourbook.sources.tables import Source, Tables

# Relation name -> (child table, key column, parent table).
FOREIGN_KEYS = {
    "entry_project": ("time_entries", "project_id", "projects"),
    "entry_staff": ("time_entries", "staff_id", "staff"),
    "team_staff": ("team_codes", "staff_code", "staff"),
    "team_analyst": ("team_codes", "staff_code", "analyst_map"),
    "rule_client": ("client_rules", "client", "projects"),
    "progress_client": ("stored_progress", "client_id", "client_registry"),
    "progress_analyst": ("stored_progress", "analyst_id", "analyst_map"),
}


def _count_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("row_count"))


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign key values, including null, that have no match in the parent table."""
    tables = Tables.open(spark, source)
    orphans = {}
    for relation, (child_table, column, parent_table) in FOREIGN_KEYS.items():
        child_keys = _count_values(getattr(tables, child_table), column)
        parent_keys = getattr(tables, parent_table).select(column).distinct()
        orphans[relation] = child_keys.join(parent_keys, column, "left_anti").select(
            F.col(column).cast("string").alias("missing_key"), "row_count"
        )
    return stack("relation", orphans)


def label_spelling_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each distinct scenario, status and kind value against the known labels.

    A 'variant' matches a known label only after normalization.
    """
    tables = Tables.open(spark, source)
    fields = {
        "scenario": (tables.time_entries, [settings.scenario]),
        "status": (tables.projects, list(STATUSES)),
        "kind": (tables.projects, [MAINTENANCE_KIND, PROJECT_KIND]),
    }
    observed, expected = {}, {}
    for field, (df, labels) in fields.items():
        observed[field] = _count_values(df, field).toDF("label", "row_count")
        expected[field] = spark.tvf.explode(F.lit(labels)).toDF("known_label")
    observed_labels = stack("field", observed).withColumn(
        "folded", normalize_text("label")
    )
    known_labels = stack("field", expected).withColumn(
        "folded", normalize_text("known_label")
    )
    match_type = (
        F.when(F.col("label") == F.col("known_label"), "exact")
        .when(F.col("known_label").isNotNull(), "variant")
        .when(empty_to_null("folded").isNull(), "blank")
        .otherwise("other")
    )
    joined = observed_labels.join(
        F.broadcast(known_labels), ["field", "folded"], "left"
    )
    return joined.select(
        "field", "label", "row_count", "known_label", match_type.alias("verdict")
    )
