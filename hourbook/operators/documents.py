"""Parse JSON documents and flatten them into rows.

A team's document looks like this, with any number of additional members at every level:

    {"clients": [{"id": "c1", "name": "...", "avgHrs": 7.5}],
     "weeklyProgress": {"202605": {"date": "2026-05-11", "progress": {"c1:ana": 3.5}}}}

Users and other programs edit these documents, so they are not assumed to match this schema.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions import ids, verbatim
from hourbook.functions.members import (
    JSON_OBJECT_TYPE,
    as_boolean,
    as_date,
    as_number,
    as_object,
    as_string,
    member_entries,
)

# JSON member names used by the display app.
CLIENT_LIST = "clients"
HISTORY = "weeklyProgress"
SNAPSHOT_DATE = "date"
SNAPSHOT_PAIRS = "progress"

# Maps each registry column to its JSON member in a client object and the reader for its type.
CLIENT_MEMBERS = {
    "client_id": ("id", as_string),
    "name": ("name", as_string),
    "client_type": ("type", as_string),
    "avg_hours": ("avgHrs", as_number),
    "monthly_hours": ("monthlyHrs", as_number),
    "contract_hours": ("contractHrs", as_number),
    "auto_added": ("autoAdded", as_boolean),
    "added_date": ("addedDate", as_date),
}


def get_latest_versions(documents: DataFrame) -> DataFrame:
    """Return the latest version of each document."""
    return documents.groupBy("doc_id").agg(
        F.max("doc_version").alias("doc_version"),
        F.max_by("body", "doc_version").alias("body"),
    )


def _evaluate_once(expr: Column) -> Column:
    """Prevent Spark from inlining an expensive expression into every filter that references it."""
    return F.explode(F.array(expr))


def parse_objects(df: DataFrame, column: str) -> DataFrame:
    """Parse a column of JSON strings once, without failing on any input. Adds these columns:

    - `readable`: whether the string is exactly one JSON value.
    - `too_large`: whether it is readable but exceeds Spark's size limit for a single value.
    - `members`: the top-level members, if it is an object.

    Only strings that Spark rejects or might parse lossily are sent to a Python UDF, which
    validates them and protects their content from being altered.
    """

    @F.arrow_udf("string")
    def protect(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return texts
        return pa.array(map(verbatim.protect, texts.to_pylist()), pa.string())

    # Spark's parser ignores trailing content after the first value. To detect it, wrap the text in
    # an array followed by its own hash, which is the second element only for a single value.
    text, checksum = F.col(column), F.xxhash64(column)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    parsed_natively = F.try_variant_get("_sealed", "$[1]", "bigint").eqNullSafe(
        checksum
    )
    native_members = F.when(
        parsed_natively, F.try_variant_get("_sealed", "$[0]", JSON_OBJECT_TYPE)
    )
    protected = F.try_parse_json("_protected")
    result = F.struct(
        (parsed_natively | F.isnotnull("_protected")).alias("readable"),
        (F.isnotnull("_protected") & protected.isNull()).alias("too_large"),
        native_members.otherwise(as_object(protected)).alias("members"),
    )
    parsed = F.when(~text.rlike(verbatim.LOSSY_JSON_PATTERN), F.try_parse_json(wrapped))
    return (
        df.withColumn("_sealed", _evaluate_once(parsed))
        .withColumn("_protected", protect(F.when(~parsed_natively, text)))
        .select(*df.columns, F.inline(F.array(result)))
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each `body`. Adds the columns from `parse_objects`, plus:

    - `clients`: the members of each client, if the client list is an array of objects.
    - `history`: the monthly snapshots by month key, if the history is an object.
    """
    elements = F.col("members")[CLIENT_LIST].try_cast(f"array<{JSON_OBJECT_TYPE}>")
    return (
        parse_objects(documents, "body")
        .withColumn("_elements", _evaluate_once(elements))
        .withColumn(
            "clients", F.when(F.forall("_elements", F.isnotnull), F.col("_elements"))
        )
        .withColumn("history", as_object(F.col("members")[HISTORY]))
        .drop("_elements")
    )


def verdict(require_clients: bool = True, checks_history: bool = True) -> Column:
    """Return the first validation error of a parsed document, or 'ok'.

    Args:
        require_clients: Whether to treat a missing client list as an error rather than as empty.
        checks_history: Whether to treat a non-object history as an error.
    """
    has_clients = F.map_contains_key("members", CLIENT_LIST)
    has_history = F.map_contains_key("members", HISTORY)
    return (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("too_large"), "too_large")
        .when(F.col("members").isNull(), "not_object")
        .when(~has_clients & require_clients, "no_clients")
        .when(has_clients & F.col("clients").isNull(), "bad_clients")
        .when(has_history & F.col("history").isNull() & checks_history, "bad_history")
        .otherwise("ok")
        .alias("verdict")
    )


def filter_valid_documents(parsed: DataFrame) -> DataFrame:
    """Keep parsed documents that have a valid client list, including an empty one."""
    return parsed.where(F.col("clients").isNotNull())


def read_client_member(members: Column, column: str) -> Column:
    """Read a registry column from a client object; null if missing, null or of the wrong type."""
    member, reader = CLIENT_MEMBERS[column]
    return reader(members[member]).alias(column)


def unknown_members(members: Column | str) -> Column:
    """Return the members of a client object that do not map to a registry column."""
    known_members = [member for member, _ in CLIENT_MEMBERS.values()]
    return F.map_filter(members, lambda name, _: ~name.isin(known_members))


def explode_clients(parsed: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per client with `doc_id`, `pos`, the registry columns and raw `members`."""
    client_lists = parsed.select("doc_id", *extra_cols, "clients")
    doc_cols = client_lists.columns[:-1]
    exploded = client_lists.select(
        *doc_cols, F.posexplode("clients").alias("pos", "members")
    )
    typed_cols = (
        read_client_member(F.col("members"), column) for column in CLIENT_MEMBERS
    )
    return exploded.select(
        *doc_cols, F.col("pos").cast("bigint"), *typed_cols, "members"
    )


def explode_months(parsed: DataFrame) -> DataFrame:
    """Return one row per monthly snapshot with `date_text`, `snapshot_date` and the `pairs` map."""
    entries = F.inline(member_entries("history")).alias("month_key", "month")
    months = parsed.select("doc_id", entries)
    month = F.col("month")
    return months.withColumn("month", as_object(month)).select(
        "doc_id",
        "month_key",
        as_string(month[SNAPSHOT_DATE]).alias("date_text"),
        as_date(month[SNAPSHOT_DATE]).alias("snapshot_date"),
        as_object(month[SNAPSHOT_PAIRS]).alias("pairs"),
    )


def explode_progress(months: DataFrame) -> DataFrame:
    """Return one row per month and progress key, with its client id, analyst id and `hours`."""
    client_id, analyst_id = ids.split_progress_key()
    entries = F.inline(member_entries("pairs")).alias("progress_key", "hours")
    pairs = months.select("doc_id", "month_key", entries)
    return pairs.withColumns(
        {
            "client_id": client_id,
            "analyst_id": analyst_id,
            "hours": as_number(F.col("hours")),
        }
    )
