"""Look up, update and append clients in the ordered registry.

The two jobs match names differently. The monthly job trims both names and uses the first matching
row; the weekly job requires an exact match and uses the last.

Most operators accept `per`, the key columns that identify a registry. It is empty for the
firm-wide registry and `["doc_id"]` when each team's document has its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourbook.functions import ids, terms
from hourbook.functions.hours import null_to_zero
from hourbook.functions.text import empty_to_null, null_to_empty, strip
from hourbook.operators.joins import join_lookup
from hourbook.operators.ordering import number_rows
from hourbook.operators.rollups import profile_clients
from hourbook.settings import Settings
from hourbook.sources.schemas import CLIENT_REGISTRY
from hourbook.sources.scratch import checkpoint

# The only columns that a job updates on an existing row.
UPDATED_COLUMNS = ("client_type", "avg_hours", "monthly_hours", "contract_hours")


def match_name(column: str) -> Column:
    """Normalize a name into the monthly job's join key: trimmed, with null replaced by ''."""
    return strip(null_to_empty(column)).alias("match_name")


def first_client_per_name(clients: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return `pos`, `client_id` and `name` of the first registry row for each `match_name`."""
    return clients.groupBy(*per, match_name("name")).agg(
        F.min("pos").alias("pos"),
        F.min_by("client_id", "pos").alias("client_id"),
        F.min_by("name", "pos").alias("name"),
    )


def client_lookup(clients: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return `pos` and `client_id` of the last registry row per exact name, keyed by `client`."""
    named = clients.where(F.col("name").isNotNull())
    return named.groupBy(*per, F.col("name").alias("client")).agg(
        F.max("pos").alias("pos"), F.max_by("client_id", "pos").alias("client_id")
    )


def match_clients_trimmed(
    df: DataFrame, clients: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Add the `pos` of the row that the monthly job updates for each `match_name`; null if none."""
    keys = [*per, "match_name"]
    return df.join(
        first_client_per_name(clients, per).select(*keys, "pos"), keys, "left"
    )


def except_registered(
    names: DataFrame, clients: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Drop rows whose `client` exactly matches a registry name, whether or not it has an id."""
    registered = clients.select(*per, F.col("name").alias("client")).distinct()
    return join_lookup(names, registered, [*per, "client"], "left_anti")


def projects_of_clients(projects: DataFrame, names: DataFrame) -> DataFrame:
    """Keep projects whose client appears in `names`."""
    return join_lookup(
        projects, names.select("client").distinct(), "client", "left_semi"
    )


def enrich_new_clients(names: DataFrame, profile: DataFrame) -> DataFrame:
    """Add `client_type` and `contract_hours`. Clients without a profile default to 'other'."""
    lookup = profile.select(
        "client", F.col("inferred_type").alias("client_type"), "contract_hours"
    )
    return join_lookup(names, lookup, "client", "left").fillna(
        {"client_type": terms.OTHER}
    )


def max_client_number(
    clients: DataFrame, rule: ids.IdRule, per: Sequence[str] = ()
) -> DataFrame:
    """Return each registry's highest numeric id (at least 0) as `max_number`, and `next_pos`."""
    return clients.groupBy(*per).agg(
        F.greatest(F.max(rule("client_id")), F.lit(0)).alias("max_number"),
        null_to_zero(F.max("pos") + 1).alias("next_pos"),
    )


def assign_client_ids(
    new_clients: DataFrame,
    clients: DataFrame,
    rule: ids.IdRule,
    per: Sequence[str] = (),
    order: Sequence[str] = ("client",),
) -> DataFrame:
    """Assign consecutive `pos` and `client_id` values after the registry's current maximums.

    Gaps are never reused. The firm-wide registry can gain any number of clients, so they are
    numbered in parallel. Per-document registries use a window, as they are bounded by the size of
    one document.
    """
    offsets = max_client_number(clients, rule, per)
    offset = F.struct("max_number", "next_pos").alias("_end")
    if per:
        row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
        numbered = new_clients.withColumn("_place", row_number).join(
            offsets.select(*per, offset), list(per), "left"
        )
    else:
        numbered = number_rows(new_clients, order, "_place").withColumn(
            "_end", offsets.select(offset).scalar()
        )
    return numbered.select(
        *new_clients.columns,
        (null_to_zero("_end.next_pos") + F.col("_place") - 1).alias("pos"),
        ids.increment_id(null_to_zero("_end.max_number"), F.col("_place")).alias(
            "client_id"
        ),
    )


def new_client_defaults(new_clients: DataFrame, added_date: date | Column) -> DataFrame:
    """Expand each `client` into a full registry row, marked as auto-added on `added_date`."""
    renamed = new_clients.withColumnRenamed("client", "name")
    missing_fields = (
        field for field in CLIENT_REGISTRY if field.name not in renamed.columns
    )
    null_cols = {
        field.name: F.lit(None).cast(field.dataType) for field in missing_fields
    }
    defaults = {
        "avg_hours": F.lit(0.0),
        "auto_added": F.lit(True),
        "added_date": F.lit(added_date),
    }
    return renamed.withColumns(null_cols | defaults)


def append_clients(clients: DataFrame, new_clients: DataFrame) -> DataFrame:
    """Append new rows to the registry, filling missing columns with null."""
    return clients.unionByName(new_clients, allowMissingColumns=True).select(
        *clients.columns
    )


def build_new_client_rows(
    names: DataFrame,
    clients: DataFrame,
    projects: DataFrame,
    settings: Settings,
    per: Sequence[str] = (),
    rule: ids.IdRule = ids.lenient_number,
) -> DataFrame:
    """Build the rows that the weekly job appends, one for each unregistered `client`."""
    unregistered = except_registered(
        names.select(*per, "client").distinct(), clients, per
    )
    profile = profile_clients(
        projects_of_clients(projects, unregistered), settings.statuses
    )
    enriched = checkpoint(enrich_new_clients(unregistered, profile))
    new_clients = assign_client_ids(enriched, clients, rule, per)
    return new_client_defaults(new_clients, settings.run_date)


def net_updates(
    summary: DataFrame, per: Sequence[str] = (), order: Sequence[str] = ("client",)
) -> DataFrame:
    """Collapse summary rows into one update per `match_name`, as if applied in `order`.

    Names that are equal after trimming update the same registry row. Their values are not summed:
    each field is last-write-wins. The first type is also kept, because a blank type is filled only
    once. The first spelling is kept as `client`, the name under which a new row would be inserted.
    """
    sort_key = F.struct(*order)
    is_monthly = F.col("inferred_type") == terms.MONTHLY

    def last_where(column: str, condition: Column) -> Column:
        return F.max_by(column, F.when(condition, sort_key))

    return summary.groupBy(*per, match_name("client")).agg(
        F.min_by("client", sort_key).alias("client"),
        F.count("*").alias("spellings"),
        F.min_by("inferred_type", sort_key).alias("first_type"),
        F.max_by("inferred_type", sort_key).alias("last_type"),
        last_where("average", is_monthly).alias("new_monthly_hours"),
        last_where("average", ~is_monthly).alias("new_avg_hours"),
        last_where("contract_hours", F.col("contract_hours").isNotNull()).alias(
            "new_contract_hours"
        ),
    )


def route_average(matched: DataFrame) -> DataFrame:
    """Write each average to the field for its inferred type, leaving the other field unchanged."""
    fields = ("monthly_hours", "avg_hours")
    return matched.withColumns(
        {field: F.coalesce(f"new_{field}", field) for field in fields}
    )


def update_client_type(matched: DataFrame) -> DataFrame:
    """Apply the inferred type to auto-added clients and to clients with a blank type.

    An existing type on a manually added client is never overwritten.
    """
    is_blank = empty_to_null("client_type").isNull()
    inferred = F.when(F.col("auto_added"), F.col("last_type")).when(
        is_blank, F.col("first_type")
    )
    return matched.withColumn("client_type", F.coalesce(inferred, "client_type"))


def update_contract_hours(matched: DataFrame) -> DataFrame:
    """Update contract hours where a new value exists. Null never overwrites a stored value."""
    return matched.withColumn(
        "contract_hours", F.coalesce("new_contract_hours", "contract_hours")
    )


def apply_updates(matched: DataFrame) -> DataFrame:
    """Apply the net update joined to each registry row, if any."""
    return update_contract_hours(update_client_type(route_average(matched)))


def join_updates(
    clients: DataFrame, updates: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Left join registry rows to their matched updates on `pos`."""
    return clients.join(updates.drop("client"), [*per, "pos"], "left")


def monthly_patches(
    clients: DataFrame, summary: DataFrame, run_date: date, per: Sequence[str]
) -> DataFrame:
    """Return the changes `merge_client_registry` makes, as rows with unchanged fields set to null.

    `is_new` flags inserted rows, and `spellings` counts the summary rows merged into each row.
    """
    compared_cols = (*UPDATED_COLUMNS, "auto_added")
    stored = F.min(F.struct("pos", *compared_cols)).alias("stored")
    first_rows = clients.groupBy(*per, match_name("name")).agg(stored)
    updates = net_updates(summary, per).join(first_rows, [*per, "match_name"], "left")
    updates = checkpoint(updates.withColumn("is_new", F.isnull("stored")))
    inserts = assign_client_ids(
        updates.where("is_new"), clients, ids.strict_number, per
    )
    matched = updates.where("NOT is_new").select("*", "stored.*")
    merged = apply_updates(
        append_clients(new_client_defaults(inserts, run_date), matched)
    )
    changes = {name: F.nullif(name, f"stored.{name}") for name in compared_cols}
    return merged.withColumns(changes).select(
        *per, *CLIENT_REGISTRY.names, "is_new", "spellings"
    )


def merge_client_registry(
    clients: DataFrame, summary: DataFrame, run_date: date, per: Sequence[str] = ()
) -> DataFrame:
    """Upsert a client summary into the registry. Existing rows are never deleted."""
    updates = checkpoint(match_clients_trimmed(net_updates(summary, per), clients, per))
    unmatched = updates.where(F.col("pos").isNull()).drop("pos")
    inserts = assign_client_ids(unmatched, clients, ids.strict_number, per)
    merged = append_clients(
        join_updates(clients, updates, per), new_client_defaults(inserts, run_date)
    )
    return apply_updates(merged).select(*clients.columns)
