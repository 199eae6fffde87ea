"""Read and update the members of JSON objects stored as `map<string,variant>`.

Unlike a struct, a map preserves unknown members and distinguishes a missing member from a null
one. The accessors are strictly typed: they return null for a value of another JSON type, whereas
a plain cast would coerce "12" to a number or 5 to a string.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourbook.functions.verbatim import PLACEHOLDER_MARKER, original

JSON_OBJECT_TYPE = "map<string,variant>"


def as_object(value: Column) -> Column:
    """Return a JSON object as a map of its members."""
    return value.try_cast(JSON_OBJECT_TYPE)


def as_string(value: Column) -> Column:
    """Return the decoded text of a JSON string."""
    text = value.try_cast("string")
    decoded = F.when(
        text.startswith(PLACEHOLDER_MARKER), _decode_json_string(original(text))
    ).otherwise(text)
    return F.when(F.schema_of_variant(value) == "STRING", decoded)


def as_number(value: Column) -> Column:
    """Return a JSON number as a double."""
    is_string_or_boolean = F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    placeholder_number = original(value.try_cast("string")).try_cast("double")
    return F.when(is_string_or_boolean, placeholder_number).otherwise(
        value.try_cast("double")
    )


def as_boolean(value: Column) -> Column:
    """Return a JSON `true` or `false` as a boolean."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_date(value: Column) -> Column:
    """Parse a JSON string that consists of exactly one valid YYYY-MM-DD date."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    return F.regexp_substr(as_string(value), F.lit(pattern)).try_cast("date")


def or_empty_object(members: Column) -> Column:
    """Replace a null object with `{}`."""
    return F.coalesce(members, F.create_map().cast(JSON_OBJECT_TYPE))


def build_object(values: Mapping[str, Column]) -> Column:
    """Build an object from variant columns, omitting null values."""
    map_args = [arg for name, value in values.items() for arg in (F.lit(name), value)]
    return F.map_filter(F.create_map(*map_args), lambda _, value: value.isNotNull())


def with_members(members: Column, updates: Column) -> Column:
    """Upsert `updates` into the object, leaving all other members unchanged."""
    return F.map_zip_with(
        or_empty_object(members), updates, lambda _, old, new: F.coalesce(new, old)
    )


def member_entries(members: Column | str) -> Column:
    """Return the `key` and `value` of each member, decoding names replaced by placeholders."""

    def decode_entry(entry: Column) -> Column:
        quoted_key = F.rtrim(
            original(F.variant_get(entry.value, "$[0]", "string")), F.lit(":")
        )
        value = F.variant_get(entry.value, "$[1]", "variant").alias("value")
        decoded_entry = F.struct(_decode_json_string(quoted_key).alias("key"), value)
        return F.when(
            entry.key.startswith(PLACEHOLDER_MARKER), decoded_entry
        ).otherwise(entry)

    return F.transform(F.map_entries(members), decode_entry)


def member_names(members: Column | str) -> Column:
    """Return the object's member names, sorted by code point and joined with commas."""
    return F.array_join(F.sort_array(member_entries(members)["key"]), ",")


def _decode_json_string(json: Column) -> Column:
    return F.when(json.startswith('"'), F.try_parse_json(json).cast("string"))
