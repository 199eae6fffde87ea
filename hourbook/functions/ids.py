"""Column expressions for client IDs, which are 'c' plus a number unless entered manually."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourbook.functions.text import strip

ID_PREFIX = "c"
KEY_SEPARATOR = ":"

IdRule = Callable[[str], Column]


def _strip_id_prefix(client_id: str) -> Column:
    suffix = F.substr(client_id, F.lit(len(ID_PREFIX) + 1))
    return F.when(F.col(client_id).startswith(ID_PREFIX), suffix)


def strict_number(client_id: str = "client_id") -> Column:
    """Parse an ID by the monthly job's rule: the whole suffix must be a 64-bit integer."""
    number = F.regexp_substr(
        strip(_strip_id_prefix(client_id)), F.lit(r"\A[+-]?[0-9]+\z")
    )
    return number.try_cast("bigint")


def lenient_number(client_id: str = "client_id") -> Column:
    """Parse an ID by the weekly job's rule: drop non-digits from the suffix, so 'c12b3' is 123."""
    return F.regexp_replace(_strip_id_prefix(client_id), "[^0-9]", "").try_cast(
        "bigint"
    )


def parse_issued_id(client_id: str = "client_id") -> Column:
    """Parse the number in an ID generated by `increment_id`, which may exceed the 64-bit range."""
    return _strip_id_prefix(client_id).try_cast("decimal(20,0)")


def increment_id(number: Column, increment: Column | int = 1) -> Column:
    """Return the ID for `number + increment`, even if the sum exceeds the 64-bit range."""
    return F.concat(
        F.lit(ID_PREFIX), (number.cast("decimal(20,0)") + increment).cast("string")
    )


def progress_key(
    client_id: str = "client_id", analyst_id: str = "analyst_id"
) -> Column:
    """Build the composite key under which a document stores a client-analyst pair's hours."""
    return F.concat(client_id, F.lit(KEY_SEPARATOR), analyst_id)


def split_progress_key(key: str = "progress_key") -> tuple[Column, Column]:
    """Split a key into its client ID and analyst ID; both are null if it has no separator.

    Only client IDs can contain the separator, so the key is split on its last occurrence.
    """
    analyst_id = F.when(
        F.col(key).contains(KEY_SEPARATOR), F.substring_index(key, KEY_SEPARATOR, -1)
    )
    return F.left(key, F.length(key) - F.length(analyst_id) - 1), analyst_id
