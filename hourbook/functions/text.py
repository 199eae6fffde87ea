"""Column expressions for trimming, normalizing and matching free text."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four ASCII separators. By default, Spark's `trim` removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_collation(text: Column | str) -> Column:
    """Reset the text's collation to the default, UTF8_BINARY."""
    return F.collate(text, "UTF8_BINARY")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def label(text: Column | str) -> Column:
    """Lowercase and trim the text, preserving accents."""
    return strip(F.lower(text))


def matches_label(text: Column | str, word: str) -> Column:
    """Return whether the text equals an ASCII word, ignoring case and surrounding whitespace."""
    padding = f"[{WHITE_SPACE}]*"
    return F.rlike(text, F.lit(rf"(?i)\A{padding}{re.escape(word)}{padding}\z"))


def mentions(text: Column | str, word: str) -> Column:
    """Return whether the text contains an ASCII word as a substring, ignoring case."""
    return F.rlike(text, F.lit(f"(?i){re.escape(word)}"))


def normalize_text(text: Column | str) -> Column:
    """Normalize text for comparison: lowercase it, remove accents and collapse whitespace.

    Spark has no Unicode normalization, so that step runs as an Arrow kernel in a Python worker.
    Apply this to distinct values or dimension rows rather than to every row of a fact table.
    """

    @F.arrow_udf("string")
    def decompose(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    unaccented = F.regexp_replace(decompose(text), r"\p{Mn}", "")
    return F.trim(F.regexp_replace(F.lower(unaccented), f"[{WHITE_SPACE}]+", " "))
