"""Arithmetic on hours.

Hours are summed and compared as decimals, so results don't depend on partitioning. They are cast
to double only for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_zero(amount: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: str = "hours", where: Column | None = None) -> Column:
    """Sum `amount` over a group, optionally filtered by `where`. Return 0 instead of null."""
    return null_to_zero(
        F.sum(amount if where is None else F.when(where, F.col(amount)))
    )


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles, treating null elements as 0."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + null_to_zero(x))


def to_hundredths(amount: str = "hours") -> Column:
    """Convert hours to integer hundredths, which are as exact as decimals and much faster to sum."""
    return (F.col(amount) * 100).cast("bigint")


def double(name: str, amount: Column | None = None) -> Column:
    """Cast `amount` (by default, the column `name`) to double and alias it as `name`."""
    return (F.col(name) if amount is None else amount).cast("double").alias(name)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles to avoid decimal rounding. Return null if the denominator is 0."""
    return F.try_divide(
        *(_to_column(amount).cast("double") for amount in (numerator, denominator))
    )


def round_to_tenth(value: Column) -> Column:
    """Round a double's exact binary value half-even to one decimal place.

    `round` and `bround` use the double's shortest decimal representation, which turns a value
    just under 0.15 into a tie. `format_number` uses the exact value.
    """
    return F.call_function("format_number", value, F.lit("0.0")).cast("double")


def _to_column(amount: Column | str) -> Column:
    return F.col(amount) if isinstance(amount, str) else amount
