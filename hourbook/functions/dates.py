"""Date arithmetic on YYYYMMDD integer keys and month serials, passed by column name.

Date keys from the warehouse are not validated. Integer arithmetic never throws on an invalid key,
and is much cheaper per row than formatting and parsing strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _date_key_parts(key: str) -> tuple[str, str, str]:
    return f"int({key} div 10000)", f"int({key} div 100 % 100)", f"({key} % 100)"


def is_valid_date_key(key: str = "date_key") -> Column:
    """Return whether the key has eight digits and is a valid Gregorian date. Never null."""
    year, month, day = _date_key_parts(key)
    return F.expr(f"""
        {key} IS NOT NULL AND {key} >= 10000101 AND {key} <= 99991231
        AND {day} >= 1 AND {day} <= CASE
            WHEN {month} IN (1, 3, 5, 7, 8, 10, 12) THEN 31
            WHEN {month} IN (4, 6, 9, 11) THEN 30
            WHEN {month} <> 2 THEN 0
            WHEN {year} % 4 = 0 AND ({year} % 100 <> 0 OR {year} % 400 = 0) THEN 29
            ELSE 28
        END
        """)


def to_date(key: str = "date_key") -> Column:
    """Convert a date key to a date, or null if the key is invalid."""
    return F.when(
        is_valid_date_key(key), F.make_date(*map(F.expr, _date_key_parts(key)))
    )


def to_date_key(day: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def day_bit(key: str = "date_key") -> Column:
    """Encode the day of the month as one bit. Aggregate with `bit_or` to get a monthly bitmask."""
    return F.expr(f"shiftleft(1L, {key} % 100)")


def month_number(key: str = "date_key") -> Column:
    """Return the key's month as a YYYYMM integer."""
    return F.expr(f"int({key} div 100)")


def month_key(key: str = "date_key") -> Column:
    """Return the key's month as a YYYYMM string."""
    return month_number(key).cast("string").alias("month_key")


def month_serial(key: str = "date_key") -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    year, month, _ = _date_key_parts(key)
    return F.expr(f"{year} * 12 + {month} - 1")


def serial_to_number(serial: str = "month") -> Column:
    """Convert a month serial to the integer year * 100 + month."""
    return F.expr(f"int({serial} div 12) * 100 + {serial} % 12 + 1")


def serial_to_key(serial: str = "month") -> Column:
    """Convert a month serial to a YYYYMM string."""
    return serial_to_number(serial).cast("string").alias("month_key")


def serial_to_date(serial: str = "month") -> Column:
    """Convert a month serial to the first day of that month."""
    return F.expr(f"make_date(int({serial} div 12), {serial} % 12 + 1, 1)")


def month_bounds(day: Column | str) -> tuple[Column, Column]:
    """Return the first and last day of the month containing `day`."""
    return F.trunc(day, "month"), F.last_day(day)


def trailing_bounds(day: Column | str, months: int) -> tuple[Column, Column]:
    """Return the first and last day of the `months` full months before the month of `day`."""
    month_start = F.trunc(day, "month")
    return F.add_months(month_start, -months), F.date_sub(month_start, 1)


def is_working_day(day: Column | str) -> Column:
    """Return whether the date falls on Monday to Friday."""
    return F.weekday(day) < 5


def next_working_day(day: Column, step: int = 1) -> Column:
    """Return the next working day after `day`, or the previous one if `step` is -1."""
    candidates = (F.date_add(day, step * offset) for offset in (1, 2, 3))
    return F.coalesce(
        *(F.when(is_working_day(candidate), candidate) for candidate in candidates)
    )


def working_days_between(start: Column, end: Column) -> Column:
    """Count the working days between `start` and `end`, excluding both."""

    def week_to_date_count(day: Column) -> Column:
        return F.least(F.weekday(day) + 1, F.lit(5))

    last_day = F.date_sub(end, 1)
    weeks = (F.datediff(F.trunc(last_day, "week"), F.trunc(start, "week")) / 7).cast(
        "int"
    )
    return weeks * 5 + week_to_date_count(last_day) - week_to_date_count(start)
