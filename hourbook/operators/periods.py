"""Derive date keys and period bounds from a `day` column. Null dates produce nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions import dates


def date_keys(df: DataFrame) -> DataFrame:
    """Add the three date formats used by the jobs: `date_key`, `month_key` and `iso_date`."""
    with_date_key = df.withColumn("date_key", dates.to_date_key("day"))
    string_cols = {
        "month_key": dates.month_key(),
        "iso_date": F.col("day").cast("string"),
    }
    return with_date_key.withColumns(string_cols)


def current_month_bounds(df: DataFrame) -> DataFrame:
    """Add `month_start` and `month_end`, the period covered by a weekly run on `day`."""
    start, end = dates.month_bounds("day")
    return df.withColumns({"month_start": start, "month_end": end})


def trailing_month_bounds(df: DataFrame, months: int) -> DataFrame:
    """Add `trailing_start` and `trailing_end`, the period covered by a monthly run on `day`."""
    start, end = dates.trailing_bounds("day", months)
    return df.withColumns({"trailing_start": start, "trailing_end": end})
