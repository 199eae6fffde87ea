"""Distributed row numbers, running totals and lag that avoid single-partition windows.

A window function sends all rows of a window partition, or of the whole table, to a single task.
These operators instead sort the rows into range partitions of similar size (`_slice`), compute
within each partition, and add an offset from the preceding ones. Range boundaries are sampled, so
the result is checkpointed to give downstream steps and retried tasks the same partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from numbers import Number

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourbook.functions.hours import null_to_zero
from hourbook.sources.scratch import checkpoint

Order = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, n: int, output_col: str = "place"
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number.

    No range partitioning is needed here. Spark applies the limit within each map task, so a skewed
    group shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).where(F.col(output_col) <= n)


def number_rows(df: DataFrame, order: Order, output_col: str = "place") -> DataFrame:
    """Add a consecutive, 1-based global row number in the given order."""
    partitioned = _slice(df, order)
    row_counts = dict(partitioned.groupBy("_slice").count().collect())
    row_number = _partition_offset(row_counts, "bigint") + F.col("_row") + 1
    return partitioned.select(*df.columns, row_number.alias(output_col))


def running_totals(df: DataFrame, order: Order, **amounts: Column) -> DataFrame:
    """Add an inclusive running total of each exact numeric amount, named after its keyword."""
    partitioned = _slice(df, order)
    sums = partitioned.groupBy("_slice").agg(
        *(null_to_zero(F.sum(amount)).alias(name) for name, amount in amounts.items())
    )
    sum_rows = sums.collect()
    window = (
        Window.partitionBy("_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = []
    for name, amount in amounts.items():
        partition_totals = {row["_slice"]: row[name] for row in sum_rows}
        offset = _partition_offset(
            partition_totals, sums.schema[name].dataType.simpleString()
        )
        totals.append((offset + null_to_zero(F.sum(amount).over(window))).alias(name))
    return partitioned.select(*df.columns, *totals)


def running_total_within(
    df: DataFrame, keys: Sequence[str], order: Order, amount_col: str, output_col: str
) -> DataFrame:
    """Add a running total of `amount_col` per group, for any group size. Keys must be non-null."""
    partitioned = _slice(df, [*keys, *order])
    slice_keys = [*keys, "_slice"]
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*slice_keys)
        .agg(F.sum(amount_col).alias("_held"))
        .select(*slice_keys, F.sum("_held").over(preceding).alias("_carried"))
        .where(F.col("_carried").isNotNull())
    )
    window = (
        Window.partitionBy(*slice_keys)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = null_to_zero("_carried") + F.sum(amount_col).over(window)
    return partitioned.join(offsets, slice_keys, "left").select(
        *df.columns, total.alias(output_col)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Order, columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of `columns` lagged by one row; null for a group's first row."""
    numbered = number_rows(df, [*keys, *order], "_place")
    lagged = numbered.select(
        *keys,
        (F.col("_place") + 1).alias("_place"),
        F.struct(*columns).alias("previous"),
    )
    return numbered.join(lagged, [*keys, "_place"], "left").select(
        *df.columns, "previous"
    )


def _slice(df: DataFrame, order: Order) -> DataFrame:
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
    }
    return checkpoint(df.orderBy(*order).withColumns(position_cols))


def _partition_offset(totals: Mapping[int, Number], data_type: str) -> Column:
    """Look up the row's offset in a constant array with one prefix sum per partition."""
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    offset_array = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        f"array<{data_type}>"
    )
    return offset_array[F.col("_slice")]
