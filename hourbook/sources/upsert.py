"""Upsert a batch into a stored table, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from hourbook.sources.scratch import checkpoint
from hourbook.sources.store import Change, Store, Table


def get_affected_partitions(table: Table, batch_df: DataFrame) -> list[object]:
    """Return the distinct partition values, such as months, present in the batch."""
    return [
        partition
        for (partition,) in batch_df.select(table.split_by).distinct().collect()
    ]


def upsert(
    store: Store,
    table: Table,
    batch_df: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> Change:
    """Return a change that overwrites each partition present in the batch.

    `merge` takes the existing rows of those partitions and the batch, and returns the partitions'
    new contents.
    """
    batch_df = checkpoint(batch_df)
    partitions = get_affected_partitions(table, batch_df)
    return table.replace_parts(
        merge(store.read(table, partitions), batch_df), partitions
    )
