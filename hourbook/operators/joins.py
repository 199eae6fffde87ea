"""Joins to dimension and lookup tables.

Projects, staff and the registry all grow with the firm, so no broadcast hints are used. Spark
broadcasts a side that it measures to be small, and otherwise shuffles and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTITION_ID_UPPER_BOUND = 1 << 22

# A key with more than 1 / SKEW_BUCKETS of the rows is skewed, and is salted into this many buckets.
SKEW_BUCKETS = 200


def find_skewed_keys(df: DataFrame, key: str) -> list[int]:
    """Return the skewed values of a key column. There are always fewer than `SKEW_BUCKETS`."""
    counts = df.dropna(subset=key).groupBy(key).count()
    total = counts.agg(F.sum("count")).scalar()
    return [
        row[key]
        for row in counts.where(F.col("count") * SKEW_BUCKETS > total).collect()
    ]


def salt_for_key(key: str, skewed_keys: Sequence[int], *hash_cols: str) -> Column:
    """Return a salt derived from `hash_cols` for rows with a skewed key, and 0 for other rows."""
    salt = F.pmod(F.hash(*hash_cols), F.lit(SKEW_BUCKETS))
    return F.when(F.col(key).isin(*skewed_keys), salt).otherwise(0)


def join_projects(
    entries: DataFrame, projects: DataFrame, skewed_keys: Sequence[int] = ()
) -> DataFrame:
    """Inner join entries to projects, dropping unmatched rows.

    Project ids in `skewed_keys` are salted to distribute their rows across tasks. Spark only splits
    a partition once it reaches hundreds of compressed megabytes, which take gigabytes to sort.
    """
    if not skewed_keys:
        return entries.join(projects, "project_id")
    max_salt = F.when(
        F.col("project_id").isin(*skewed_keys), SKEW_BUCKETS - 1
    ).otherwise(0)
    replicated = projects.withColumn("_part", F.explode(F.sequence(F.lit(0), max_salt)))
    salted = entries.withColumn(
        "_part", salt_for_key("project_id", skewed_keys, *entries.columns)
    )
    return salted.join(replicated, ["project_id", "_part"]).drop("_part")


def join_clients(
    entries: DataFrame, projects: DataFrame, skewed_keys: Sequence[int] = ()
) -> DataFrame:
    """Add the `client` of each row's project, dropping rows without one."""
    return join_projects(
        entries, projects.select("project_id", "client").dropna(), skewed_keys
    )


def join_staff(entries: DataFrame, staff: DataFrame) -> DataFrame:
    """Add each row's staff code, dropping rows with an unknown `staff_id`."""
    return entries.join(staff, "staff_id")


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup that was just aggregated on the join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. Spark would instead reuse the lookup's partitioning and send all rows of the skewed key
    to one task. A no-op `coalesce` hides that partitioning. The cost is one extra shuffle of the
    small side, and only when it is too large to broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(lookup.coalesce(_PARTITION_ID_UPPER_BOUND), join_keys, how)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out. Spark would otherwise size partitions by the current data."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
