"""Firm-wide monthly metrics: an exact cube and sketch-based approximations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from hourbook.functions import dates
from hourbook.functions.hours import double, total
from hourbook.functions.text import label
from hourbook.operators.joins import find_skewed_keys, join_clients, join_projects
from hourbook.operators.rollups import roll_up_totals, dated_entries, aggregate_hours
from hourbook.settings import DEFAULTS, Settings
from hourbook.sources.schemas import INT, LONG, schema
from hourbook.sources.store import Store, Table
from hourbook.sources.tables import Source, Tables

# Key columns for each distinct-count metric.
DISTINCT_COUNT_KEYS = {
    "staff": ["staff_id"],
    "client": ["client"],
    "pair": ["staff_id", "client"],
}

# Number of consecutive months packed into one bitmask, at one bit per month.
MONTHS_PER_SPAN = 64

# 2^14 HyperLogLog buckets give a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

ACTIVITY_SKETCHES = Table(
    "activity_sketches",
    schema(month=INT, entries=LONG, **dict.fromkeys(DISTINCT_COUNT_KEYS, BinaryType())),
)


def hours_cube(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cube hours, entry counts and distinct client and staff counts by month, status and kind.

    `level` is the grouping ID, a bitmask of rolled-up dimensions: 4 = month, 2 = status, 1 = kind.
    """
    tables = Tables.open(spark, source)
    dimensions = ["month", "status", "kind"]
    entries = dated_entries(tables, settings)
    projects = tables.projects.withColumn("kind", label("kind"))
    base_totals = roll_up_totals(
        join_projects(aggregate_hours(entries, "project_id", "month"), projects),
        *dimensions,
    )
    cube_totals = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        total().alias("hours"),
        total("entries").alias("entries"),
    )
    count_cols = ("entries", "client_count", "staff_count")
    return (
        cube_totals.unionByName(
            _distinct_count_contributions(entries, projects), allowMissingColumns=True
        )
        .groupBy("level", *dimensions)
        .agg(
            double("hours", total()), *(total(name).alias(name) for name in count_cols)
        )
        .select("level", dates.serial_to_key(), "status", "kind", "hours", *count_cols)
    )


def _distinct_count_contributions(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Return partial `client_count` and `staff_count` rows that sum to each cell's distinct counts.

    The active months of each client or staff member are packed into one bitmask per `span`. The
    cube therefore expands a few rows per entity instead of a few rows per entity and month.
    """
    entity_cols = ["client", "staff_id"]
    dimensions = ["span", "status", "kind"]
    bitmask_cols = {
        "span": F.expr(f"int(month div {MONTHS_PER_SPAN})"),
        "months": F.expr(f"shiftleft(1L, int(month % {MONTHS_PER_SPAN}))"),
    }
    month_mask = F.bit_or("months").alias("months")
    pair_masks = (
        entries.withColumns(bitmask_cols)
        .groupBy("project_id", "staff_id", "span")
        .agg(month_mask)
    )
    grouping_sets = [
        [*entity_cols, *subset]
        for size in range(4)
        for subset in combinations(dimensions, size)
    ]
    bit_positions = F.sequence(F.lit(0), F.lit(MONTHS_PER_SPAN - 1))
    active_positions = F.filter(bit_positions, lambda pos: F.getbit("months", pos) == 1)
    return (
        join_projects(pair_masks, projects)
        .groupingSets(
            [[entity_col, *dimensions] for entity_col in entity_cols],
            *entity_cols,
            *dimensions,
        )
        .agg(month_mask)
        .groupingSets(grouping_sets, *entity_cols, *dimensions)
        .agg(month_mask, F.grouping_id().cast("int").alias("level"))
        .groupBy("level", *dimensions, "months")
        .agg(
            F.count("client").alias("client_count"),
            F.count("staff_id").alias("staff_count"),
        )
        .withColumn(
            "place",
            F.explode_outer(F.when(F.col("span").isNotNull(), active_positions)),
        )
        .withColumn("month", F.col("span") * MONTHS_PER_SPAN + F.col("place"))
        .drop("span", "months", "place")
    )


def build_monthly_sketches(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Build one row per month with mergeable HLL sketches of staff, clients and their pairs."""
    staff_hours = aggregate_hours(
        entries.dropna(subset="staff_id"), "project_id", "staff_id", "month"
    )
    # Hash the values first because the sketch would skip an empty client name.
    sketch_aggs = (
        F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS).alias(name)
        for name, columns in DISTINCT_COUNT_KEYS.items()
    )
    client_hours = join_clients(
        staff_hours, projects, find_skewed_keys(entries, "project_id")
    )
    return client_hours.groupBy("month").agg(
        total("entries").alias("entries"), *sketch_aggs
    )


def estimate_spans(sketches: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Estimate distinct counts over trailing windows of the given sizes for each sketched month."""
    end_months = F.sequence("month", F.col("month") + F.col("months") - 1)
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_count")
        for name in DISTINCT_COUNT_KEYS
    )
    return (
        sketches.withColumn("months", F.explode(F.lit(sorted(set(window_sizes)))))
        .withColumn("end", F.explode(end_months))
        .groupBy(dates.serial_to_key("end"), "months")
        .agg(
            F.bool_or(F.col("month") == F.col("end")).alias("sketched"),
            total("entries").alias("entries"),
            *estimates,
        )
        .where("sketched")
        .drop("sketched")
    )


def approx_active_counts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    location: str | None = None,
) -> DataFrame:
    """Estimate distinct staff, clients and staff-client pairs per month and per trailing window.

    Monthly sketches are saved, and longer windows are computed solely by merging those sketches.
    """
    tables = Tables.open(spark, source)
    store = Store(spark, location)
    sketches = build_monthly_sketches(dated_entries(tables, settings), tables.projects)
    store.commit(ACTIVITY_SKETCHES.replace(sketches))
    return estimate_spans(store.read(ACTIVITY_SKETCHES), [1, settings.months])


def approx_entry_quantiles(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate monthly percentiles of hours per entry and of recording delay in days."""
    measures = dated_entries(Tables.open(spark, source), settings).select(
        "month",
        double("hours"),
        double("delay_days", F.datediff(F.to_date("recorded_at"), dates.to_date())),
    )
    estimates = F.percentile_approx(
        "value", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        measures.unpivot("month", None, "measure", "value")
        .dropna()
        .groupBy("month", "measure")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", dates.serial_to_key())
        .select("*", F.explode(percentile_map).alias("percentile", "estimate"))
        .select("month_key", "measure", "percentile", "value_count", "estimate")
    )


def heavy_projects(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    min_share: float = 0.01,
) -> DataFrame:
    """Find heavy hitters: all projects with at least `min_share` of a month's entries.

    No project below half of `min_share` is returned. Each month uses one frequent-items sketch,
    regardless of the number of projects. With n counters, its error is at most 3.5 / n of the
    month's entries. The sketch is sized for an error of a quarter of `min_share`, and the cutoff
    is three quarters of `min_share`.
    """
    sketch_params = (F.lit(ceil(2 / min_share)), F.lit(ceil(4 * 3.5 / min_share)))
    top_projects = F.call_function("approx_top_k", F.col("project_id"), *sketch_params)
    return (
        dated_entries(Tables.open(spark, source), settings)
        .dropna(subset="project_id")
        .groupBy("month")
        .agg(F.count("*").alias("month_entries"), top_projects.alias("frequent"))
        .select("month", "month_entries", F.inline("frequent"))
        .where(F.col("count") >= F.col("month_entries") * (0.75 * min_share))
        .select(
            dates.serial_to_key(),
            F.col("item").alias("project_id"),
            "month_entries",
            F.col("count").alias("estimated_entries"),
        )
    )
