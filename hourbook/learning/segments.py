"""Cluster clients by their usage pattern over the last year, such as steady, declining or new."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hourbook.functions.hours import array_sum, double, safe_divide, total
from hourbook.operators.rollups import client_months
from hourbook.settings import DEFAULTS, Period, Settings
from hourbook.sources.schemas import DOUBLE, INT, LONG, schema
from hourbook.sources.scratch import checkpoint
from hourbook.sources.store import Store, Table
from hourbook.sources.tables import Source, Tables

PROFILE_MONTHS = 12

SEGMENTS = Table(
    "usage_segments", schema(segment=INT, clients=LONG, mean=ArrayType(DOUBLE))
)


def build_usage_profiles(tables: Tables, settings: Settings) -> DataFrame:
    """Return each client's total `hours` for the last year and its `profile` of monthly shares.

    Months with negative net hours after corrections are treated as inactive.
    """
    month_range = range(settings.month - PROFILE_MONTHS, settings.month)
    monthly_hours = client_months(
        tables, settings, Period.of_months(month_range[0], month_range[-1])
    )
    shares = (
        safe_divide(total(where=F.col("month") == month), total())
        for month in month_range
    )
    by_client = monthly_hours.where(F.col("hours") > 0).groupBy("client")
    return by_client.agg(double("hours", total()), F.array(*shares).alias("profile"))


def assign_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Cluster the profiles with k-means, adding a `segment` from 0 to `num_segments` - 1."""
    (has_distinct_profiles,) = profiles.agg(F.min("profile") < F.max("profile")).first()
    if not has_distinct_profiles:
        # Spark's k-means fails with fewer than two distinct points.
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(k=num_segments, predictionCol="segment", seed=1, tol=2e-3)
    return kmeans.fit(features_df).transform(features_df)


def client_usage_segments(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    location: str | None = None,
    num_segments: int = 5,
) -> DataFrame:
    """Return each client's k-means `segment` and squared `distance` to the segment's centroid.

    The centroids (mean profiles) are needed to interpret the segments and are saved to `SEGMENTS`.
    """
    profiles = checkpoint(build_usage_profiles(Tables.open(spark, source), settings))
    clustered = assign_segments(profiles, num_segments)
    store = Store(spark, location)
    mean_profile = F.array(
        *(F.avg(F.col("profile")[month]) for month in range(PROFILE_MONTHS))
    )
    centroids = clustered.groupBy("segment").agg(
        F.count("*").alias("clients"), mean_profile.alias("mean")
    )
    store.commit(SEGMENTS.replace(centroids))
    squared_diffs = F.zip_with(
        "profile", "mean", lambda x, mean: (x - mean) * (x - mean)
    )
    with_centroids = clustered.join(F.broadcast(store.read(SEGMENTS)), "segment")
    return with_centroids.select(
        "client", "hours", "segment", array_sum(squared_diffs).alias("distance")
    )
