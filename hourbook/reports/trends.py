"""Client trend reports: monthly series, cohorts, engagement spells, outliers and lead changes.

Hours are aggregated by client and month before any sorting, so window and array sizes are bounded
by the number of months, regardless of how many entries a client has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.functions import dates
from hourbook.functions.hours import double, null_to_zero, safe_divide, total
from hourbook.operators.rollups import (
    client_hours,
    client_month_activity,
    client_months,
    dated_entries,
)
from hourbook.settings import DEFAULTS, Settings
from hourbook.sources.tables import Source, Tables

# A longer gap ends a spell. Such a gap can't occur within one month, so monthly grain is enough.
MAX_PAUSE_DAYS = 30


def collect_month_map(value: Column | str) -> Column:
    """Aggregate a group with one row per `month` into a map from month to value."""
    return F.map_from_entries(F.collect_list(F.struct("month", value)))


def _explode_months_from(start_col: str, settings: Settings) -> Column:
    return F.explode(F.sequence(start_col, F.lit(settings.month - 1)))


def client_month_trend(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return gap-filled hours per client and complete month, with deltas and a moving average."""
    monthly_df = client_months(
        Tables.open(spark, source), settings, settings.complete_history
    )
    series_df = monthly_df.groupBy("client").agg(
        F.min("month").alias("first"), collect_month_map("hours").alias("sums")
    )

    def lag_hours(offset: int) -> Column:
        return null_to_zero(F.col("sums")[F.col("month") - offset])

    def diff_hours(offset: int) -> Column:
        return F.when(
            F.col("month") - offset >= F.col("first"), lag_hours(0) - lag_hours(offset)
        )

    trailing_sum = sum(map(lag_hours, range(settings.months)))
    return series_df.withColumn(
        "month", _explode_months_from("first", settings)
    ).select(
        "client",
        dates.serial_to_key(),
        double("hours", lag_hours(0)),
        double("month_change", diff_hours(1)),
        double("year_change", diff_hours(12)),
        safe_divide(trailing_sum, F.lit(settings.months)).alias("trailing_average"),
    )


def client_cohort_retention(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly client retention, with cohorts defined by each client's first active month."""
    monthly_df = client_months(
        Tables.open(spark, source), settings, settings.complete_history
    )
    cohorts_df = (
        monthly_df.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("client"))
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("clients"), total().alias("hours"))
        .groupBy("cohort")
        .agg(
            collect_month_map("clients").alias("clients"),
            collect_month_map("hours").alias("hours"),
        )
    )
    month, cohort = F.col("month"), F.col("cohort")
    cohort_size = F.col("clients")[cohort]
    active_clients = null_to_zero(F.col("clients")[month])
    return cohorts_df.withColumn(
        "month", _explode_months_from("cohort", settings)
    ).select(
        dates.serial_to_key("cohort").alias("cohort"),
        (month - cohort).alias("months_since"),
        cohort_size.alias("cohort_size"),
        active_clients.alias("active_clients"),
        safe_divide(active_clients, cohort_size).alias("retention"),
        double("hours", null_to_zero(F.col("hours")[month])),
    )


def client_engagement_spells(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize client activity into spells at long gaps, to show dormancy and reactivation."""
    tables = Tables.open(spark, source)
    monthly_df = client_month_activity(dated_entries(tables, settings), tables.projects)
    client_window = Window.partitionBy("client").orderBy("month")
    gap_days = F.datediff("first_day", F.lag("last_day").over(client_window))
    return (
        monthly_df.withColumns(
            {f"{end}_day": dates.to_date(f"{end}_key") for end in ("first", "last")}
        )
        .withColumn("long_pause", F.when(gap_days > MAX_PAUSE_DAYS, gap_days))
        .withColumn(
            "spell", (F.count("long_pause").over(client_window) + 1).cast("int")
        )
        .groupBy("client", "spell")
        .agg(
            F.min("first_key").alias("first_key"),
            F.max("last_key").alias("last_key"),
            F.sum(F.bit_count("days")).alias("active_days"),
            double("hours", total()),
            F.max("long_pause").alias("pause_days"),
        )
    )


def _median(values: Column | str) -> Column:
    """Return the exact median of a non-empty array of decimals."""
    sorted_values = F.sort_array(values)
    count = F.size(values)
    return (
        sorted_values[F.shiftright(count - 1, 1)]
        + sorted_values[F.shiftright(count, 1)]
    ) / 2


def unusual_client_months(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    min_months: int = 6,
    max_score: int = 5,
) -> DataFrame:
    """Return outlier months, scored in median absolute deviations (MAD) from the client's median."""
    monthly_df = client_months(
        Tables.open(spark, source), settings, settings.complete_history
    )
    median = F.col("median_hours")
    mad = F.col("spread")
    abs_deviations = F.transform(
        F.map_values("sums"), lambda hours: F.abs(hours - median)
    )
    deviation = F.col("hours") - median
    return (
        monthly_df.groupBy("client")
        .agg(collect_month_map("hours").alias("sums"))
        .where(F.size("sums") >= min_months)
        .withColumn("median_hours", _median(F.map_values("sums")))
        .withColumn("spread", _median(abs_deviations))
        .select("*", F.explode("sums").alias("month", "hours"))
        .where((mad > 0) & (F.abs(deviation) > mad * max_score))
        .select(
            "client",
            dates.serial_to_key(),
            *map(double, ("hours", "median_hours", "spread")),
            safe_divide(deviation, mad).alias("score"),
        )
    )


def client_lead_changes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each client's top staff member by hours per month, their share and a handover flag."""
    tables = Tables.open(spark, source)
    entries_df = dated_entries(tables, settings).dropna(subset="staff_id")
    hours_df = client_hours(entries_df, tables.projects, "month", "staff_id").where(
        F.col("hours") > 0
    )
    leads_df = hours_df.groupBy("client", dates.serial_to_key()).agg(
        F.min_by("staff_id", F.struct(-F.col("hours"), "staff_id")).alias(
            "lead_staff_id"
        ),
        safe_divide(F.max("hours"), total()).alias("lead_share"),
        F.count("*").alias("staff_count"),
    )
    previous_lead = F.lag("lead_staff_id").over(
        Window.partitionBy("client").orderBy("month_key")
    )
    is_handover = F.coalesce(
        F.col("previous_lead_id") != F.col("lead_staff_id"), F.lit(False)
    )
    return leads_df.withColumn("previous_lead_id", previous_lead).withColumn(
        "handover", is_handover
    )
