"""Forecast each client's hours and predict its churn risk.

Both models train on point-in-time snapshots. A snapshot describes one client on the first day of
a `cutoff` month: features come from the months before that day, and labels from the months after.
To avoid leakage, training uses only snapshots whose labels were complete before the test cutoff.

Both are linear models solved from global aggregates, so results don't depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions import dates
from hourbook.functions.hours import double, safe_divide, total
from hourbook.learning.models import load_model, save_model
from hourbook.operators.rollups import client_month_activity, dated_entries
from hourbook.settings import DEFAULTS, Period, Settings
from hourbook.sources.scratch import checkpoint
from hourbook.sources.store import Store
from hourbook.sources.tables import Source, Tables

FORECAST_MODEL = "hours_forecast"
CHURN_MODEL = "churn_risk"

TRAINING_CUTOFFS = 6
REGULARIZATION = 1e-4


def build_client_snapshots(
    tables: Tables, settings: Settings, first_cutoff: int, last_cutoff: int
) -> DataFrame:
    """Build a snapshot per cutoff in the inclusive range and client active in its lookback window."""
    window_months = settings.months
    entries = dated_entries(
        tables,
        settings,
        Period.of_months(first_cutoff - window_months, last_cutoff + window_months - 1),
    )
    month = F.col("month")
    months_ago = F.col("cutoff") - month
    is_before_cutoff = months_ago > 0
    is_second_half = F.col("date_key") % 100 > 15

    def days_before_cutoff(date_key_col: str) -> Column:
        return F.datediff(dates.serial_to_date("cutoff"), dates.to_date(date_key_col))

    return (
        client_month_activity(
            entries, tables.projects, second_half=F.when(is_second_half, F.col("hours"))
        )
        .withColumn(
            "cutoff",
            F.explode(F.sequence(month - window_months + 1, month + window_months)),
        )
        .where(F.col("cutoff").between(first_cutoff, last_cutoff))
        .groupBy("client", "cutoff")
        .agg(
            double("recent_hours", total(where=is_before_cutoff)),
            double("last_month", total(where=months_ago == 1)),
            double("month_before", total(where=months_ago == 2)),
            double("last_half_month", total("second_half", where=months_ago == 1)),
            F.sum(F.when(is_before_cutoff, F.bit_count("days"))).alias("active_days"),
            F.min(F.when(is_before_cutoff, F.col("first_key"))).alias("first_key"),
            F.max(F.when(is_before_cutoff, F.col("last_key"))).alias("last_key"),
            double("actual_hours", total(where=months_ago == 0)),
            F.bool_and(is_before_cutoff).alias("churned"),
        )
        .dropna(subset="active_days")
        .withColumn("known_days", days_before_cutoff("first_key"))
        .withColumn("idle_days", days_before_cutoff("last_key"))
    )


def client_hours_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    location: str | None = None,
) -> DataFrame:
    """Return each client's forecast, baseline (mean) and actual hours for the last complete month."""
    target_month = settings.month - 1
    snapshots = build_client_snapshots(
        Tables.open(spark, source),
        settings,
        target_month - TRAINING_CUTOFFS,
        target_month,
    )
    recent_hours = F.col("recent_hours")
    # Decay recent hours as inactivity exceeds the client's usual gap between work days.
    decayed_hours = recent_hours / (1 + F.pow(_expected_missed_work_days() / 3, 2))
    daily_rate = decayed_hours / F.greatest("known_days", F.lit(30))
    lag_features = map(F.col, ("last_month", "month_before", "last_half_month"))
    features = [recent_hours, *lag_features, decayed_hours, daily_rate]
    baseline = safe_divide(recent_hours, F.lit(settings.months))
    # Errors scale with client size, so the largest client would dominate an unweighted fit.
    weight = 1 / (F.abs(baseline) + 10)
    examples = checkpoint(
        _build_examples(snapshots, features, F.col("actual_hours"), weight)
    )

    store = Store(spark, location)
    training_df = examples.where(F.col("cutoff") < target_month)
    save_model(store, FORECAST_MODEL, _fit_glm(training_df, len(features), "gaussian"))
    predictions = _score(
        examples.where(F.col("cutoff") == target_month), store, FORECAST_MODEL
    )
    forecast = F.round(F.greatest("prediction", F.lit(0.0)), 2)
    return predictions.select(
        "client",
        baseline.alias("baseline_hours"),
        "actual_hours",
        forecast.alias("forecast_hours"),
    )


def client_churn_risk(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    location: str | None = None,
) -> DataFrame:
    """Predict each client's risk of no activity in the trailing months, using only earlier data."""
    cutoff = settings.month - settings.months
    last_training_cutoff = cutoff - settings.months
    first_cutoff = last_training_cutoff - TRAINING_CUTOFFS + 1
    snapshots = build_client_snapshots(
        Tables.open(spark, source), settings, first_cutoff, cutoff
    )
    feature_cols = (
        "idle_days",
        "active_days",
        "recent_hours",
        "last_month",
        "last_half_month",
    )
    features = [
        F.log1p(F.greatest(column, F.lit(0)))
        for column in (*feature_cols, _expected_missed_work_days())
    ]
    examples = checkpoint(
        _build_examples(snapshots, features, F.col("churned"), F.lit(1.0))
    )

    store = Store(spark, location)
    training_df = examples.where(F.col("cutoff") <= last_training_cutoff)
    save_model(store, CHURN_MODEL, _fit_glm(training_df, len(features), "binomial"))
    predictions = _score(examples.where(F.col("cutoff") == cutoff), store, CHURN_MODEL)
    risk = F.round("prediction", 6).alias("risk")
    return predictions.select("client", "recent_hours", "churned", risk)


def _expected_missed_work_days() -> Column:
    """Estimate the work days missed in the current idle period, at the client's usual frequency."""
    active_span_days = F.col("known_days") - F.col("idle_days") + 7
    return F.col("idle_days") * F.col("active_days") / active_span_days


def _build_examples(
    snapshots: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> DataFrame:
    feature_vector = array_to_vector(F.array(*features))
    return snapshots.withColumns(
        {"features": feature_vector, "label": label.cast("double"), "weight": weight}
    )


def _fit_glm(
    training_df: DataFrame, num_features: int, family: str
) -> GeneralizedLinearRegressionModel:
    """Fit a GLM, adding four low-weight synthetic rows whose features are independent of the label.

    These keep the fit well defined for a firm with little history or no churned clients.
    """
    prior_df = training_df.sparkSession.range(0, 4, numPartitions=1).select(
        array_to_vector(
            F.array_repeat((F.col("id") % 2).cast("double"), num_features)
        ).alias("features"),
        (F.col("id") > 1).cast("double").alias("label"),
        F.lit(0.01).alias("weight"),
    )
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=REGULARIZATION, tol=1e-3
    )
    return estimator.fit(training_df.select(*prior_df.columns).unionByName(prior_df))


def _score(examples: DataFrame, store: Store, model_name: str) -> DataFrame:
    return load_model(store, model_name, GeneralizedLinearRegressionModel).transform(
        examples
    )
