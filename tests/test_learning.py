"""Tests for the ML models: exact columns against SQL, holdout accuracy and data leakage."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourbook import Tables
from hourbook.learning import anomalies, kinds, outlook, recommend, segments
from hourbook.settings import to_date_key
from hourbook.sources.store import Store
from tests.support import assert_rows, make_time_entry, project, select, write_inputs


@pytest.fixture(scope="module")
def large_folder(data_root) -> str:
    return str(data_root / "sf0.1")


def perturb_future_entries(spark, folder: str, from_key: int) -> Tables:
    """Return the tables with entries from `from_key` onward downsampled and their hours increased.

    All entries are also repartitioned to change the row order.
    """
    tables = Tables(spark, folder)
    is_future = F.col("date_key") >= from_key
    sampled_df = tables.time_entries.where(~is_future | (F.col("project_id") % 3 == 0))
    hours = F.when(is_future, F.col("hours") + 5).otherwise(F.col("hours"))
    return tables.replacing(
        time_entries=sampled_df.withColumn("hours", hours).repartition(5)
    )


def test_forecast_reports_baseline_and_actuals(spark, folder):
    result = outlook.client_hours_forecast(spark, folder)
    expected_sql = """
        SELECT client, sum(if(month_key < '202604', h, 0))::DOUBLE / 3,
            sum(if(month_key = '202604', h, 0))::DOUBLE
        FROM dated JOIN named USING (project_id) WHERE month_key BETWEEN '202601' AND '202604'
        GROUP BY client HAVING min(month_key) < '202604'
    """
    assert_rows(result.drop("forecast_hours"), select(folder, expected_sql))
    assert all(0 <= row.forecast_hours < float("inf") for row in result.collect())


def test_forecast_outperforms_baseline(spark, large_folder):
    pdf = outlook.client_hours_forecast(spark, large_folder).toPandas()
    errors = (
        pdf[["forecast_hours", "baseline_hours"]]
        .sub(pdf.actual_hours, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_hours < 0.9 * errors.baseline_hours


def test_churn_reports_hours_and_labels(spark, folder):
    result = outlook.client_churn_risk(spark, folder)
    expected_sql = """
        SELECT client, sum(if(month_key < '202602', h, 0))::DOUBLE, max(month_key) < '202602'
        FROM dated JOIN named USING (project_id) WHERE month_key BETWEEN '202511' AND '202604'
        GROUP BY client HAVING min(month_key) < '202602'
    """
    assert_rows(result.drop("risk"), select(folder, expected_sql))
    assert all(0 <= row.risk <= 1 for row in result.collect())


def test_churn_risk_auc_exceeds_threshold(spark, large_folder):
    pdf = outlook.client_churn_risk(spark, large_folder).toPandas()
    risk_diffs = (
        pdf.risk[pdf.churned].to_numpy()[:, None] - pdf.risk[~pdf.churned].to_numpy()
    )
    assert (np.sign(risk_diffs).mean() + 1) / 2 > 0.88


@pytest.mark.parametrize(
    "query, from_key, columns",
    [
        (outlook.client_hours_forecast, 20260401, ["client", "forecast_hours"]),
        (outlook.client_churn_risk, 20260201, ["client", "risk"]),
        (recommend.recommend_staff, 20260201, ["client", "place", "staff_id", "score"]),
    ],
    ids=["forecast", "churn", "staff"],
)
def test_future_entries_do_not_affect_predictions(
    spark, sample_folder, query, from_key, columns
):
    expected = query(spark, sample_folder).select(columns).collect()
    result = query(spark, perturb_future_entries(spark, sample_folder, from_key))
    assert_rows(result.select(columns), expected)


def test_kind_prediction_depends_only_on_name_and_modality(spark, folder):
    result = kinds.project_kind_prediction(spark, folder)
    expected_sql = """
        SELECT project_id, nullif(folded, ''),
            if(folded <> '', if(project_id % 5 = 0, 'test', 'train'), 'unlabelled')
        FROM (FROM projects SELECT *, trim(lower(strip_accents(kind)), (FROM white_space)) folded)
    """
    assert_rows(
        result.select("project_id", "known_kind", "subset"),
        select(folder, expected_sql),
    )
    pdf = result.join(
        Tables(spark, folder).projects.fillna(""), "project_id"
    ).toPandas()
    assert set(pdf.predicted_kind) <= set(pdf.known_kind[pdf.subset == "train"])
    assert pdf.confidence.between(0, 1).all()
    assert pdf.groupby(["project_name", "modality"]).predicted_kind.nunique().max() == 1


def test_kind_holdout_accuracy_exceeds_threshold(spark, large_folder):
    pdf = (
        kinds.project_kind_prediction(spark, large_folder)
        .where("subset = 'test'")
        .toPandas()
    )
    assert (pdf.predicted_kind == pdf.known_kind).mean() > 0.82


def test_kind_prediction_handles_high_cardinality_labels(spark, tmp_path):
    words = [
        str(number).translate(str.maketrans("0123456789", "abcdefghij"))
        for number in range(1_200)
    ]
    projects = [
        project(5 * i + 1, "A", f"Work {word}", kind=word)
        for i, word in enumerate(words)
    ]
    result = kinds.project_kind_prediction(
        spark, write_inputs(tmp_path, projects=projects)
    )
    assert result.where("predicted_kind = known_kind").count() == 1_200


def test_scores_kinds_with_no_token_overlap(spark, tmp_path):
    train_examples = [("common", "")] * 60 + [("common", "upkeep"), ("rare", "audit")]
    train_examples += [("other", "course online")] * 3
    unlabelled_names = [
        "audit",
        "audit course",
        "course online unheard",
        "upkeep",
        "unheard",
    ]
    vocabulary = {word for _, name in train_examples for word in name.split()}

    def predict(name: str) -> tuple[str, float]:
        scores = {}
        for kind in dict(train_examples):
            names = [text for label, text in train_examples if label == kind]
            tokens = " ".join(names).split()
            total = len(tokens) + kinds.SMOOTHING * len(vocabulary)
            known_tokens = vocabulary.intersection(name.split())
            likelihoods = [
                (tokens.count(word) + kinds.SMOOTHING) / total for word in known_tokens
            ]
            scores[kind] = len(names) * np.prod(likelihoods)
        return max(scores, key=scores.get), max(scores.values()) / sum(scores.values())

    examples = train_examples + [(None, name) for name in unlabelled_names]
    projects = [
        project(5 * i + 1, "A", name, kind=kind, modality=None)
        for i, (kind, name) in enumerate(examples)
    ]
    result = kinds.project_kind_prediction(
        spark, write_inputs(tmp_path, projects=projects)
    )
    rows = result.where("subset = 'unlabelled'").orderBy("project_id").collect()
    expected = [
        (kind, pytest.approx(prob)) for kind, prob in map(predict, unlabelled_names)
    ]
    assert [(row.predicted_kind, row.confidence) for row in rows] == expected
    assert rows[0].predicted_kind == "common"


def test_predicted_kind_is_null_without_training_rows(spark, tmp_path):
    folder = write_inputs(
        tmp_path, projects=[project(5, "A", kind="proyecto"), project(6, "A")]
    )
    expected = [(5, "proyecto", "test", None, 0.0), (6, None, "unlabelled", None, 0.0)]
    assert_rows(kinds.project_kind_prediction(spark, folder), expected)


def test_segments_have_low_inertia_and_centroids_are_saved(spark, folder, tmp_path):
    monthly_hours = defaultdict(lambda: np.zeros(12))
    usage_sql = "SELECT client, date_diff('month', DATE '2025-05-01', month), used FROM client_months"
    for client, month_index, hours in select(folder, usage_sql):
        if month_index >= 0 and hours > 0:
            monthly_hours[client][month_index] = hours
    pdf = segments.client_usage_segments(spark, folder, location=tmp_path).toPandas()
    assert sorted(pdf.client) == sorted(monthly_hours)
    assert np.allclose(
        pdf.hours, [monthly_hours[client].sum() for client in pdf.client]
    )

    profiles = np.array(
        [monthly_hours[client] / monthly_hours[client].sum() for client in pdf.client]
    )
    centroids = np.array(
        [profiles[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(pdf.distance, distances[pdf.index, pdf.segment])
    assert (distances.argmin(axis=1) == pdf.segment).mean() > 0.95
    saved_segments = (
        Store(spark, tmp_path).read(segments.SEGMENTS).orderBy("segment").collect()
    )
    assert np.allclose([row.mean for row in saved_segments], centroids)
    if len(pdf) >= 300:
        assert (
            pdf.distance.sum() < 0.45 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
        )


def test_identical_usage_profiles_form_one_segment(spark, tmp_path):
    folder = write_inputs(
        tmp_path,
        time_entries=[
            make_time_entry(1, 1, 1, 20260102, 2),
            make_time_entry(2, 1, 2, 20260130, 7),
        ],
        projects=[project(1, "A"), project(2, "B")],
    )
    expected = [("A", 2.0, 0, 0.0), ("B", 7.0, 0, 0.0)]
    assert_rows(segments.client_usage_segments(spark, folder), expected)


def test_top_candidates_match_brute_force_ranking(spark, like_a_cluster):
    rng = Random(3)
    staff = [
        (staff_id, rng.randrange(6), rng.randrange(8) / 8) for staff_id in range(40)
    ]
    teams = {
        f"k{size}": rng.sample(staff, size) for size in (1, 2, 3, 9, 20, 34, 37, 40)
    }
    expected = []
    for client, team in teams.items():
        communities = [community for _, community, _ in team]
        scores = {
            staff_id: (
                1 + communities.count(community) * activity
                if community in communities
                else activity
            )
            for staff_id, community, activity in set(staff) - set(team)
        }
        top_ids = sorted(scores, key=lambda staff_id: (-scores[staff_id], staff_id))[:5]
        expected += [
            (client, rank, staff_id, scores[staff_id])
            for rank, staff_id in enumerate(top_ids, start=1)
        ]

    assignments = [
        (client, staff_id) for client, team in teams.items() for staff_id, _, _ in team
    ]
    result = recommend.rank_top_candidates(
        spark.createDataFrame(assignments, "client string, staff_id long"),
        spark.createDataFrame(staff, "staff_id long, circle long, activity double"),
        count=5,
    )
    assert_rows(result, expected)


def test_recommendation_hit_rate_exceeds_threshold(spark, large_folder):
    assignments_sql = """
        SELECT client, staff_id, min(day) < '2026-02-01'
        FROM dated JOIN named USING (project_id) WHERE staff_id IS NOT NULL GROUP BY 1, 2
    """
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for client, staff_id, before_cutoff in select(large_folder, assignments_sql):
        (train if before_cutoff else holdout)[client].add(staff_id)
    for row in recommend.recommend_staff(spark, large_folder).collect():
        recommended[row.client].add(row.staff_id)

    known_staff = set().union(*train.values())
    assert set(recommended) <= set(train)
    for client, team in train.items():
        assert len(recommended[client] & known_staff - team) == min(
            5, len(known_staff) - len(team)
        )
    hits = [
        bool(recommended[client] & holdout[client])
        for client in train
        if holdout[client] & known_staff
    ]
    assert np.mean(hits) > 0.35


def test_injected_anomalies_score_highest_with_expected_reason(spark, tmp_path):
    def make_entry(
        day: date, entry_id, staff_id=1, project_id=1, hours=8, delay_days=0
    ):
        recorded_at = datetime(day.year, day.month, day.day, 18) + timedelta(
            days=delay_days
        )
        return make_time_entry(
            entry_id,
            staff_id,
            project_id,
            to_date_key(day),
            hours,
            recorded=recorded_at,
        )

    days = [date(2026, 1, 1) + timedelta(days=offset) for offset in range(120)]
    weekday_rows = [
        make_entry(day, i) for i, day in enumerate(days) if day.weekday() < 5
    ]
    weekend_rows = [
        make_entry(day, 200 + i, 2) for i, day in enumerate(days) if day.weekday() >= 5
    ]
    monday = date(2026, 3, 2)
    sunday = date(2026, 3, 1)
    injected = {
        "size": make_entry(monday, 901, hours=80),
        "project": make_entry(monday, 902, project_id=2),
        "day": make_entry(sunday, 903),
        "delay": make_entry(monday, 904, delay_days=90),
    }
    malformed_rows = [
        make_time_entry(905, 3, None, 20260230, None),
        make_time_entry(906, None, 1, 20260302, 8),
    ]
    folder = write_inputs(
        tmp_path,
        time_entries=[
            *weekday_rows,
            *weekend_rows,
            *injected.values(),
            *[injected["size"]] * 50,
            *malformed_rows,
        ],
        projects=[project(1, "A"), project(2, "B")],
    )
    rows = (
        anomalies.entry_anomaly_scores(spark, folder).orderBy(F.desc("score")).collect()
    )
    assert len(rows) == len(days) + len(injected) + 1
    assert all(0 <= row.score < float("inf") for row in rows)
    top_rows = [row for row in rows if row.entry_id != 905][: len(injected)]
    assert {row.main_reason: row.entry_id for row in top_rows} == {
        reason: row["entry_id"] for reason, row in injected.items()
    }
