"""Tests for replay, backfill and load jobs: saved output, idempotency and failure recovery."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time, timedelta
from itertools import dropwhile

import pytest
from pyspark.sql import functions as F

from hourbook import Tables
from hourbook.plans import catch_up, history, incremental, landing, replay
from hourbook.settings import DEFAULTS
from hourbook.sources.schemas import TIME_ENTRIES
from hourbook.sources.state import load_state
from hourbook.sources.store import Store
from tests import model
from tests.support import assert_rows, read_inputs, select


def expected_replay_rows(folder: str) -> list[dict]:
    inputs = read_inputs(folder)
    runs = sorted(
        inputs["job_runs"], key=lambda run: (run["started_at"], run["run_id"])
    )
    return simulate_runs_sequentially(inputs, runs, clients=[], months={})


def expected_catch_up_rows(folder: str) -> list[dict]:
    inputs = read_inputs(folder)
    end_date = DEFAULTS.run_date
    runs = [run | {"dated": run["started_at"].date()} for run in inputs["job_runs"]]
    runs = [
        run
        for run in runs
        if run["job"] in ("monthly", "weekly") and run["dated"] <= end_date
    ]
    executed = {(run["dated"], run["job"]) for run in runs}
    for day in (
        end_date - timedelta(i) for i in range((end_date - min(executed)[0]).days + 1)
    ):
        for job, is_due in (("monthly", day.day == 1), ("weekly", day.weekday() == 0)):
            if is_due and (day, job) not in executed:
                runs.append(
                    {
                        "job": job,
                        "dated": day,
                        "started_at": datetime.combine(day, time(9)),
                    }
                )
    runs.sort(key=lambda run: (run["started_at"], run["job"], run.get("run_id", 0)))
    last_snapshot_date = max(
        row["snapshot_date"] or date.min for row in inputs["month_snapshots"]
    )
    runs = list(
        dropwhile(
            lambda run: "run_id" in run and run["dated"] <= last_snapshot_date, runs
        )
    )

    months = {
        row["month_key"]: (row["snapshot_date"], {})
        for row in inputs["month_snapshots"]
    }
    clients = sorted(inputs["client_registry"], key=lambda row: row["pos"])
    rerun_months = {f"{run['dated']:%Y%m}" for run in runs if run["job"] == "weekly"}
    unchanged = [
        row for row in inputs["stored_progress"] if row["month_key"] not in rerun_months
    ]
    return [
        *simulate_runs_sequentially(inputs, runs, clients, months),
        *(row | {"record": "progress"} for row in unchanged),
        *(
            run | {"record": "run", "pos": i, "name": run["job"]}
            for i, run in enumerate(runs, 1)
        ),
    ]


def simulate_runs_sequentially(
    inputs: dict, runs: list[dict], clients: list[dict], months: dict
) -> list[dict]:
    reference = model.Firm(inputs, DEFAULTS)
    for run in runs:
        settings = replace(DEFAULTS, run_date=run["started_at"].date())
        if run["job"] == "monthly":
            reference.monthly(clients, settings, known_at=run["started_at"])
        elif run["job"] == "weekly":
            hours_by_pair = reference.weekly(
                clients, settings, known_at=run["started_at"]
            )
            months[settings.month_key] = settings.run_date, hours_by_pair

    rows = [
        row
        | {
            "record": "client",
            "hours": row["contract_hours"],
            "dated": row["added_date"],
        }
        for row in clients
    ]
    for month_key, (snapshot_date, hours_by_pair) in months.items():
        rows.append(
            {"record": "snapshot", "month_key": month_key, "dated": snapshot_date}
        )
        for (client_id, analyst_id), hours in hours_by_pair.items():
            progress = {
                "client_id": client_id,
                "analyst_id": analyst_id,
                "hours": hours,
            }
            rows.append({"record": "progress", "month_key": month_key} | progress)
    return rows


def test_replay_matches_sequential_runs(spark, folder):
    assert_rows(replay.replay_job_runs(spark, folder), expected_replay_rows(folder))


def test_replay_resumes_after_interruption(
    spark, awkward_folder, tmp_path, stop_at_commit
):
    tables = Tables(spark, awkward_folder)
    replay.replay(
        tables, DEFAULTS, Store(spark, tmp_path), until=datetime(2025, 12, 15)
    )
    for after_commit in (False, True):
        with stop_at_commit(2, after_commit), pytest.raises(InterruptedError):
            replay.replay(tables, DEFAULTS, Store(spark, tmp_path), runs_per_save=2)
    expected = expected_replay_rows(awkward_folder)
    assert_rows(replay.replay_job_runs(spark, tables, location=tmp_path), expected)

    final_version = Store(spark, tmp_path).version
    assert_rows(replay.replay_job_runs(spark, tables, location=tmp_path), expected)
    assert Store(spark, tmp_path).version == final_version


def test_catch_up_matches_sequential_runs(spark, sample_folder):
    assert_rows(
        catch_up.catch_up_job_runs(spark, sample_folder),
        expected_catch_up_rows(sample_folder),
    )


def test_catch_up_resumes_and_is_idempotent(
    spark, awkward_folder, tmp_path, stop_at_commit
):
    tables = Tables(spark, awkward_folder)
    expected = expected_catch_up_rows(awkward_folder)
    with stop_at_commit(2, after=True), pytest.raises(InterruptedError):
        catch_up.catch_up(tables, DEFAULTS, Store(spark, tmp_path), runs_per_save=3)
    assert_rows(catch_up.catch_up_job_runs(spark, tables, location=tmp_path), expected)
    final_version = Store(spark, tmp_path).version
    assert_rows(catch_up.catch_up_job_runs(spark, tables, location=tmp_path), expected)
    assert Store(spark, tmp_path).version == final_version


def test_replay_rejects_store_used_by_another_job(spark, awkward_folder):
    store = Store(spark)
    store.commit(saved_by="another job")
    with pytest.raises(FileExistsError):
        replay.replay(Tables(spark, awkward_folder), DEFAULTS, store)


def test_backfill_overwrites_only_requested_months(spark, sample_folder, tmp_path):
    tables = Tables(spark, sample_folder)
    original = history.backfill_trailing_averages(
        spark, tables, location=tmp_path
    ).collect()
    recent = tables.replacing(
        time_entries=tables.time_entries.where("date_key >= 20260401")
    )
    corrected = history.backfill_trailing_averages(spark, recent).collect()
    assert {row.run_month for row in corrected} == {"202605"}

    months = ["202601", "202605"]
    result = history.backfill_trailing_averages(
        spark, recent, location=tmp_path, run_months=months
    )
    assert_rows(
        result, [row for row in original if row.run_month not in months] + corrected
    )


def test_restatement_is_persisted_and_idempotent(spark, awkward_folder, tmp_path):
    changes = history.restate_progress_history(
        spark, awkward_folder, location=tmp_path
    ).collect()
    restated = [
        (*row[:3], row.restated_hours) for row in changes if row.change != "removed"
    ]
    orphaned_sql = "FROM stored_progress ANTI JOIN month_snapshots USING (month_key)"
    orphaned_rows = select(awkward_folder, orphaned_sql)
    assert_rows(load_state(Store(spark, tmp_path)).progress, restated + orphaned_rows)
    rerun_df = history.restate_progress_history(
        spark, awkward_folder, location=tmp_path
    )
    assert {row.change for row in rerun_df.collect()} == {"same"}


def test_landing_is_idempotent_and_preserves_entries(spark, awkward_folder, tmp_path):
    for _ in range(2):
        landing.land_time_entries(spark, awkward_folder, tmp_path)
    store = Store(spark, tmp_path)
    landed_df = landing.read_landed_entries(store).select(*TIME_ENTRIES.names)
    assert_rows(
        landed_df, select(awkward_folder, "SELECT DISTINCT * FROM time_entries")
    )
    march_range_df = store.read(landing.CLEAN_ENTRIES, ["202603"]).agg(
        F.min("date_key"), F.max("date_key")
    )
    assert_rows(march_range_df, [(20260301, 20260331)])


def test_loads_merge_exactly_once_despite_retries(
    spark, folder, tmp_path, stop_at_commit
):
    cutoffs = [date(2026, 2, 1), date(2026, 4, 15)]
    loads = incremental.split_into_loads(Tables(spark, folder).time_entries, cutoffs)

    def merge(load_id: int) -> bool:
        return incremental.merge_load(Store(spark, tmp_path), load_id, loads[load_id])

    assert merge(1)
    for load_id, after_commit in ((2, True), (3, False)):
        with stop_at_commit(1, after_commit), pytest.raises(InterruptedError):
            merge(load_id)
    assert [merge(load_id) for load_id in (1, 2, 3, 3)] == [False, False, True, False]
    expected_sql = """
        SELECT month_key, project_id, count(*), sum(h)::DOUBLE,
            max(if(recorded_at >= '2026-04-15', 3, if(recorded_at >= '2026-02-01', 2, 1)))
        FROM (SELECT DISTINCT * FROM dated WHERE project_id IS NOT NULL) GROUP BY ALL
    """
    assert_rows(
        incremental.month_totals(Store(spark, tmp_path)), select(folder, expected_sql)
    )
