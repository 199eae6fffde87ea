"""Tests for the monthly and weekly jobs on a small dataset with hand-computed results."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from hourbook import Tables
from hourbook.plans import monthly, upkeep, weekly
from hourbook.reports.clients import month_pace
from hourbook.settings import DEFAULTS
from hourbook.sources.state import CLIENTS, PROGRESS, SNAPSHOTS
from hourbook.sources.store import Store
from tests import model, small_firm
from tests.support import (
    assert_rows,
    make_time_entry,
    project,
    read_inputs,
    make_records,
    write_inputs,
)

CLIENT_HOURS_COLUMNS = [
    "client_id",
    "name",
    "client_type",
    "avg_hours",
    "monthly_hours",
    "contract_hours",
]
APRIL_PROGRESS_ROW = ("202604", "c1", "a0", 9.0)


@pytest.fixture
def firm(spark, tmp_path):
    """Return a factory that builds the small firm's tables, with optional table overrides."""
    return lambda **overrides: Tables(
        spark, small_firm.write_tables(tmp_path / "in", **overrides)
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "state")


def test_monthly_job(firm, store):
    report = monthly.run_monthly(firm(), DEFAULTS, store)
    assert_rows(
        store.read(CLIENTS).select(*CLIENT_HOURS_COLUMNS, "added_date", "extra"),
        [
            ("c1", "Alpha ", "package", 7.0, 10.0, 20.0, None, '{ "color": "red" }'),
            ("c2", "Beta", "package", 1.2, None, 30.0, None, None),
            ("c3b1", "Gamma", "other", 0.5, None, 12.0, None, None),
            ("x9", "Idle", "other", 8.0, None, None, None, None),
            ("c3", "Delta", "monthly", 0.0, 3.0, 10.0, date(2026, 5, 11), None),
        ],
    )
    assert_rows(store.read(PROGRESS), [APRIL_PROGRESS_ROW, ("202605", "x9", "a0", 1.0)])
    assert str(report).splitlines() == [
        "2026-02-01 to 2026-04-30: 4 clients received, 4 updated, of which 1 new",
        "  'Alpha': 30.0 hours, contract 20.0",
        "  'Beta': 3.75 hours, contract 30.0",
        "  'Delta': 9.0 hours, contract 10.0",
    ]


def test_month_without_hours_deletes_stale_progress_rows(firm, store):
    tables = firm()
    weekly.run_weekly(tables, DEFAULTS, store)
    next_week = replace(DEFAULTS, run_date=date(2026, 5, 18))
    weekly.run_weekly(
        tables.replacing(time_entries=tables.time_entries.limit(0)), next_week, store
    )
    assert_rows(store.read(PROGRESS), [APRIL_PROGRESS_ROW])
    assert (
        store.read(SNAPSHOTS).where("month_key = '202605'").first()[1]
        == next_week.run_date
    )


def test_client_name_variants_are_upserted_in_order(firm, store):
    projects = [
        project(1, " New", contract=5, kind="mantencion"),
        project(2, "New", contract=7, kind="proyecto", modality="paquete"),
        project(3, "New\xa0", contract=0),
        project(4, " Blank", kind="mantencion"),
        project(5, "Blank"),
    ]
    tables = firm(
        projects=projects,
        time_entries=[make_time_entry(i, 1, i, 20260302, 3 * i) for i in range(1, 6)],
        client_registry=make_records(
            "pos client_id name", (7, "c1", "Blank"), (9, "c-8", "Blank")
        ),
    )
    monthly.run_monthly(tables, DEFAULTS, store)
    expected = [
        (7, "c1", "Blank", "monthly", 5.0, 4.0, None),
        (9, "c-8", "Blank", None, None, None, None),
        (10, "c2", " New", "other", 3.0, 1.0, 7.0),
    ]
    assert_rows(store.read(CLIENTS).select("pos", *CLIENT_HOURS_COLUMNS), expected)


def test_client_ids_do_not_overflow_int64(spark, firm):
    tables = firm(
        client_registry=make_records("pos client_id name", (0, f"c{2**63 - 1}", "Beta"))
    )
    added_df = (
        weekly.register_new_clients(spark, tables)
        .where("auto_added")
        .select("client_id")
    )
    assert_rows(added_df, [(f"c{2**63 + offset}",) for offset in range(3)])


def test_dry_run_lists_pending_changes(spark, firm):
    assert_rows(
        upkeep.monthly_registry_changes(spark, firm()).drop("pos", "name"),
        [
            ("c1", "monthly_hours", None, "10.0"),
            ("c1", "contract_hours", None, "20.0"),
            ("c2", "client_type", "other", "package"),
            ("c2", "avg_hours", "0.0", "1.2"),
            ("c2", "contract_hours", None, "30.0"),
            ("c3b1", "client_type", None, "other"),
            ("c3b1", "avg_hours", "4.0", "0.5"),
        ],
    )


def test_bootstrap_is_idempotent_but_rejects_registry_in_use(spark, firm, store):
    tables = firm()
    initial = upkeep.bootstrap_client_registry(
        spark, tables, location=store.location
    ).collect()
    assert_rows(
        upkeep.bootstrap_client_registry(spark, tables, location=store.location),
        initial,
    )
    weekly.run_weekly(tables, DEFAULTS, Store(spark, store.location))
    with pytest.raises(FileExistsError):
        upkeep.bootstrap_client_registry(spark, tables, location=store.location)


def test_alternating_runs_match_reference_model(spark, awkward_folder, like_a_cluster):
    inputs = read_inputs(awkward_folder)
    tables = Tables(spark, awkward_folder)
    store = Store(spark)
    reference = model.Firm(inputs, DEFAULTS)
    clients = inputs["client_registry"]
    for run_date in (date(2026, 1, 31), date(2026, 2, 1)):
        settings = replace(DEFAULTS, run_date=run_date, months=2)
        for _ in range(2):
            monthly.run_monthly(tables, settings, store)
        weekly.run_weekly(tables, settings, store)
        reference.monthly(clients, settings)
        hours_by_pair = reference.weekly(clients, settings)

        assert_rows(store.read(CLIENTS), clients)
        progress_df = store.read(PROGRESS).where(
            F.col("month_key") == settings.month_key
        )
        assert_rows(
            progress_df.drop("month_key"),
            [(*pair, hours) for pair, hours in hours_by_pair.items()],
        )


def test_jobs_handle_empty_inputs(spark, tmp_path):
    folder = write_inputs(tmp_path)
    assert monthly.monthly_refresh(spark, folder).isEmpty()
    snapshot_only = [
        {"record": "snapshot", "month_key": "202605", "dated": date(2026, 5, 11)}
    ]
    assert_rows(weekly.weekly_refresh(spark, folder), snapshot_only)


def test_pace_is_null_until_first_working_day_ends(spark, firm):
    first_monday = replace(DEFAULTS, run_date=date(2026, 3, 2))
    assert_rows(
        month_pace(spark, firm(), first_monday), [("Alpha", 110 / 3, 0.0, None, None)]
    )
