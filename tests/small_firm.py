"""Test dataset for a fictional firm, small enough to verify by hand (run date 2026-05-11)."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from hourbook.settings import CLOSED, PLANNED, RUNNING
from tests.support import make_time_entry, project, make_records, write_inputs

PROJECTS = [
    project(1, "Alpha", "Support", RUNNING, 20, "mantencion"),
    project(
        2, "Beta", "Annual retainer pack", CLOSED, 30, "proyecto", "Paquete de horas"
    ),
    project(3, "Beta", "Ad hoc work", RUNNING, 99, "proyecto"),
    project(4, "Gamma", "Build", RUNNING, 0, "proyecto", "Llave en mano"),
    project(5, "Gamma", "Old build", CLOSED, 500, "proyecto"),
    project(6, "Delta", "Support", RUNNING, 10, "mantencion", "Paquete de horas"),
    project(7, "Delta", "Study", CLOSED, 40, "proyecto"),
    project(8, None, "Orphan"),
    project(9, "Alpha", "Next year", "Planificado", 80, "proyecto"),
]

# Each tuple is (staff_id, project_id, date_key, hours).
INCLUDED_ENTRIES = [
    (1, 1, 20260201, 10),
    (2, 1, 20260430, 20),
    (1, 2, 20260310, "3.75"),
    (1, 4, 20260310, "1.35"),
    (1, 6, 20260310, 9),
]
EXCLUDED_ENTRIES = {
    "before the period": (1, 1, 20260131, 100),
    "only planned": (1, 1, 20260315, 50, PLANNED),
    "on no team": (4, 1, 20260315, 50),
    "project not started": (1, 9, 20260315, 50),
    "fails the name rule": (1, 3, 20260310, 50),
    "fails the status rule": (1, 5, 20260310, 50),
    "no client": (1, 8, 20260310, 50),
}
CURRENT_MONTH_ENTRIES = [
    (1, 2, 20260501, 2),
    (1, 2, 20260531, "1.5"),
    (3, 2, 20260505, 4),
    (2, 4, 20260505, 6),
    (1, 1, 20260505, 5),
    (1, 6, 20260505, 7),
]

TABLES = {
    "time_entries": [
        make_time_entry(entry_id, *row)
        for entry_id, row in enumerate(
            [*INCLUDED_ENTRIES, *EXCLUDED_ENTRIES.values(), *CURRENT_MONTH_ENTRIES]
        )
    ],
    "projects": PROJECTS,
    "staff": make_records(
        "staff_id staff_code", (1, "S0"), (2, "S1"), (3, "S5"), (4, "S7")
    ),
    "team_codes": make_records(
        "doc_id staff_code", (1, "S0"), (1, "S1"), (2, "S1"), (2, "S5")
    ),
    "analyst_map": make_records(
        "staff_code analyst_id", ("S0", "a0"), ("S1", "a1"), ("S7", "a7")
    ),
    "client_rules": make_records(
        "client name_contains required_status",
        ("Beta", "retainer", None),
        ("Gamma", None, RUNNING),
    ),
    "client_registry": make_records(
        "pos client_id name client_type avg_hours contract_hours auto_added extra",
        (0, "c1", "Alpha ", "package", 7.0, None, None, '{ "color": "red" }'),
        (1, "c2", "Beta", "other", 0.0, None, True, None),
        (2, "c3b1", "Gamma", None, 4.0, 12.0, None, None),
        (3, "x9", "Idle", "other", 8.0, None, None, None),
    ),
    "month_snapshots": make_records(
        "month_key snapshot_date",
        ("202604", date(2026, 4, 27)),
        ("202605", date(2026, 5, 4)),
    ),
    "stored_progress": make_records(
        "month_key client_id analyst_id hours",
        ("202604", "c1", "a0", 9.0),
        ("202605", "x9", "a0", 1.0),
    ),
}


def write_tables(folder: Path, **overrides: list[dict]) -> str:
    return write_inputs(folder, **TABLES | overrides)
