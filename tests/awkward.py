"""Generate small input tables of edge-case values.

All data is synthetic, including the deliberately malformed JSON. Values are sampled from short
lists so that ties, name collisions and duplicate ids are common. The data is skewed: one project,
one staff member, one client and one document each account for about a third of their table.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from hourbook.settings import CLOSED, LOGGED, PLANNED, RUNNING, to_date_key
from tests.support import make_time_entry, project, make_records, write_inputs

NAMES = [
    *("Acme", " Acme", "Acme ", "Acme\xa0", "\x1fAcme\r\n", "ACME", "Acne", "Amce"),
    *(
        "Viña Sur",
        "Vin\N{COMBINING TILDE}a Sur",
        "vina  sur",
        "Viña Sur\N{EM SPACE}",
        "Vina Su",
    ),
    *(
        "",
        " ",
        "\t",
        "a",
        'O\'Hara "Sur"',
        "50%_off",
        "x,y",
        "\N{PUSHPIN} Pin",
        "\N{WON SIGN}",
    ),
    *(
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "Zeta",
        "Zeta ",
        " Zeta",
        "Ñandú",
        "Ñandú ",
    ),
    *(f"Cliente {number}" for number in range(12)),
]
CLIENT_IDS = [
    *(
        "c1",
        "c2",
        "c3",
        "c007",
        "c 9",
        "c+8",
        "c-5",
        "c12b3",
        "c1.5",
        "c",
        "C40",
        "x9",
        "crm:4",
    ),
    *("c1_0", "c" + "9" * 28, "c11\xa0", "c\N{ARABIC-INDIC DIGIT SEVEN}", "", None),
    *(f"c{number}" for number in range(20, 40)),
]
KINDS = ["mantencion"] * 3 + ["proyecto"] * 3
KINDS += [
    " MANTENCION\t",
    "mantención",
    "Proyecto",
    "proyecto\xa0",
    "capacitacion",
    " ",
    "",
    None,
]
MODALITIES = ["Paquete de horas", "Gran PAQUETE", "paquete", "Por hora", "", None]
STATUSES = (
    [RUNNING] * 6 + [CLOSED] * 4 + ["Detenido", "EN EJECUCION", "Cerrado ", "", None]
)
PROJECT_NAMES = [
    "Soporte fase_2",
    "Soporte fase 2",
    "100% Bolsa de horas",
    "a\nb",
    "x" * 40_000,
    "",
    None,
]
SCENARIOS = [LOGGED] * 14 + [PLANNED] * 3 + ["registro horas", LOGGED + " ", "", None]
HOURS = ["0.15", "0.45", "0.75", "1.35", 1, 2, 2, 4, 4, 8, 8]
HOURS += [13, 24, "24.01", 300, 0, -2, -25, None]
RESUBMISSION_SECONDS = [0, 0.25, 300, 300.5, 60 * 86_400, 60 * 86_400 + 1]
EDGE_CASE_DATE_KEYS = [
    *(
        None,
        0,
        -20260301,
        260315,
        120260301,
        20260230,
        20260300,
        20260431,
        20260532,
        20251301,
    ),
    *(
        20260001,
        20250229,
        20240229,
        19000229,
        19000101,
        10000101,
        99991231,
        20251229,
        20270103,
    ),
    *(20260131, 20260201, 20260430, 20260501, 20260510, 20260511, 20260531, 20260601),
]
STAFF_CODES = ["AA", "BB", "CC", "DD", "EE", "FF", "GG"]
ANALYST_IDS = ["ana", "ben", "cam", "gone"]
MALFORMED_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[]",
        '[{"clients": []}]',
        '{"clients": [',
        "{}",
        "1,2",
    ),
    *(
        '{"clients": []} x',
        '{"clients": []}{}',
        '{"clients": []}]',
        '{"clients": []},0',
    ),
    *(
        "{'clients': []}",
        '{"clients": [],}',
        '{"clients": [], "a": NaN}',
        '{"Clients": []}',
    ),
    *(
        '{"view": {"clients": []}}',
        '{"clients": null}',
        '{"clients": {}}',
        '{"clients": "[]"}',
    ),
    *(
        '{"clients": [{}, null]}',
        '{"clients": [[]]}',
        '{"clients": ["{}"]}',
        '{"clients": [1]}',
    ),
    *(
        '{"clients": [], "weeklyProgress": null}',
        '{"clients": [{}], "weeklyProgress": []}',
    ),
    *(
        '{"weeklyProgress": {"202605": 3}}',
        '{"weeklyProgress": "{}"}',
        ' \n{"clients":[]}\r\n',
    ),
]


def write_tables(folder: Path, seed: int) -> str:
    rng = Random(seed)
    staff_codes = [*STAFF_CODES, "AA", "aa", "BB ", None, "ZZ"]
    return write_inputs(
        folder,
        time_entries=_random_time_entries(rng),
        projects=[_random_project(rng, project_id) for project_id in range(-2, 130)],
        staff=make_records("staff_id staff_code", *enumerate(staff_codes)),
        team_codes=[
            {
                "doc_id": rng.randrange(1, 60),
                "staff_code": rng.choice([*STAFF_CODES, "nobody"]),
            }
            for _ in range(150)
        ],
        analyst_map=make_records(
            "staff_code analyst_id",
            *zip(STAFF_CODES, ["ana", "ben", "ben", "", "cam"]),
            ("ZZ", "zoe"),
        ),
        client_rules=[
            {
                "client": rng.choice([*NAMES[2:], "No projects"]),
                "name_contains": rng.choice([None, None, "fase_2", "%", ""]),
                "required_status": rng.choice([None, RUNNING, CLOSED]),
            }
            for _ in range(9)
        ]
        * 2,
        client_registry=[_random_client(rng, pos) for pos in rng.sample(range(90), 32)],
        month_snapshots=make_records(
            "month_key snapshot_date",
            *(
                ("202512", None),
                ("202603", date(2026, 3, 31)),
                ("202605", date(2026, 5, 4)),
            ),
            *(("201001", date(2010, 1, 4)), ("a/b=c", None)),
        ),
        stored_progress=_random_progress_rows(rng),
        state_documents=_random_documents(rng),
        job_runs=_random_job_runs(rng),
    )


def _skewed_choice(rng: Random, hot_value: object, other_values: list) -> object:
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _random_project(rng: Random, project_id: int) -> dict:
    if project_id == 1:
        return project(1, "Acme", contract=40, kind="mantencion")
    return project(
        project_id,
        _skewed_choice(rng, "Acme", [*NAMES, None]),
        rng.choice(PROJECT_NAMES),
        rng.choice(STATUSES),
        rng.choice([None, 0, -5, "2.50", 10, 10, 40]),
        rng.choice(KINDS),
        rng.choice(MODALITIES),
    )


def _random_time_entries(rng: Random) -> list[dict]:
    entry_ids = iter(rng.sample(range(-50, 20_000), 8_000))
    rows = []
    for _ in range(3_000):
        day = date(2026, 5, 31) - timedelta(
            days=rng.randrange(rng.choice([31, 120, 520]))
        )
        delay = timedelta(
            days=rng.choice([0, 0, 0, 3, 40, -10]), hours=rng.choice([9, 18])
        )
        row = make_time_entry(
            next(entry_ids),
            _skewed_choice(rng, 0, [*range(13), None]),
            _skewed_choice(rng, 1, [*range(-2, 133), None]),
            rng.choice(EDGE_CASE_DATE_KEYS) if rng.random() < 0.1 else to_date_key(day),
            rng.choice(HOURS),
            rng.choice(SCENARIOS),
            (
                None
                if rng.random() < 0.05
                else datetime(day.year, day.month, day.day) + delay
            ),
        )
        rows += [row] * rng.choice([1] * 12 + [2, 3])
        while row["recorded_at"] and rng.random() < 0.15:
            offset = timedelta(seconds=rng.choice(RESUBMISSION_SECONDS))
            resubmission = {
                "entry_id": next(entry_ids),
                "recorded_at": row["recorded_at"] + offset,
            }
            rows.append(row := row | resubmission | {"scenario": LOGGED})
    rng.shuffle(rows)
    return rows


def _random_client(rng: Random, pos: int) -> dict:
    extras = [
        None,
        "{}",
        '{ "color":"red", "notes": null, "billing": {"day": 1.50, "id": []}}',
    ]
    return {
        "pos": pos,
        "client_id": rng.choice(CLIENT_IDS),
        "name": rng.choice([*NAMES, None]),
        "client_type": rng.choice([None, "", "monthly", "package", "Typed by hand"]),
        "avg_hours": rng.choice([None, 0.0, 7.5, -1.0]),
        "monthly_hours": rng.choice([None, None, 12.1]),
        "contract_hours": rng.choice([None, 0.0, 25.0, 1e22]),
        "auto_added": rng.choice([None, True, False]),
        "added_date": rng.choice([None, date(2025, 6, 6)]),
        "extra": rng.choice(extras),
    }


def _random_progress_rows(rng: Random) -> list[dict]:
    months = ["202512", "202603", "202605", "202604", "a/b=c", ""]
    client_ids = [client_id for client_id in CLIENT_IDS if client_id is not None]
    keys = {
        tuple(map(rng.choice, (months, client_ids, ANALYST_IDS))) for _ in range(300)
    }
    rows = [(*key, rng.choice([None, 0.0, 2.0, 4.004, 8.25])) for key in sorted(keys)]
    return make_records("month_key client_id analyst_id hours", *rows)


def _random_job_runs(rng: Random) -> list[dict]:
    start_times = [
        datetime(2025, 11, 3, 9) + timedelta(days=rng.randrange(190)) for _ in range(14)
    ]
    start_times += [
        *start_times[:3],
        datetime(2026, 3, 31, 23, 59, 59),
        datetime(2030, 1, 1),
    ]
    jobs = ["weekly"] * 5 + ["monthly"] * 3 + ["Weekly"]
    run_ids = rng.sample(range(100), len(start_times))
    rows = [
        (run_id, rng.choice(jobs), "manual", start)
        for run_id, start in zip(run_ids, start_times)
    ]
    return make_records("run_id job started_by started_at", *rows)


def _random_client_object(rng: Random) -> dict:
    fields = {
        "id": rng.choice([*CLIENT_IDS[:19], 5]),
        "name": rng.choice([*NAMES, None, 12]),
        "type": rng.choice(["monthly", "package", "", None, 3, ["monthly"]]),
        "avgHrs": rng.choice([0, 30, 30.0, 1e-7, "12", None, True]),
        "monthlyHrs": rng.choice([4.5, 12345678901234567890123, {}]),
        "contractHrs": rng.choice([20, 20.0, 0, "20", None]),
        "autoAdded": rng.choice([True, True, False, "true", 1, None]),
        "addedDate": rng.choice(
            ["2026-01-31", "2026-02-30", "2026-1-5", "2026-01-31 ", 2026]
        ),
        "notes": rng.choice(
            [None, 'line\nbreak "quoted" \\', {"clients": [1, None, 2.5]}]
        ),
        "ID": "other case",
        "\N{PUSHPIN}": [],
        "\N{FULLWIDTH TILDE}": False,
    }
    return {name: value for name, value in fields.items() if rng.random() < 0.75}


def _random_history(rng: Random) -> dict:
    progress_map = {
        "c1:ana": 2.5,
        "crm:4:ben": 3,
        "no colon": 1,
        ":": None,
        "c2:": "4",
        "": True,
    }
    snapshots = {
        "202605": {"date": "2026-05-04", "progress": progress_map, "locked": True},
        "202604": {"date": "2026-04-31", "progress": progress_map, "locked": True},
        "202603": {"date": 20260330, "progress": {}},
        "202602": {"progress": [1]},
        "202601": None,
        "": "text",
    }
    return {month: value for month, value in snapshots.items() if rng.random() < 0.6}


def _random_documents(rng: Random) -> list[dict]:
    rows = []
    for doc_id in range(1, 21):
        client_lists = [[_random_client_object(rng) for _ in range(rng.randrange(8))]]
        for version in sorted(rng.sample(range(200), 70 if doc_id == 1 else 4)):
            if len(client_lists) > 1 and rng.random() < 0.3:
                client_lists.append(client_lists[-2])
            else:
                retained_clients = [
                    client for client in client_lists[-1] if rng.random() < 0.85
                ]
                updates = [
                    {},
                    {},
                    {},
                    {"type": "other"},
                    {"contractHrs": 35, "avgHrs": 2},
                ]
                updated_clients = [
                    client | rng.choice(updates) for client in retained_clients
                ]
                client_lists.append([*updated_clients, _random_client_object(rng)])
            body = {"theme": {"dark": None}, "clients": client_lists[-1]}
            if rng.random() < 0.8:
                body["weeklyProgress"] = _random_history(rng)
            json_options = {
                "ensure_ascii": rng.random() < 0.5,
                "indent": rng.choice([None, 1]),
            }
            body_json = (
                '{"clients": [{'
                if rng.random() < 0.1
                else json.dumps(body, **json_options)
            )
            rows.append((doc_id, version, body_json))
    for doc_id, body in enumerate(MALFORMED_BODIES, start=21):
        rows += [(doc_id, 1, '{"clients": [{"id": "c1"}]}'), (doc_id, 2, body)]
    rng.shuffle(rows)
    return make_records("doc_id doc_version body", *rows)
