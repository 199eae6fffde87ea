"""Naive row-by-row reference implementation of the library, used as a test oracle."""

from __future__ import annotations

import json
import re
import unicodedata
from collections import defaultdict
from datetime import date
from decimal import Decimal

from hourbook.settings import Period, Settings

CLIENT_JSON_FIELDS = {
    "client_id": ("id", (str,)),
    "name": ("name", (str,)),
    "client_type": ("type", (str,)),
    "avg_hours": ("avgHrs", (int, float)),
    "monthly_hours": ("monthlyHrs", (int, float)),
    "contract_hours": ("contractHrs", (int, float)),
    "auto_added": ("autoAdded", (bool,)),
    "added_date": ("addedDate", (str,)),
}
INVALID_JSON = object()


class Firm:
    """In-memory model of the jobs.

    Input tables are lists of dicts, and each job method updates a client list in place.
    """

    def __init__(self, tables: dict[str, list[dict]], settings: Settings):
        self.tables = tables
        self.analysts = {
            row["staff_code"]: row["analyst_id"] for row in tables["analyst_map"]
        }
        self.projects = [
            p for p in tables["projects"] if p["status"] in settings.statuses
        ]
        eligible_projects = {
            p["project_id"]: p for p in self.projects if self._passes(p)
        }
        staff_codes = {
            person["staff_id"]: person["staff_code"] for person in tables["staff"]
        }
        self.work = defaultdict(list)
        for row in tables["time_entries"]:
            if (
                row["scenario"] == settings.scenario
                and row["project_id"] in eligible_projects
            ):
                self.work[staff_codes.get(row["staff_id"])].append(
                    row | eligible_projects[row["project_id"]]
                )

    def _passes(self, project: dict) -> bool:
        def matches_rule(rule: dict) -> bool:
            substring = rule["name_contains"]
            name = project["project_name"]
            name_matches = substring is None or (name is not None and substring in name)
            return name_matches and rule["required_status"] in (None, project["status"])

        client = project["client"]
        rules = [
            rule for rule in self.tables["client_rules"] if rule["client"] == client
        ]
        return client is not None and (not rules or any(map(matches_rule, rules)))

    def counted(
        self, period: Period, doc_id=None, known_at=None
    ) -> dict[str, list[dict]]:
        """Return the period's eligible time entries grouped by client, sorted by client name."""
        team_codes = {
            r["staff_code"]
            for r in self.tables["team_codes"]
            if doc_id in (None, r["doc_id"])
        }
        by_client = defaultdict(list)
        for code in team_codes:
            for row in self.work[code]:
                is_late = (
                    known_at and row["recorded_at"] and row["recorded_at"] > known_at
                )
                if (
                    period.first_key <= (row["date_key"] or 0) <= period.last_key
                    and not is_late
                ):
                    by_client[row["client"]].append(row | {"staff_code": code})
        return dict(sorted(by_client.items()))

    def monthly(self, clients: list[dict], settings: Settings, **filters) -> None:
        for name, rows in self.counted(settings.trailing_months, **filters).items():
            matches = [
                c for c in clients if (c.get("name") or "").strip() == name.strip()
            ]
            row = min(
                matches or [register_client(clients, name, strict, settings)],
                key=lambda c: c["pos"],
            )
            client_type, contract_hours = derive_contract_terms(rows)
            field = "monthly_hours" if client_type == "monthly" else "avg_hours"
            row[field] = round(float(hours(rows)) / settings.months, 1)
            if row.get("auto_added") or not row.get("client_type"):
                row["client_type"] = client_type
            row["contract_hours"] = contract_hours or row.get("contract_hours")

    def weekly(
        self, clients: list[dict], settings: Settings, **filters
    ) -> dict[tuple, float]:
        """Append new clients and return the current month's hours by (client ID, analyst ID)."""
        ids_by_name = {
            c.get("name"): c.get("client_id")
            for c in sorted(clients, key=lambda c: c["pos"])
        }
        entries_by_pair = defaultdict(list)
        for name, rows in self.counted(settings.current_month, **filters).items():
            for row in rows:
                entries_by_pair[
                    ids_by_name.get(name), self.analysts.get(row["staff_code"])
                ].append(row)
            if name not in ids_by_name:
                client_type, contract_hours = derive_contract_terms(
                    [p for p in self.projects if p["client"] == name]
                )
                new_client = register_client(clients, name, lenient, settings)
                new_client.update(
                    client_type=client_type, contract_hours=contract_hours
                )
        return {
            pair: float(hours(rows))
            for pair, rows in entries_by_pair.items()
            if all(pair)
        }


def hours(rows: list[dict]) -> Decimal:
    return sum(row["hours"] or Decimal(0) for row in rows)


def derive_contract_terms(rows: list[dict]) -> tuple[str, float | None]:
    contract_hours, kind, modality = (
        max((row[column] for row in rows if row[column] is not None), default="")
        for column in ("contract_hours", "kind", "modality")
    )
    project_type = "package" if "paquete" in modality.lower() else "other"
    types_by_kind = {"mantencion": "monthly", "proyecto": project_type}
    return types_by_kind.get(kind.strip().lower(), "other"), (
        float(contract_hours) if contract_hours else None
    )


def strict(remainder: str) -> str:
    return remainder.strip() if re.fullmatch("[+-]?[0-9]+", remainder.strip()) else ""


def lenient(remainder: str) -> str:
    return re.sub("[^0-9]", "", remainder)


def register_client(
    clients: list[dict], name: str, extract_digits, settings: Settings
) -> dict:
    ids = [client.get("client_id") or "" for client in clients]
    id_numbers = [
        int(extract_digits(client_id[1:]) or 0)
        for client_id in ids
        if client_id[:1] == "c"
    ]
    row = {
        "pos": max((client["pos"] for client in clients), default=-1) + 1,
        "client_id": f"c{max([0, *(number for number in id_numbers if number < 2**63)]) + 1}",
        "name": name,
        "avg_hours": 0.0,
        "auto_added": True,
        "added_date": settings.run_date,
    }
    clients.append(row)
    return row


def parse_json_body(body: str | None) -> object:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID_JSON


def current_documents(tables: dict[str, list[dict]]) -> dict[int, object]:
    sorted_rows = sorted(tables["state_documents"], key=lambda row: row["doc_version"])
    return {row["doc_id"]: parse_json_body(row["body"]) for row in sorted_rows}


def extract_client_list(document: object) -> list[dict] | None:
    clients = document.get("clients") if isinstance(document, dict) else None
    is_valid = isinstance(clients, list) and all(
        isinstance(element, dict) for element in clients
    )
    return clients if is_valid else None


def iso_date(value: object) -> date | None:
    try:
        return (
            date.fromisoformat(value)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", value)
            else None
        )
    except (TypeError, ValueError):
        return None


def number(value: object) -> float | None:
    return float(value) if type(value) in (int, float) else None


def to_registry_rows(elements: list[dict]) -> list[dict]:
    """Convert client JSON objects to registry rows."""
    rows = []
    for pos, element in enumerate(elements):
        row = {"pos": pos}
        for column, (json_key, allowed_types) in CLIENT_JSON_FIELDS.items():
            value = (
                element.get(json_key)
                if type(element.get(json_key)) in allowed_types
                else None
            )
            row[column] = number(value) if float in allowed_types else value
        extra_keys = set(element) - {
            json_key for json_key, _ in CLIENT_JSON_FIELDS.values()
        }
        row.update(
            added_date=iso_date(row["added_date"]),
            extra_keys=",".join(sorted(extra_keys)),
        )
        rows.append(row)
    return rows


def apply_registry_edits(elements: list[dict], rows: list[dict]) -> None:
    """Write changed columns back to the client JSON objects, appending objects for new rows."""
    elements += [{} for _ in rows[len(elements) :]]
    for element, old_row, new_row in zip(elements, to_registry_rows(elements), rows):
        for column, (json_key, _) in CLIENT_JSON_FIELDS.items():
            if (value := new_row.get(column)) != old_row[column]:
                element[json_key] = (
                    value.isoformat() if isinstance(value, date) else value
                )


def connected_components(nodes, edges) -> list[set]:
    """Return the graph's connected components, including nodes that only appear in `edges`."""
    component_by_node = {
        node: {node}
        for node in {*nodes, *(endpoint for edge in edges for endpoint in edge)}
    }
    for edge in edges:
        smaller, larger = sorted(
            (component_by_node[endpoint] for endpoint in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def fold(text: str | None) -> str:
    decomposed = unicodedata.normalize("NFD", text or "")
    unaccented = "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    )
    return " ".join(unaccented.lower().split())


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]
