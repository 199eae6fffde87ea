"""Test the team jobs that run alongside the app: edits, JSON edge cases, findings and migration."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourbook import Tables
from hourbook.audits.versions import validate_state_documents
from hourbook.functions.verbatim import PLACEHOLDER_MARKER, protect
from hourbook.plans import migration
from hourbook.sources.store import Store
from tests import model, small_firm
from tests.support import assert_rows, make_records

# Synthetic JSON object members that are valid but that Spark's built-in parser alters or rejects.
EDGE_CASE_JSON_MEMBERS = [
    '"long": 12345678901234567890123456789012345678901',
    '"far": [1e400, -2.5E-400, 0.123456789012345678901234567890123456789012]',
    r'"cut": ["a\ud83d", "\\ud83d\ude00", "\ud83d\ude00"]',
    r'"\ud83d": 1, "\ud83e": {"\udc00": [{}], "b": null}',
    '"deep": ' + '[{"a":' * 600 + "1" + "}]" * 600,
    f'"{"n" * 50_001}": true',
    f'"{PLACEHOLDER_MARKER}": ["{PLACEHOLDER_MARKER}61{PLACEHOLDER_MARKER}", "\\ufdd0", "{PLACEHOLDER_MARKER}{PLACEHOLDER_MARKER}"]',
]


def parse_json_lossless(text: str) -> object:
    return json.loads(text, parse_float=Decimal)


def create_tables_with_documents(spark, folder, *versions) -> Tables:
    rows = make_records("doc_id doc_version body", *versions)
    return Tables(spark, small_firm.write_tables(folder, state_documents=rows))


@settings(max_examples=2_000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*'[]{}:, "1-', '"a"', '"a":', "1e400", "null", r'"\ud83d":']),
        max_size=9,
    )
)
def test_protect_accepts_only_valid_json(tokens):
    text = "".join(tokens)
    assert (protect(text) is None) == (
        model.parse_json_body(text) is model.INVALID_JSON
    )


def test_merging_documents_does_not_double_count_hours(spark, tmp_path):
    def make_document(clients, date, progress):
        return json.dumps(
            {
                "clients": clients,
                "weeklyProgress": {"202605": {"date": date, "progress": progress}},
            }
        )

    first_doc_clients = [
        {"id": "c1", "name": "b ", "type": "package"},
        {"id": "c2", "name": "b"},
        {"id": "c3"},
        {"id": "c3", "name": "B"},
    ]
    tables = create_tables_with_documents(
        spark,
        tmp_path,
        (
            1,
            1,
            make_document(
                first_doc_clients,
                "2026-05-04",
                {"c1:x": 1, "c2:x": 2, "c1:y": 4, "c3:x": 8, "c1:": 9},
            ),
        ),
        (
            2,
            1,
            make_document(
                [{"id": "c7", "name": "b", "contractHrs": 5}],
                "2026-05-11",
                {"c7:y": 16, "c7:x": None},
            ),
        ),
        (
            3,
            1,
            make_document([{"id": "c1", "name": "b"}], None, {"c1:x": 32, "c1:z": 64}),
        ),
        (4, 1, "["),
    )
    expected = [
        ("client", "c1", None, None, "B", None, None, 1),
        ("client", "c2", None, None, "b", "package", None, 1),
        ("progress", "c2", "202605", "x", "b", None, 3.0, 1),
        ("progress", "c2", "202605", "y", "b", None, 16.0, 2),
        ("progress", "c2", "202605", "z", "b", None, 64.0, 3),
    ]
    assert_rows(
        migration.merge_team_documents(spark, tables, tmp_path / "merged"), expected
    )
    store = Store(spark, tmp_path / "merged")
    expected_excluded = [
        (4, "unreadable"),
        (1, "2"),
        (1, "c3:x"),
        (1, "c1:"),
        (2, "c7:x"),
    ]
    assert_rows(
        store.read(migration.EXCLUDED_RECORDS).select("doc_id", "item"),
        expected_excluded,
    )
    assert_rows(store.read(migration.ID_MAP).where("doc_id = 2"), [(2, 0, "c7", "c2")])
