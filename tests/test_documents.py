"""Tests for JSON document jobs and audits against a reference built on Python's JSON parser."""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import groupby

import pytest
from hourbook.audits import versions
from hourbook.plans import monthly
from hourbook.steps import storage
from tests import model
from tests.support import assert_rows, read_inputs, select


@pytest.fixture
def inputs(folder):
    return read_inputs(folder)


def build_version_histories(inputs, columns) -> dict[int, list[tuple[int, dict]]]:
    """Return each document's valid versions in order, with client states keyed by client id."""
    histories = defaultdict(list)
    for row in sorted(inputs["state_documents"], key=lambda row: row["doc_version"]):
        elements = model.extract_client_list(model.parse_json_body(row["body"]))
        if elements is not None:
            clients = [
                client
                for client in model.to_registry_rows(elements)
                if client["client_id"]
            ]
            states = {
                c["client_id"]: tuple(c[name] for name in columns)
                for c in clients[::-1]
            }
            histories[row["doc_id"]].append((row["doc_version"], states))
    return histories


def test_validation_reports_first_error(spark, folder, inputs):
    versions_by_doc = defaultdict(list)
    for row in inputs["state_documents"]:
        versions_by_doc[row["doc_id"]].append(row["doc_version"])
    expected = []
    for row in inputs["state_documents"]:
        document = model.parse_json_body(row["body"])
        expected_row = row | {
            "is_current": row["doc_version"] == max(versions_by_doc[row["doc_id"]])
        }
        if document is model.INVALID_JSON:
            expected_row["verdict"] = "unreadable"
        elif not isinstance(document, dict):
            expected_row["verdict"] = "not_object"
        elif model.extract_client_list(document) is None:
            expected_row["verdict"] = (
                "bad_clients" if "clients" in document else "no_clients"
            )
        else:
            expected_row.update(
                verdict="bad_history", client_count=len(document["clients"])
            )
            if isinstance(history := document.get("weeklyProgress", {}), dict):
                expected_row.update(verdict="ok", month_count=len(history))
        expected.append(expected_row)
    assert_rows(versions.validate_state_documents(spark, folder), expected)


def test_version_changes(spark, folder, inputs):
    field_names = [
        model.CLIENT_JSON_FIELDS[column][0] for column in versions.COMPARED_COLUMNS
    ]
    expected = []
    for doc_id, history in build_version_histories(
        inputs, versions.COMPARED_COLUMNS
    ).items():
        for (_, old), (version, new) in zip(history, history[1:]):
            expected += [
                (doc_id, version, key, "added", None) for key in set(new) - set(old)
            ]
            expected += [
                (doc_id, version, key, "removed", None) for key in set(old) - set(new)
            ]
            for key in set(old) & set(new):
                if changed_fields := [
                    name
                    for name, a, b in zip(field_names, old[key], new[key])
                    if a != b
                ]:
                    expected.append(
                        (
                            doc_id,
                            version,
                            key,
                            "changed",
                            ",".join(sorted(changed_fields)),
                        )
                    )
    assert_rows(versions.document_version_changes(spark, folder), expected)


def test_lost_updates(spark, folder, inputs):
    expected = []
    for doc_id, history in build_version_histories(
        inputs, versions.COMPARED_COLUMNS
    ).items():
        for (_, first), (lost_version, second), (revert_version, third) in zip(
            history, history[1:], history[2:]
        ):
            for key in {*first, *second}:
                if first.get(key) == third.get(key) != second.get(key):
                    change_type = "edit" if key in second else "removal"
                    loss_type = change_type if key in first else "addition"
                    expected.append(
                        (doc_id, key, lost_version, revert_version, loss_type)
                    )
    assert expected
    assert_rows(versions.lost_document_updates(spark, folder), expected)


def test_terms_history(spark, folder, inputs):
    expected = []
    for doc_id, history in build_version_histories(
        inputs, versions.TERMS_COLUMNS
    ).items():
        for key in {key for _, states in history for key in states}:
            runs = groupby(history, lambda snapshot: snapshot[1].get(key))
            starts = [(next(run)[0], terms) for terms, run in runs]
            for (start, terms), (end, _) in zip(starts, [*starts[1:], (None, None)]):
                expected += [(doc_id, key, start, end, *terms)] if terms else []
    assert_rows(versions.client_terms_history(spark, folder), expected)


def test_scans_filters_and_explodes_documents_into_client_rows(spark, awkward_folder):
    documents = read_inputs(awkward_folder)["state_documents"]
    sorted_documents = sorted(documents, key=lambda row: row["doc_version"])
    latest_bodies = {row["doc_id"]: row["body"] or "" for row in sorted_documents}
    scanned = dict(storage.scan_state_documents(spark, awkward_folder).collect())
    assert scanned == {doc_id: body for doc_id, body in latest_bodies.items() if body}

    parsed = [
        (row, model.extract_client_list(model.parse_json_body(row["body"])))
        for row in documents
    ]
    valid = [(row, elements) for row, elements in parsed if elements is not None]
    assert_rows(
        storage.filter_valid_documents(spark, awkward_folder), [row for row, _ in valid]
    )
    clients = [
        row | client
        for row, elements in valid
        for client in model.to_registry_rows(elements)
    ]
    assert_rows(storage.explode_clients(spark, awkward_folder), clients)


def test_assembles_documents_from_stored_progress(spark, awkward_folder):
    team_hours_sql = """
        SELECT doc_id, month_key, client_id || ':' || analyst_id, hours
        FROM stored_progress JOIN month_snapshots USING (month_key)
        JOIN analyst_map USING (analyst_id) JOIN team_codes USING (staff_code)
    """
    expected = defaultdict(dict)
    for doc_id, month_key, key, hours in select(awkward_folder, team_hours_sql):
        expected[doc_id, month_key][key] = hours
    progress_maps = storage.build_progress_map(spark, awkward_folder).collect()
    assert {row[:2]: json.loads(row.pairs) for row in progress_maps} == expected
    for row in storage.assemble_state_documents(spark, awkward_folder).collect():
        for month_key, month in json.loads(row.body)["weeklyProgress"].items():
            assert month["progress"] == expected.pop((row.doc_id, month_key), {})
    assert not expected
