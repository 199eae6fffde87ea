"""Tests that fuzzy name matching finds every match while keeping shuffles small."""

from __future__ import annotations

import pytest

from hourbook.audits.registry import suggest_registry_matches
from hourbook.operators import similarity
from hourbook.sources.scratch import checkpoint
from tests import model
from tests.support import (
    assert_rows,
    project,
    make_records,
    get_shuffle_metrics,
    write_inputs,
)

BASE_NAME = "abcdefghijklmnopqrstuvwx"


def run_near_matches(spark, queries, targets):
    return similarity.fuzzy_join(
        spark.createDataFrame([(text,) for text in queries], "query string"),
        spark.createDataFrame([(text,) for text in targets], "target string"),
    )


@pytest.fixture
def steps(monkeypatch):
    """Capture the intermediate DataFrames that the fuzzy join checkpoints."""
    captured_dfs = []

    def checkpoint_spy(df):
        captured_dfs.append(df)
        return checkpoint(df)

    monkeypatch.setattr(similarity, "checkpoint", checkpoint_spy)
    return captured_dfs


def test_redundant_signatures_are_not_shuffled(spark, steps):
    assert_rows(run_near_matches(spark, [BASE_NAME], [BASE_NAME[::-1]]), [])
    assert (
        max(shuffle.rows for df in steps for shuffle in get_shuffle_metrics(df))
        <= 115 + 15
    )


def test_unmatched_signatures_are_shuffled_once_without_text_columns(spark, steps):
    matches_df = run_near_matches(spark, [BASE_NAME], [BASE_NAME[::-1], BASE_NAME[1:]])
    assert_rows(matches_df, [(BASE_NAME, BASE_NAME[1:], 1)])
    assert max(shuffle.rows for shuffle in get_shuffle_metrics(matches_df)) < 15
    (largest,) = (
        shuffle
        for df in steps
        for shuffle in get_shuffle_metrics(df)
        if shuffle.rows > 100
    )
    assert not {"query", "target"} & set(largest.columns)


def test_only_queried_names_are_ranked(spark, tmp_path, like_a_cluster):
    clients = make_records(
        "pos name", *((pos, f"Firm {pos:03d}" * 3) for pos in range(100))
    )
    query_name = clients[7]["name"].upper()
    folder = write_inputs(
        tmp_path, projects=[project(1, query_name)], client_registry=clients
    )
    suggestions_df = suggest_registry_matches(spark, folder)
    assert_rows(suggestions_df, [clients[7] | {"client": query_name, "distance": 0}])
    assert {
        shuffle.rows
        for shuffle in get_shuffle_metrics(suggestions_df)
        if "query" in shuffle.columns
    } == {1}


def test_finds_all_matches_within_edit_distance_two(spark):
    def generate_edits(text: str) -> set[str]:
        positions = range(len(text) + 1)
        operations = (("#", 0), ("#", 1), ("", 1))
        return {
            text[:i] + inserted + text[i + num_deleted :]
            for i in positions
            for inserted, num_deleted in operations
        }

    targets = [BASE_NAME[:length] for length in (*range(1, 14), 24)]
    queries = {
        edit2
        for text in targets
        for edit1 in generate_edits(text)
        for edit2 in generate_edits(edit1)
    }
    expected = [
        (query, target, distance)
        for query in queries
        for target in targets
        if (distance := model.edit_distance(query, target)) <= 2
    ]
    assert_rows(run_near_matches(spark, queries, targets), expected)


def test_fuzzy_join_ignores_nulls_and_duplicates(spark):
    matches_df = run_near_matches(
        spark, [None, "", "abc", "abc"], [None, "", "ab", "ab"]
    )
    assert_rows(matches_df, [("", "", 0), ("", "ab", 2), ("abc", "ab", 1)])


@pytest.mark.parametrize(
    "registered", [True, False], ids=["odd-registry", "empty-registry"]
)
def test_handles_null_blank_and_duplicate_names(
    spark, tmp_path, like_a_cluster, registered
):
    clients = make_records(
        "pos client_id name",
        (0, "c1", None),
        (1, "c1", " "),
        (2, None, "Alpha"),
        (3, "c3", "ALPHA"),
        (4, "c4", "Alphas"),
    )
    names = [None, "", "x", "Alpha", "alphas", " álpha", "Alpa", "Alphx", "Omega"]
    projects = [project(project_id, name) for project_id, name in enumerate(names)]
    folder = write_inputs(
        tmp_path,
        projects=projects * 2,
        client_registry=clients * 2 if registered else [],
    )
    best_matches = {"alphas": (4, 0), " álpha": (2, 0), "Alpa": (2, 1), "Alphx": (2, 1)}
    expected = [
        {"client": name} for name in (("", "x", "Omega") if registered else names[1:])
    ]
    if registered:
        for name, (pos, distance) in best_matches.items():
            expected.append(clients[pos] | {"client": name, "distance": distance})
    assert_rows(suggest_registry_matches(spark, folder), expected)
