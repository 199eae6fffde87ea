"""Tests for client entity resolution and fuzzy matching against brute-force references."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from hourbook.audits import registry
from hourbook.operators import components
from hourbook.operators.similarity import fuzzy_join
from hourbook.plans import upkeep
from hourbook.session import configured
from hourbook.sources.state import load_state
from hourbook.sources.store import Store
from tests import model
from tests.support import assert_rows, read_inputs


def expected_alias_groups(clients: list[dict]) -> list[dict]:
    id_by_pos = {row["pos"]: row["client_id"] for row in clients}
    edges = [(row["pos"], ("id", row["client_id"])) for row in clients]
    edges += [(row["pos"], ("name", model.fold(row["name"]))) for row in clients]
    rows = []
    for group in model.connected_components(
        id_by_pos, [edge for edge in edges if edge[1][1]]
    ):
        members = sorted(node for node in group if node in id_by_pos)
        main_id = next((id_by_pos[pos] for pos in members if id_by_pos[pos]), None)
        group_fields = {
            "group_pos": members[0],
            "group_size": len(members),
            "main_id": main_id,
        }
        rows += [{"pos": pos} | group_fields for pos in members]
    return rows


def test_alias_groups(spark, folder):
    expected = expected_alias_groups(read_inputs(folder)["client_registry"])
    assert_rows(registry.client_alias_groups(spark, folder), expected)


def test_consolidation_merges_hours_into_main_id_idempotently(spark, folder, tmp_path):
    inputs = read_inputs(folder)
    clients = inputs["client_registry"]
    main_id_by_pos = {
        row["pos"]: row["main_id"] for row in expected_alias_groups(clients)
    }
    id_map = {
        row["client_id"]: main_id_by_pos[row["pos"]]
        for row in clients
        if row["client_id"]
    }
    hours_by_key = defaultdict(list)
    for month_key, client_id, analyst_id, hours in map(
        dict.values, inputs["stored_progress"]
    ):
        hours_by_key[month_key, id_map.get(client_id, client_id), analyst_id].append(
            hours
        )
    expected_progress = [
        (*key, None if set(values) == {None} else float(sum(filter(None, values))))
        for key, values in hours_by_key.items()
    ]

    first_run_df = upkeep.consolidate_registry(spark, folder, tmp_path)
    assert_rows(
        first_run_df, [(*row, len(hours_by_key[row[:3]])) for row in expected_progress]
    )
    second_run_df = upkeep.consolidate_registry(spark, folder, tmp_path)
    assert_rows(second_run_df, [(*row, 1) for row in expected_progress])

    store = Store(spark, tmp_path)
    expected_clients = [
        row | {"client_id": main_id_by_pos[row["pos"]] or row["client_id"]}
        for row in clients
    ]
    assert_rows(load_state(store).clients, expected_clients)
    assert_rows(load_state(store).progress, expected_progress)
    remapped_ids = [(old, new) for old, new in id_map.items() if old != new]
    assert_rows(store.read(upkeep.ID_MAP), remapped_ids)


def test_suggests_closest_registered_name(spark, folder):
    inputs = read_inputs(folder)
    registered = [(model.fold(row["name"]), row) for row in inputs["client_registry"]]
    unmatched_names = {row["client"] for row in inputs["projects"]} - {
        row["name"] for _, row in registered
    }
    expected = []
    for name in unmatched_names - {None}:
        query = model.fold(name)
        candidates = [
            row | {"distance": distance}
            for target, row in registered
            if query and target and abs(len(query) - len(target)) <= 2
            if (distance := model.edit_distance(query, target)) <= 2
        ]
        best_match = min(
            candidates, key=lambda row: (row["distance"], row["pos"]), default={}
        )
        expected.append(best_match | {"client": name})
    assert_rows(registry.suggest_registry_matches(spark, folder), expected)


@pytest.mark.parametrize(
    "crowd", [0, 3, 1_000], ids=["all-fine", "mixed", "all-coarse"]
)
def test_fuzzy_join_finds_all_matches_within_edit_distance(spark, crowd):
    rng, alphabet = Random(5), "ab ñ\N{PUSHPIN}"

    def mutate(text: str) -> str:
        index = rng.randrange(len(text) + 1)
        return (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.randrange(2) :]
        )

    lengths = [*range(1, 20), 31, 60] * 4
    targets = {"".join(rng.choices(alphabet, k=length)) for length in lengths}
    targets |= {f"a long shared beginning {number}" for number in range(95, 115)}
    queries = {
        mutate(mutate(mutate(text) if extra_edit else text))
        for text in targets
        for extra_edit in (0, 0, 1)
    }
    expected = [
        (query, target, distance)
        for query in queries
        for target in targets
        if (distance := model.edit_distance(query, target)) <= 2
    ]
    matches_df = fuzzy_join(
        spark.createDataFrame([(text,) for text in queries], "query string"),
        spark.createDataFrame([(text,) for text in targets], "target string"),
        crowd,
    )
    assert_rows(matches_df, expected)


def test_fuzzy_join_skips_deletion_variants_for_few_long_names(spark, monkeypatch):
    monkeypatch.delattr("hourbook.operators.similarity._deletions")
    base_name = "".join(Random(3).choices("abcdefgh ", k=1_500))
    targets = [
        (f"{base_name[:700]}{number}{base_name[700:]}",)
        for number in range(100, 400, 3)
    ]
    matches_df = fuzzy_join(
        spark.createDataFrame(
            [(f"{base_name[:700]}25{base_name[700:]}",)], "query string"
        ),
        spark.createDataFrame(targets, "target string"),
        crowd=5,
    )
    distances = (
        (text, model.edit_distance("25", text[700:703])) for (text,) in targets
    )
    assert_rows(matches_df.drop("query"), [pair for pair in distances if pair[1] <= 2])


def test_connected_components_of_chain_star_and_random_graphs(
    spark, like_a_cluster, monkeypatch
):
    rng = Random(7)
    chain_edges = list(pairwise(range(-700, 700)))
    star_edges = [(2**63 - 1, leaf) for leaf in range(1_000, 2_000)]
    random_edges = [
        (rng.randrange(3_000, 3_600), rng.randrange(3_000, 3_600)) for _ in range(300)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *random_edges, (5_000, 5_000)]
    expected = model.connected_components([9_999], edges)

    monkeypatch.setattr(components, "BATCHES_IN_MEMORY", 2)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        labelled_df = components.label_components(
            spark.createDataFrame(
                [(node,) for group in expected for node in group], "node long"
            ),
            "node",
            spark.createDataFrame([*edges, (None, 9_999)], "one long, other long"),
        )
    actual = labelled_df.toPandas().groupby("component").node.agg(sorted)
    assert sorted(actual) == sorted(map(sorted, expected))

    # A size estimate that is raised to a power in every iteration would soon stall the planner.
    size_estimate = (
        labelled_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert int(size_estimate).bit_length() < 1_000
