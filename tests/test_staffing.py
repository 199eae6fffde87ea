"""Test staffing groups, hour balancing and handovers against in-memory reference results."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from hourbook.reports import handovers, staffing
from tests.model import connected_components
from tests.support import assert_rows, select

STAFF_CLIENT_HOURS_SQL = """
    SELECT staff_id, client, sum(h) FROM recent JOIN named USING (project_id)
    WHERE staff_id IS NOT NULL GROUP BY ALL
"""
ACCOUNTS_SQL = """
    SELECT analyst_id, client, sum(h)::DOUBLE / 3
    FROM recent JOIN named USING (project_id) JOIN staff USING (staff_id)
    JOIN analyst_map USING (staff_code) GROUP BY ALL HAVING sum(h) > 0
"""
TEAM_MEMBERS_SQL = "SELECT DISTINCT doc_id, analyst_id FROM team_codes JOIN analyst_map USING (staff_code)"


def sum_by_key(key_index: int, values: dict) -> Counter:
    totals = Counter()
    for key, value in values.items():
        totals[key[key_index]] += value
    return totals


def test_staffing_groups(spark, folder):
    hours_by_pair = {
        (staff_id, client): hours
        for staff_id, client, hours in select(folder, STAFF_CLIENT_HOURS_SQL)
    }
    staff_totals = sum_by_key(0, hours_by_pair)
    edges = [
        pair
        for pair, hours in hours_by_pair.items()
        if hours > 0 and 4 * hours >= staff_totals[pair[0]]
    ]
    expected = []
    for group in connected_components(staff_totals, edges):
        staff_ids = [node for node in group if isinstance(node, int)]
        expected += [
            (staff_id, min(staff_ids), len(staff_ids), len(group) - len(staff_ids))
            for staff_id in staff_ids
        ]
    assert_rows(staffing.staffing_groups(spark, folder), expected)


def test_balancing_matches_ten_iterations_of_proportional_fitting(spark, folder):
    rows = select(folder, STAFF_CLIENT_HOURS_SQL)
    current = {
        (staff_id, client): float(hours) / 3
        for staff_id, client, hours in rows
        if hours > 0
    }
    plan, demand = current, sum_by_key(1, current)
    for _ in range(10):
        staff_totals = sum_by_key(0, plan)
        plan = {
            pair: hours * 160 / staff_totals[pair[0]] for pair, hours in plan.items()
        }
        client_totals = sum_by_key(1, plan)
        plan = {
            pair: hours * demand[pair[1]] / client_totals[pair[1]]
            for pair, hours in plan.items()
        }
    expected = [(*pair, current[pair], plan[pair]) for pair in current]
    assert_rows(staffing.balance_next_month_hours(spark, folder), expected)


@pytest.mark.parametrize("name, capacity", [("sample", 160), ("awkward", 700)])
def test_handovers_reduce_overload_until_no_feasible_move_remains(
    spark, request, name, capacity
):
    folder = request.getfixturevalue(f"{name}_folder")
    accounts = {
        (analyst, client): hours
        for analyst, client, hours in select(folder, ACCOUNTS_SQL)
    }
    teams = defaultdict(set)
    for doc_id, analyst in select(folder, TEAM_MEMBERS_SQL):
        teams[doc_id].add(analyst)
    load_before = sum_by_key(0, accounts)
    load_after = sum_by_key(0, accounts)

    moves = handovers.reassign_clients(spark, folder, capacity=capacity).collect()
    assert moves
    for move in moves:
        assert {move.from_analyst, move.to_analyst} <= teams[move.doc_id]
        assert move.hours == pytest.approx(
            accounts.pop((move.from_analyst, move.client))
        )
        load_after[move.from_analyst] -= move.hours
        load_after[move.to_analyst] += move.hours
    for move in moves:
        assert (
            capacity
            < move.from_load_before
            == pytest.approx(load_before[move.from_analyst])
        )
        assert (
            capacity >= move.to_load_after == pytest.approx(load_after[move.to_analyst])
        )
        assert move.from_load_after == pytest.approx(load_after[move.from_analyst])

    for (analyst, _), hours in accounts.items():
        if load_after[analyst] > capacity + 1e-6:
            teammates = set().union(
                *(team for team in teams.values() if analyst in team)
            )
            assert all(
                load_after[teammate] + hours > capacity for teammate in teammates
            )


def plan_single_team_handovers(spark, accounts, analysts):
    return handovers.plan_handovers(
        spark.createDataFrame(accounts, "analyst_id string, client string, work long"),
        spark.createDataFrame(
            [(1, analyst) for analyst in analysts], "doc_id long, analyst_id string"
        ),
        limit=100,
    ).toPandas()


def test_prefers_single_handover_over_multiple(spark):
    accounts = [
        ("ana", "small", 5),
        ("ana", "enough", 30),
        ("ana", "large", 90),
        ("ben", "own", 5),
    ]
    moves = plan_single_team_handovers(spark, accounts, ["ana", "ben"])
    assert list(zip(moves.client, moves.to_analyst)) == [("enough", "ben")]


def test_rebalances_large_team_with_fewest_moves(spark, like_a_cluster):
    analysts = [f"a{i}" for i in range(450)]
    accounts = [(analyst, f"k{i}", 40) for analyst in analysts[:150] for i in range(4)]
    moves = plan_single_team_handovers(spark, accounts, analysts)
    assert moves.groupby("to_analyst").work.sum().max() <= 100
    assert moves.groupby("from_analyst").size().tolist() == [2] * 150


@pytest.mark.parametrize("clients", [1_000, 5_000])
def test_pass_count_does_not_grow_with_clients_per_analyst(spark, clients):
    accounts = [("a0", f"k{i}", 1) for i in range(clients)]
    moves = plan_single_team_handovers(spark, accounts, [f"a{i}" for i in range(60)])
    assert (len(moves), moves["pass"].max()) == (clients - 100, 1)
