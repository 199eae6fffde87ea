"""Tests that handover planning keeps its intermediate tables distributed across executors."""

from __future__ import annotations

from hourbook.reports.handovers import plan_handovers
from hourbook.sources.scratch import Workspace
from tests.support import assert_rows, get_physical_plan


def test_iterations_do_not_broadcast_tables(spark, monkeypatch):
    plans, original_table = [], Workspace.table

    def capture_plan_and_save(workspace, df):
        plans.append(get_physical_plan(df))
        return original_table(workspace, df)

    monkeypatch.setattr(Workspace, "table", capture_plan_and_save)
    accounts_df = spark.sql(
        "VALUES ('a', 'X', 9L), ('a', 'Y', 3L) AS t(analyst_id, client, work)"
    )
    members_df = spark.sql("VALUES (1L, 'a'), (1L, 'b') AS t(doc_id, analyst_id)")
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    assert_rows(
        plan_handovers(accounts_df, members_df, limit=10), [(1, "Y", "a", "b", 3, 1)]
    )
    assert plans and not any("Broadcast" in plan for plan in plans)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold
