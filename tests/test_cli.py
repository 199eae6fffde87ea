"""End-to-end CLI tests covering arguments, saved tables and exit codes."""

from __future__ import annotations

import json

import pytest

from hourbook.cli import main
from hourbook.plans.incremental import month_totals
from hourbook.sources.store import Store
from hourbook.streaming.totals import LIVE_PROGRESS
from tests import small_firm
from tests.support import assert_rows


@pytest.fixture
def inputs(spark, tmp_path) -> list[str]:
    return [
        "--source",
        small_firm.write_tables(tmp_path / "in"),
        "--run-date",
        "2026-05-11",
    ]


@pytest.fixture
def state(tmp_path) -> list[str]:
    return ["--state", str(tmp_path / "state")]


def test_query_reads_state_saved_by_job(spark, inputs, state, tmp_path, caplog):
    assert main(["monthly", *inputs, *state]) == 0
    assert "2026-02-01 to 2026-04-30: 4 clients received" in caplog.text
    assert (
        main(
            ["query", "unknown_clients", *inputs, *state, "--output", f"{tmp_path}/out"]
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"), [("Alpha", "unregistered", 1, 5.0)]
    )


def test_failed_job_exits_with_code_1_and_commits_nothing(
    spark, state, tmp_path, caplog
):
    assert main(["weekly", "--source", f"{tmp_path}/nowhere", *state]) == 1
    assert "The command weekly failed" in caplog.text
    assert Store(spark, state[1]).version == 0


def test_json_document_is_updated_and_published(inputs, state, tmp_path):
    document = {"theme": "dark", "clients": [{"id": "c2", "name": "Beta"}]}
    (tmp_path / "teams/doc_id=2").mkdir(parents=True)
    (tmp_path / "teams/doc_id=2/state.json").write_text(json.dumps(document, indent=2))
    assert (
        main(["team-weekly", *inputs, *state, "--documents", f"{tmp_path}/teams"]) == 0
    )
    assert main(["publish", *state, f"{tmp_path}/site"]) == 0

    (output_path,) = (tmp_path / "site/doc_id=2").iterdir()
    new_client = {
        "id": "c3",
        "name": "Gamma",
        "type": "other",
        "avgHrs": 0,
        "contractHrs": 500,
    }
    assert json.loads(output_path.read_text()) == {
        "theme": "dark",
        "clients": [
            *document["clients"],
            new_client | {"autoAdded": True, "addedDate": "2026-05-11"},
        ],
        "weeklyProgress": {"202605": {"date": "2026-05-11", "progress": {}}},
    }


@pytest.mark.parametrize("in_place", [False, True])
def test_edits_between_runs_are_preserved(inputs, state, tmp_path, in_place):
    document_path = tmp_path / "teams/doc_id=2/own name.json"
    document_path.parent.mkdir(parents=True)
    job_args = ["team-weekly", *inputs, *state, "--documents", f"{tmp_path}/teams"]
    for theme in ("dark", "light"):
        document_path.write_text(json.dumps({"theme": theme}))
        assert main(job_args + ["--in-place"] * in_place) == 0
        assert in_place or main(["publish", *state, f"{tmp_path}/site"]) == 0
        (output_path,) = (
            document_path.parent if in_place else tmp_path / "site/doc_id=2"
        ).iterdir()
        saved = json.loads(output_path.read_text())
        assert (saved["theme"], len(saved["clients"])) == (theme, 2)


def test_merge_load_filters_by_scenario_option(spark, inputs, state):
    load_path = f"{inputs[1]}/time_entries.parquet"
    assert main(["merge-load", "1", load_path, *state, "--scenario", "Plan"]) == 0
    assert_rows(month_totals(Store(spark, state[1])), [("202603", 1, 1, 50.0, 1)])


def test_stream_and_merge_load_commands(spark, inputs, state, tmp_path):
    feed_path = f"{tmp_path}/feed"
    spark.read.parquet(f"{inputs[1]}/time_entries.parquet").write.parquet(feed_path)
    assert main(["stream", "progress", "--feed", feed_path, *inputs, *state]) == 0
    assert Store(spark, state[1]).read(LIVE_PROGRESS, ["202605"]).count() == 2
    assert main(["merge-load", "1", feed_path, "--state", f"{tmp_path}/totals"]) == 0
    counts_df = (
        month_totals(Store(spark, tmp_path / "totals")).groupBy("month_key").count()
    )
    assert dict(counts_df.collect()) == {
        f"20260{m}": n for m, n in enumerate([1, 1, 8, 1, 4], 1)
    }


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert (
        "month_progress               The current month's hours"
        in capsys.readouterr().out
    )
