"""Tests that the cube counts distinct clients and staff exactly, without a row per member-month."""

from __future__ import annotations

import re

from hourbook.reports.dashboard import hours_cube
from hourbook.statements import build_statement
from tests.support import (
    assert_matches_sql,
    make_time_entry,
    get_physical_plan,
    project,
    write_inputs,
)


def test_distinct_counts_are_exact_over_many_years(spark, tmp_path):
    date_keys = [
        year * 10_000 + month * 100 + 1
        for year in range(2015, 2027)
        for month in range(1, 13)
    ]
    folder = write_inputs(
        tmp_path,
        time_entries=[
            make_time_entry(n, n % 5 or None, n % 7, key, 1)
            for n, key in enumerate(date_keys * 3)
        ],
        projects=[
            project(1, "A"),
            project(2, "A", kind="x"),
            project(3, None, status=None),
        ],
    )
    cube_df = hours_cube(spark, folder)
    shuffles = re.findall(r"hashpartitioning\(.*", get_physical_plan(cube_df))
    assert not any(
        "month#" in shuffle and "staff_id#" in shuffle for shuffle in shuffles
    )
    assert assert_matches_sql(cube_df, folder, build_statement(hours_cube)) > len(
        date_keys
    )
