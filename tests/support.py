"""Helpers for building test inputs and comparing results with expected rows or reference SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from hourbook.settings import LOGGED, RUNNING
from hourbook.sources.schemas import INPUTS
from hourbook.statements import with_shared_ctes

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def write_inputs(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUTS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def read_inputs(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in INPUTS
    }


def amount(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def make_time_entry(
    entry_id, staff_id, project_id, date_key, hours, scenario=LOGGED, recorded=None
) -> dict:
    return {
        "entry_id": entry_id,
        "staff_id": staff_id,
        "project_id": project_id,
        "date_key": date_key,
        "hours": amount(hours),
        "scenario": scenario,
        "recorded_at": (
            datetime.fromisoformat(recorded) if isinstance(recorded, str) else recorded
        ),
    }


def project(
    project_id,
    client,
    name="Work",
    status=RUNNING,
    contract=None,
    kind=None,
    modality=None,
) -> dict:
    return {
        "project_id": project_id,
        "client": client,
        "project_name": name,
        "status": status,
        "contract_hours": amount(contract),
        "kind": kind,
        "modality": modality,
    }


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Build a list of dicts from space-separated column names and row tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def run_sql(folder: str, statement: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in INPUTS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection.sql(statement)


def select(folder: str, statement: str) -> list[tuple]:
    """Run a SQL statement that may reference the shared CTEs and return its rows."""
    return run_sql(folder, with_shared_ctes(statement)).fetchall()


def assert_matches_sql(df: DataFrame, folder: str, statement: str) -> int:
    """Assert that the schema and rows match the SQL result, and return the row count."""
    expected = run_sql(folder, statement)
    types = [
        SPARK_TYPES.get(str(sql_type), str(sql_type).lower())
        for sql_type in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    rows = expected.fetchall()
    assert_rows(df, rows)
    return len(rows)


def assert_rows(df: DataFrame, expected: Iterable[Sequence | Mapping]) -> None:
    """Assert row equality, ignoring order. Expected dicts may omit nulls or have extra keys."""
    columns = df.columns
    expected_rows = [
        (
            tuple(row.get(name) for name in columns)
            if isinstance(row, Mapping)
            else tuple(row)
        )
        for row in expected
    ]
    actual_rows = [tuple(row) for row in df.collect()]
    for left, right in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After collection, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


class ShuffleMetrics(NamedTuple):
    columns: list[str]
    rows: int


def get_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Return the columns and row count written by each shuffle. Requires an executed DataFrame."""

    def collect_shuffles(node) -> list[ShuffleMetrics]:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return collect_shuffles(node.executedPlan())
        if name.endswith("QueryStage"):
            return collect_shuffles(node.plan())
        children = node.children()
        shuffles = [
            shuffle
            for i in range(children.size())
            for shuffle in collect_shuffles(children.apply(i))
        ]
        if name == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append(ShuffleMetrics(list(node.schema().fieldNames()), row_count))
        return shuffles

    return collect_shuffles(df._jdf.queryExecution().executedPlan())


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right
