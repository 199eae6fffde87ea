"""Tests for the table store, the scratch workspace and the JDBC reader."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hourbook import Tables
from hourbook.plans.monthly import monthly_client_summary
from hourbook.sources import scratch
from hourbook.sources.schemas import LONG, TEXT, schema
from hourbook.sources.store import Store, Table
from tests.support import assert_rows

UNPARTITIONED_TABLE = Table("plain", schema(part=TEXT, value=LONG))
PARTITIONED_TABLE = Table("split", schema(part=TEXT, value=LONG), split_by="part")

# These are dummy credentials; the embedded database does not validate the user or password.
WAREHOUSE_CONFIG = """
    url = "jdbc:derby:memory:sources;create=true"
    connections = 3
    options = { user = "reader" }
    options_from_environment = { password = "WAREHOUSE_PASSWORD" }

    [tables]
    time_entries = { name = "sheets.logs", columns = { entry_id = "log_id", date_key = "worked" } }
    projects = { name = "sheets.projects" }
    staff = { name = "people.staff" }
"""


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), UNPARTITIONED_TABLE.schema
    )


def test_overwrites_appends_and_deletes_partitions(spark, rows, tmp_path):
    store = Store(spark, tmp_path)
    assert not store.has(PARTITIONED_TABLE) and store.read(PARTITIONED_TABLE).isEmpty()
    store.commit(
        PARTITIONED_TABLE.replace(rows(("01", 1), ("a/b=c", 2), ("03", 3), (None, 4)))
    )
    store.commit(PARTITIONED_TABLE.append(rows(("01", 5), ("03", 6))), step=1)
    store.commit(PARTITIONED_TABLE.replace_parts(rows(("01", 7)), parts=["a/b=c"]))

    reopened = Store(spark, tmp_path)
    assert (reopened.version, reopened.marks) == (3, {"step": 1})
    assert_rows(
        reopened.read(PARTITIONED_TABLE), [("01", 7), ("03", 3), ("03", 6), (None, 4)]
    )
    assert_rows(
        reopened.read(PARTITIONED_TABLE, parts=["03", "04"]), [("03", 3), ("03", 6)]
    )
    assert Store(spark, tmp_path, version=2).read(PARTITIONED_TABLE).count() == 6


def test_table_can_be_overwritten_with_rows_derived_from_itself(spark, rows):
    store = Store(spark)
    store.commit(UNPARTITIONED_TABLE.replace(rows(("a", 1))))
    original_df = store.read(UNPARTITIONED_TABLE)
    store.commit(
        UNPARTITIONED_TABLE.replace(original_df.withColumn("value", F.col("value") + 1))
    )
    assert_rows(
        original_df.union(store.read(UNPARTITIONED_TABLE)), [("a", 1), ("a", 2)]
    )


def test_commit_is_atomic_when_one_write_fails(spark, rows, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(UNPARTITIONED_TABLE.replace(rows(("a", 1))))
    failing_df = rows(("b", 2)).withColumn("value", F.raise_error("no more room"))
    with pytest.raises(PySparkException, match="no more room"):
        store.commit(
            UNPARTITIONED_TABLE.replace(rows(("b", 2))),
            PARTITIONED_TABLE.replace(failing_df),
            step=1,
        )
    for reader in (store, Store(spark, tmp_path)):
        assert (reader.version, reader.marks, reader.has(PARTITIONED_TABLE)) == (
            1,
            {},
            False,
        )
        assert_rows(reader.read(UNPARTITIONED_TABLE), [("a", 1)])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert scratch.get_scratch_dir(session) == "hdfs:///shared"


def test_errors_name_the_unknown_or_missing_table(spark):
    with pytest.raises(ValueError, match="timesheets"):
        Tables(spark, timesheets=spark.range(1))
    with pytest.raises(LookupError, match="projects"):
        Tables(spark).projects.count()


def test_workspace_deletes_only_its_own_temp_tables(spark):
    df = spark.range(3)
    external_df = scratch.materialize(spark.range(3))
    with scratch.Workspace(spark) as workspace:
        tables = [
            workspace.table(df),
            workspace.table(df),
            workspace.result(df),
            external_df,
        ]
        files = [Path(urlparse(table.inputFiles()[0]).path) for table in tables]
        workspace.free(tables[0], external_df)
        assert [file.exists() for file in files] == [False, True, True, True]
    assert [file.exists() for file in files] == [False, False, True, True]
