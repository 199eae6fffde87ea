"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from hourbook.session import configured
from hourbook.sources.files import Files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Without this, shuffle files stay on the executors until their plan is garbage-collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`.

    If the setting is missing, only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="hourbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the scratch directory, truncating its lineage."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the scratch directory as Parquet and read it back.

    This is more compact than `checkpoint`, and the size is known when the next query is planned:
    if the table is small, Spark broadcasts it without first shuffling the other side of the join.

    Use this for results that feed the next iteration of a loop. A checkpoint keeps its plan's size
    estimate, which each self-join raises to a power, until planning takes longer than execution.
    """
    return _write(df, new_scratch_path(df.sparkSession, "rows"))


class Workspace:
    """Context manager for a job's temporary materialized tables.

    It deletes only the tables and directories it created, either on request or on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: dict[str, DataFrame] = {}
        self._folders: list[str] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.free(*self._tables.values())
        for path in self._folders:
            Files(self._spark).remove(path)

    def folder(self) -> str:
        """Create an empty directory accessible to all executors and return its path."""
        self._folders.append(
            Files(self._spark).create_folder(new_scratch_path(self._spark, "files"))
        )
        return self._folders[-1]

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame and clean up the shuffle files used to compute it."""
        path = new_scratch_path(self._spark, "rows")
        with configured(self._spark, _SHUFFLE_CLEANUP_CONF):
            self._tables[path] = _write(df, path)
        return self._tables[path]

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame like `table`, but keep it after the context exits."""
        with configured(self._spark, _SHUFFLE_CLEANUP_CONF):
            return materialize(df)

    def free(self, *dfs: DataFrame) -> None:
        """Delete tables that are no longer needed, ignoring DataFrames not created by `table`."""
        for path, materialized_df in list(self._tables.items()):
            if any(materialized_df is df for df in dfs):
                Files(self._spark).remove(path)
                del self._tables[path]


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
