"""Versioned table store with atomic multi-table commits.

Spark writes each change to a new directory. A small commit file then lists the directories that
make up each table. Readers see the previous version until that file exists, so a run can fail at
any point and be safely retried. Files are never overwritten or deleted:

    <location>/_commits/0000000002.json
    <location>/<table>/write=<id>[-<generation>]/[<partition column>=<value>/]part-*
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import partial
from itertools import count
from typing import Any, Literal
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourbook.session import run_concurrently
from hourbook.sources.files import Files
from hourbook.sources.scratch import new_scratch_path


class ConcurrentCommitError(RuntimeError):
    """Raised when another run has committed to the same location since this run read it."""


@dataclass(frozen=True)
class Table:
    """The definition of a Parquet table in the store.

    Attributes:
        split_by: A low-cardinality partition column, such as a month. Each value has a directory.
        sort_by: The column each file is sorted by, which enables data skipping for filters on it.
    """

    name: str
    schema: StructType
    split_by: str | None = None
    sort_by: str | None = None

    def replace(self, rows: DataFrame) -> Change:
        """Return a change that overwrites the table with `rows`."""
        return Change(self, rows, "replace")

    def append(self, rows: DataFrame) -> Change:
        """Return a change that appends `rows` to the table."""
        return Change(self, rows, "append")

    def replace_parts(self, rows: DataFrame, parts: Collection[object] = ()) -> Change:
        """Return a change that overwrites each partition present in `rows` or listed in `parts`."""
        return Change(self, rows, "replace_parts", frozenset(map(str, parts)))

    def write(self, rows: DataFrame, folder: str) -> None:
        casts = (
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self.schema
        )
        output_df = rows.selectExpr(*casts)
        if self.split_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            output_df = output_df.hint("rebalance", self.split_by)
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(
                *filter(None, (self.split_by, self.sort_by))
            )
        output_df.write.parquet(folder, partitionBy=self.split_by)

    def read(self, spark: SparkSession, base_path: str, paths: list[str]) -> DataFrame:
        return (
            spark.read.schema(self.schema).option("basePath", base_path).parquet(*paths)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return spark.range(1).select(*null_cols).limit(0)


@dataclass(frozen=True, eq=False)
class Change:
    """An uncommitted write to a table, created by `Table` methods or `Store.merge_appends`."""

    table: Table
    rows: DataFrame
    mode: Literal["replace", "append", "replace_parts", "merge"]
    parts: frozenset[str] = frozenset()
    generation: int = 0
    written: list[str] | None = None


class Store:
    """The tables at a location as of a given version, by default the latest.

    If no location is given, the store uses a new directory under `spark.checkpoint.dir`.

    Attributes:
        version: The commit number being read; 0 before the first commit.
        marks: Small JSON metadata committed with the tables, such as the last completed batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.location = str(location or new_scratch_path(spark, "store")).rstrip("/")
        self._files = Files(spark)
        self.version = self._latest_version() if version is None else version
        self.marks: dict[str, Any] = {}
        self._folders: dict[str, list[str]] = {}
        if self.version:
            manifest = json.loads(
                self._files.read_text(self._commit_file(self.version))
            )
            self.marks = manifest["marks"]
            self._folders = manifest["tables"]

    def has(self, table: Table) -> bool:
        """Return whether the table has been committed to this store, even if empty."""
        return table.name in self._folders

    def read(self, table: Table, parts: Collection[object] | None = None) -> DataFrame:
        """Read the table or selected partitions. Later commits don't affect the result."""
        return self._read(self.spark, table, self.folders(table, parts))

    def folders(
        self, table: Table, parts: Collection[object] | None = None
    ) -> list[str]:
        """Return the directories of the table or selected partitions, for non-Spark readers."""
        folders = self._folders.get(table.name, [])
        if parts is not None:
            partitions = set(map(str, parts))
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        return [f"{self.location}/{table.name}/{folder}" for folder in folders]

    def write_ahead(self, change: Change) -> Change:
        """Stage a change's files now, for a job that needs to reread the rows before committing.

        The returned change reads `rows` from the staged files and lists their partitions in
        `parts`. Other readers can't see the files until the commit, which doesn't rewrite them.
        """
        new_folders = self._write(change)
        table = change.table
        paths = [f"{self.location}/{table.name}/{folder}" for folder in new_folders]
        staged_df = self._read(change.rows.sparkSession, table, paths)
        partitions = change.parts | set(map(_parse_partition_value, new_folders))
        return replace(change, rows=staged_df, parts=partitions, written=new_folders)

    def commit(self, *changes: Change, **marks: Any) -> None:
        """Write the changes concurrently, then publish them and `marks` as the next version."""
        writes = run_concurrently(
            self.spark, *(partial(self._write, change) for change in changes)
        )
        folders = dict(self._folders)
        for change, new_folders in zip(changes, writes):
            table_name = change.table.name
            folders[table_name] = _apply_change(
                change, folders.get(table_name, []), new_folders
            )
        manifest = {"marks": {**self.marks, **marks}, "tables": folders}
        try:
            self._files.create_text(
                self._commit_file(self.version + 1), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.location} is past version {self.version}"
            ) from error
        self.version += 1
        self.marks, self._folders = manifest["marks"], folders

    def merge_appends(self, table: Table, every: int) -> None:
        """Compact a generation into one write of the next generation once it has `every` writes.

        The data is unchanged. Both the number of directories listed in a commit and the number of
        times a row is rewritten grow logarithmically with the number of appends.
        """
        if every < 2:
            raise ValueError("it takes at least two writes to merge")
        base_path = f"{self.location}/{table.name}"
        for generation in count():
            folders = self._folders.get(table.name, [])
            candidates = [
                folder for folder in folders if _parse_generation(folder) == generation
            ]
            if len(set(map(_parse_write_id, candidates))) < every:
                return
            df = table.read(
                self.spark,
                base_path,
                [f"{base_path}/{folder}" for folder in candidates],
            )
            self.commit(Change(table, df, "merge", generation=generation + 1))

    def _read(self, spark: SparkSession, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return table.empty(spark)
        df = table.read(spark, f"{self.location}/{table.name}", paths)
        return df.select(*table.schema.names)

    def _write(self, change: Change) -> list[str]:
        if change.written is not None:
            return change.written
        folder = f"write=w{uuid.uuid4().hex[:16]}"
        if change.generation:
            folder += f"-{change.generation}"
        path = f"{self.location}/{change.table.name}/{folder}"
        change.table.write(change.rows, path)
        if change.table.split_by is None:
            return [folder]
        return [f"{folder}/{partition}" for partition in self._files.names(path)]

    def _latest_version(self) -> int:
        commit_files = self._files.names(f"{self.location}/_commits")
        return int(commit_files[-1].removesuffix(".json")) if commit_files else 0

    def _commit_file(self, version: int) -> str:
        return f"{self.location}/_commits/{version:010d}.json"


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_generation(folder: str) -> int:
    return int(_parse_write_id(folder).partition("-")[2] or 0)


def _parse_partition_value(folder: str) -> str:
    value = folder.rpartition("=")[2]
    return "" if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)


def _apply_change(change: Change, existing: list[str], added: list[str]) -> list[str]:
    """Return the directories that make up a table after the change is applied."""
    if change.mode == "replace":
        return added
    if change.mode == "append":
        return existing + added
    if change.mode == "merge":
        source_generation = change.generation - 1
        return [
            folder
            for folder in existing
            if _parse_generation(folder) != source_generation
        ] + added
    overwritten = change.parts | {_parse_partition_value(folder) for folder in added}
    return [
        folder
        for folder in existing
        if _parse_partition_value(folder) not in overwritten
    ] + added
