"""Input tables for a run, read from a directory of Parquet tables or supplied as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourbook.sources.schemas import INPUTS


class Tables:
    """The input tables, exposed as attributes named after the keys of `schemas.INPUTS`.

    Tables passed as DataFrames are used as is. The rest are loaded lazily from
    `<folder>/<name>.parquet` with their declared schemas, so a job needs only the tables it uses.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        if unknown_names := sorted(set(overrides) - set(INPUTS)):
            raise ValueError(f"not input tables: {', '.join(unknown_names)}")
        self.spark = spark
        self._folder = folder
        self._given = overrides
        self._read: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Tables:
        """Open the tables in a directory, or return `source` if it is already a `Tables`."""
        return source if isinstance(source, Tables) else cls(spark, str(source))

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(self.spark, self._folder, **{**self._given, **overrides})

    def path(self, name: str) -> str | None:
        """Return the table's Parquet path, or None if it isn't read from the input directory."""
        if name in self._given or self._folder is None:
            return None
        return f"{self._folder.rstrip('/')}/{name}.parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUTS:
            raise AttributeError(name)
        if name in self._given:
            return self._given[name]
        if name not in self._read:
            path = self.path(name)
            if path is None:
                raise LookupError(
                    f"the table {name} was not given, and neither was a folder"
                )
            self._read[name] = self.spark.read.schema(INPUTS[name]).parquet(path)
        return self._read[name]


Source = str | Tables
