"""Write streaming queries to a store with exactly-once semantics.

Each micro-batch is written in one commit that also records its batch id. On restart, Spark replays
the unfinished batch, and the recorded id shows whether it was already committed. The streaming
checkpoint lives under the store's location, so it cannot be paired with the wrong store.

No job sets a watermark. Entries can be recorded months late and must still be counted, so operator
state is retained indefinitely in RocksDB, where it is not limited by executor memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hourbook.session import configured
from hourbook.sources.files import Files
from hourbook.sources.schemas import INPUTS
from hourbook.sources.scratch import checkpoint
from hourbook.sources.store import Change, Store, Table
from hourbook.sources.tables import Tables

BYTES_PER_PARTITION = 128 << 20
MAX_ROWS_PER_FILE = 150_000
FILES_PER_BATCH = 1_000

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_START_LOCK = Lock()


@dataclass(frozen=True)
class Feed:
    """A streaming source directory that receives the Parquet files of one input table.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch.
        partitions: Number of state store partitions, fixed when the query first starts. Defaults
            to the session's shuffle partition count.
    """

    folder: str
    files_per_batch: int = FILES_PER_BATCH
    partitions: int | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the feed as a streaming DataFrame using the input table's declared schema."""
        reader = spark.readStream.schema(INPUTS[table_name])
        reader.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )
        return reader.parquet(self.folder)


def replay_feed(
    tables: Tables,
    table_name: str,
    store: Store,
    num_batches: int = 3,
    bounded: bool = True,
) -> Feed:
    """Replay an input table as a feed of several micro-batches to backfill a store.

    A store has one permanent feed directory per table. Each call copies unprocessed source files
    into it, limiting the rows per output file. Spark's file source and sink track progress together,
    so a restart neither loses nor duplicates rows. A table may therefore grow, but only by new files.

    Args:
        bounded: Whether to cap the batch size, so large tables use more batches rather than larger
            ones. Disable for jobs that read earlier batches, to keep their cost linear in table size.
    """
    spark = tables.spark
    source_df = getattr(tables, table_name)
    row_count = source_df.count()
    source_path = tables.path(table_name)
    if source_path is None:
        staging_table = Table(f"{table_name}_given", INPUTS[table_name])
        if not store.has(staging_table):
            store.commit(staging_table.replace(source_df))
        (source_path,) = store.folders(staging_table)

    # Read the path as a glob pattern so that it can also point to a single file.
    parent, _, name = re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", source_path).rpartition("/")
    reader = spark.readStream.schema(INPUTS[table_name]).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    rows_per_file = min(MAX_ROWS_PER_FILE, ceil(row_count / num_batches)) or 1
    feed_dir = f"{store.location}/feeds/{table_name}"
    writer = reader.parquet(f"{parent}/{{{name}}}").writeStream.trigger(
        availableNow=True
    )
    writer.option("checkpointLocation", f"{store.location}/_streams/{table_name}")
    writer.start(
        feed_dir, format="parquet", maxRecordsPerFile=rows_per_file
    ).awaitTermination()
    if spark.read.schema(INPUTS[table_name]).parquet(feed_dir).count() < row_count:
        raise ValueError(
            f"{table_name} has grown other than by new files; use a new location"
        )

    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, ceil(Files(spark).size(feed_dir) / BYTES_PER_PARTITION)
    )
    files_per_batch = ceil(row_count / rows_per_file / num_batches) or 1
    return Feed(
        feed_dir,
        min(FILES_PER_BATCH, files_per_batch) if bounded else files_per_batch,
        num_partitions,
    )


@dataclass(frozen=True, eq=False)
class StreamJob:
    """A streaming query that commits each micro-batch to a store.

    Attributes:
        name: Key for this job's checkpoint and last committed batch id in the store.
        rows: The streaming DataFrame, derived from the `feed`.
        step: Function that converts one micro-batch into changes to the `store`.
        stateful: Whether the query contains a stateful operator.
        merge_every: Number of appends to a table after which they are compacted into one directory.
    """

    name: str
    feed: Feed
    rows: DataFrame
    store: Store
    step: Callable[[DataFrame], Sequence[Change]]
    output_mode: str = "append"
    stateful: bool = False
    merge_every: int = 100

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an `interval`, process available data and stop."""
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self._save
        )
        writer.option(
            "checkpointLocation", f"{self.store.location}/_streams/{self.name}"
        )
        writer.trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        conf = dict(STATE_CONF)
        if self.feed.partitions:
            conf["spark.sql.shuffle.partitions"] = self.feed.partitions
        # A query copies the session config on startup, so the overrides are only needed until then.
        with _START_LOCK, configured(self.store.spark, conf):
            return writer.start()

    def catch_up(self) -> None:
        """Process all available data and block until the query terminates."""
        self.start().awaitTermination()

    def _save(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.stateful:
            # Stateful operators must run exactly once per batch, even if it is already committed.
            batch_df = checkpoint(batch_df)
        if batch_id <= self.store.marks.get(self.name, -1):
            return
        # Adaptive query execution is disabled for stateful streams, but `step` is a plain batch job.
        with configured(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            changes = self.step(batch_df)
            self.store.commit(*changes, **{self.name: batch_id})
        for change in changes:
            if change.mode == "append":
                self.store.merge_appends(change.table, self.merge_every)
