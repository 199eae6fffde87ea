"""Write web pages as deduplicated WARC archives, and read archives that may be corrupt."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm.arrays import split_batches_by_bytes
from hourbook.llm.salvage import Gap, Record, recover_records
from hourbook.operators.joins import join_lookup, spread
from hourbook.sources.files import Files
from hourbook.sources.locations import resolve_location
from hourbook.sources.scratch import Workspace

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096
_COMPRESSION_LEVEL = 3

# Characters allowed in a URL without percent-encoding, in addition to letters and digits.
_URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="

# Some servers terminate header lines with a bare LF instead of CRLF.
_HTTP_HEADER_END = re.compile(rb"\n\r?\n|\Z")

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 128 << 20,
) -> int:
    """Write one WARC record per row of `page_id`, `url` and `html`, and return the file count.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the smallest `page_id` (nulls last) and any
    duplicates of that row are written as responses, and the rest as revisits that refer to it.
    Pages without a URL use `about:blank`.

    Each record is one gzip member, and files roll over at `file_bytes`. Files are staged under
    hidden names, and only those from task attempts that Spark accepts are committed by renaming.
    """
    spark = pages.sparkSession
    folder = Files(spark).create_folder(folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_location(folder)
        chunks = split_batches_by_bytes(batches, "payload", _BATCH_BYTES)
        members = (
            _compress_record(page, date)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for first_member in members:
            name = f"{uuid.uuid4().hex}.warc.gz"
            with filesystem.open_output_stream(
                f"{path}/_{name}", None, _BATCH_BYTES
            ) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    if file.tell() >= file_bytes:
                        break
            yield pa.record_batch({"name": [name]})

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_location(folder)
        for batch in batches:
            for name in batch["name"].to_pylist():
                if filesystem.get_file_info(f"{path}/{name}").type == FileType.NotFound:
                    filesystem.move(f"{path}/_{name}", f"{path}/{name}")
            yield batch

    with Workspace(spark) as workspace:
        records = _mark_revisits(workspace, pages, min_revisit_bytes)
        staged_files = workspace.table(
            records.mapInArrow(write_partition, "name string")
        )
        return staged_files.mapInArrow(commit_files, "name string").count()


def read_archives(
    spark: SparkSession, folder: str, max_block_bytes: int = 1 << 30
) -> DataFrame:
    """Recursively read the records and gaps of all files in a folder, compressed or not.

    Each file is streamed by one task, so memory use depends on the largest record, not file size.
    Every row has `path`, `offset` and `length`. For gaps, `problem` holds the first validation
    error. Records have a null `problem`, plus `record_type`, `record_id`, `page_id`, `url`,
    `refers_to_record`, all `headers`, and `payload` (the block without any HTTP header). Blocks
    larger than `max_block_bytes` are reported as gaps, since they wouldn't fit in a Spark row.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for location in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            filesystem, path = resolve_location(unquote(location))
            with filesystem.open_input_stream(path, None) as file:
                for entry in recover_records(
                    iter(partial(file.read, _BATCH_BYTES), b""), max_block_bytes
                ):
                    rows.append({"path": location} | _entry_to_row(entry))
                    buffered_bytes += len(rows[-1].get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    entries = spread(
        files.select(F.col("_metadata.file_path").alias("path"))
    ).mapInArrow(
        read_partition,
        "path string, offset long, length long, problem string, headers map<string, string>,"
        "payload binary",
    )
    headers = F.col("headers")
    return entries.withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "page_id": headers["page-id"].try_cast("bigint"),
            "url": headers["warc-target-uri"],
            "refers_to_record": headers["warc-refers-to"],
        }
    )


def index_archives(spark: SparkSession, folder: str, quarantine_path: str) -> DataFrame:
    """Index the archived pages, and append any gaps to the Parquet table at `quarantine_path`.

    Returns one row per response or revisit, with `page_id`, the `payload_bytes` and
    `payload_digest` (SHA-256) of the payload as read, `record_type`, `refers_to` (the page id of a
    revisit's response), `url`, `path` and `offset`. If a revisit's response is missing, its payload
    columns and `refers_to` are null.
    """
    payload_stats = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": _payload_digest(),
    }
    with Workspace(spark) as workspace:
        entries = (
            read_archives(spark, folder)
            .withColumns(payload_stats)
            .drop("headers", "payload")
        )
        entries = workspace.table(entries)
        gaps = entries.dropna(subset="problem").select(
            "path", "offset", "length", "problem"
        )
        gaps.write.mode("append").parquet(quarantine_path)

        responses = entries.where("record_type = 'response'")
        targets = responses.groupBy(F.col("record_id").alias("refers_to_record")).agg(
            F.min(F.struct(F.col("page_id").alias("refers_to"), *payload_stats)).alias(
                "target"
            )
        )
        revisits = entries.where("record_type = 'revisit'").drop(*payload_stats)
        revisits = join_lookup(revisits, targets, "refers_to_record", "left")
        pages = responses.unionByName(
            revisits.select("*", "target.*"), allowMissingColumns=True
        )
        columns = [
            "page_id",
            *payload_stats,
            "record_type",
            "refers_to",
            "url",
            "path",
            "offset",
        ]
        return workspace.result(pages.select(*columns))


def _payload_digest() -> Column:
    return F.sha2("payload", 256)


def _mark_revisits(workspace: Workspace, pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add a `key` to each page. Revisits get their response's key as `original` and a null payload."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    keyed_pages = pages.select(F.col("page_id").cast("bigint"), "url", payload).select(
        F.struct("page_id", _payload_digest().alias("digest")).alias("key"),
        F.length("payload").alias("size"),
        "url",
        "payload",
    )
    keys = workspace.table(
        keyed_pages.where(F.col("size") >= min_bytes).select("key.*").distinct()
    )
    digest_groups = keys.groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")
    )
    revisits = (
        join_lookup(keys, digest_groups.where("n > 1"), "digest")
        .where("page_id IS DISTINCT FROM first")
        .select(
            F.struct("page_id", "digest").alias("key"),
            F.struct(F.col("first").alias("page_id"), "digest").alias("original"),
        )
    )
    marked = keyed_pages.join(workspace.table(revisits), "key", "left")
    return marked.withColumn("payload", F.when(F.isnull("original"), F.col("payload")))


def _compress_record(page: dict, date: str) -> bytes:
    """Serialize a page as a gzip-compressed WARC record."""

    def make_record_id(key: dict) -> str:
        name = f"{date} {key['page_id']} {key['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    original = page["original"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (page["size"], page["payload"] or b"")
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page["key"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_SAFE_CHARS),
        "WARC-Profile": original and REVISIT_PROFILE,
        "WARC-Refers-To": original and make_record_id(original),
        "WARC-Payload-Digest": f"sha256:{page['key']['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Page-ID": page["key"]["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)
    return zlib.compress(record, _COMPRESSION_LEVEL, wbits=31)


def _entry_to_row(entry: Record | Gap) -> dict:
    byte_range = {"offset": entry.start, "length": entry.end - entry.start}
    if isinstance(entry, Gap):
        return byte_range | {"problem": entry.problem}
    is_http = (
        entry.headers.get("content-type", "").lower().startswith("application/http")
    )
    payload = (
        _HTTP_HEADER_END.split(entry.block, maxsplit=1)[1] if is_http else entry.block
    )
    return byte_range | {"headers": list(entry.headers.items()), "payload": payload}
