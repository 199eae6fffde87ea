"""Count hashed n-grams across a corpus and join the counts back to their source texts.

A corpus has far too many n-grams to shuffle as individual rows, so they are packed into arrays:

1. The corpus is split into segments of a few megabytes, each stored as one row of word hashes.
2. Each segment extracts and counts its n-grams, then splits the partial counts by hash range.
3. Spark groups these parts by hash range. Each group is one partition of the count table, which is
   summed and joined back to the incoming n-grams.
4. Spark groups the totals by segment and returns them in the order that segment sent its hashes.

Pre-aggregation means a segment emits each n-gram only once, so frequent n-grams don't cause skew.

With a very large number of partitions, a segment would have only a few n-grams for each. It then
sends wider hash ranges to relays: intermediate aggregators that sum the parts from several hundred
senders and repartition them into narrower ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.llm.arrays import (
    split_batches_by_bytes,
    lengths_to_offsets,
    pack,
    run_bounds,
    unpack,
)
from hourbook.llm.memory import release_memory
from hourbook.llm.rows import keyed_texts
from hourbook.llm.words import hash_words, split_words
from hourbook.sources.scratch import Workspace

SEGMENT_BYTES = 3 << 20
GRAMS_PER_PARTITION = 1 << 20

# Maximum number of hash ranges into which a segment or relay splits its n-grams.
FAN_OUT = 512

_PART_SCHEMA = "sender bigint, partition bigint, packed binary"


class Segment(NamedTuple):
    """A batch of documents: their row keys, word counts and concatenated word hashes."""

    keys: pa.StructArray
    counts: np.ndarray
    words: np.ndarray


def build_segments(docs: DataFrame, separators: bytes) -> DataFrame:
    """Pack documents into segment rows of `keys`, `n_words` and `content`, lowercasing A-Z."""

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", SEGMENT_BYTES):
            words = split_words(pc.ascii_lower(batch["text"]), separators)
            encoded = pa.array(hash_words(words)).dictionary_encode()
            content = pack(
                words.counts, encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
            )
            keys = pa.ListArray.from_arrays([0, len(batch)], batch["key"])
            yield pa.record_batch(
                {"keys": keys, "n_words": [len(encoded)], "content": [content]}
            )

    schema = "keys array<struct<doc_id: bigint, text_hash: bigint>>, n_words bigint, content binary"
    return keyed_texts(docs).mapInArrow(encode_segments, schema)


def add_segment_ids(segments: DataFrame) -> DataFrame:
    """Add a unique `segment` id. Materialize the result to keep the ids stable across retries."""
    return segments.withColumn("segment", F.monotonically_increasing_id())


def total_words(segments: DataFrame) -> int:
    return segments.agg(F.sum("n_words")).first()[0] or 0


def count_corpus_ngrams(
    workspace: Workspace,
    segments: DataFrame,
    extract_ngrams: Callable[[Segment], np.ndarray],
) -> DataFrame:
    """Return corpus-wide n-gram counts, keyed by the segments that contain the n-grams.

    Args:
        segments: A materialized table of segments with ids.
        extract_ngrams: Returns the hashes to count for a segment, at most one per word.
    """
    n_ranges, n_relays = total_words(segments) // GRAMS_PER_PARTITION + 2, 1
    while n_ranges > FAN_OUT:
        n_ranges, n_relays = -(-n_ranges // FAN_OUT), n_relays * FAN_OUT
    span = (1 << 64) // (n_ranges * n_relays)

    def count_within_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, segment_id in enumerate(batch["segment"].to_pylist()):
                value_counts = np.unique(
                    extract_ngrams(_open(batch, row_idx)), return_counts=True
                )
                yield from _partition_by_hash_range(
                    segment_id, *value_counts, span * n_relays
                ).to_batches()

    return _lookup_total_counts(
        workspace,
        segments.mapInArrow(count_within_segments, _PART_SCHEMA),
        span,
        n_relays,
    )


def _lookup_total_counts(
    workspace: Workspace, parts: DataFrame, span: int, n_relays: int
) -> DataFrame:
    """Return total counts for each part. A part covers `n_relays` partitions of `span` hashes."""

    def sum_and_join(incoming: pa.Table) -> pa.Table:
        release_memory()
        ngrams, counts, sizes = _unpack_all(incoming)
        codes = pd.factorize(ngrams)[0]
        return _build_count_replies(
            incoming, np.bincount(codes, counts).astype(np.int64)[codes], sizes
        )

    def sum_and_repartition(incoming: pa.Table) -> pa.Table:
        ngrams, counts, _ = _unpack_all(incoming)
        distinct, codes = np.unique(ngrams, return_inverse=True)
        sums = np.bincount(codes, counts).astype(np.int64)
        return _partition_by_hash_range(
            incoming["relay"][0].as_py(), distinct, sums, span * n_relays // FAN_OUT
        )

    def propagate_totals(incoming: pa.Table, replies: pa.Table) -> pa.Table:
        ngrams, _, sizes = _unpack_all(incoming)
        return _build_count_replies(
            incoming,
            _unpack_totals(replies)[np.unique(ngrams, return_inverse=True)[1]],
            sizes,
        )

    if n_relays == 1:
        return workspace.table(
            parts.groupBy("partition").applyInArrow(sum_and_join, _PART_SCHEMA)
        )
    relay_id = F.col("partition") * n_relays + F.pmod(F.xxhash64("sender"), n_relays)
    parts = workspace.table(parts.withColumn("relay", relay_id))
    repartitioned = parts.groupBy("relay").applyInArrow(
        sum_and_repartition, _PART_SCHEMA
    )
    replies = _lookup_total_counts(workspace, repartitioned, span, n_relays // FAN_OUT)
    cogrouped = parts.groupBy("relay").cogroup(replies.groupBy("sender"))
    totals = workspace.table(cogrouped.applyInArrow(propagate_totals, _PART_SCHEMA))
    workspace.free(parts, replies)
    return totals


def apply_counts(
    segments: DataFrame,
    tables: Sequence[DataFrame],
    transform: Callable[[Segment, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each segment and its counts, returning rows that match `schema`.

    `transform` receives one array per `count_corpus_ngrams` result in `tables`. Each array holds
    the total counts of the segment's distinct hashes, in ascending hash order.
    """
    n_tables = len(tables)

    def process_segment(segment: pa.Table, parts: pa.Table) -> pa.Table:
        parts_by_table = (
            parts.filter(pc.equal(parts["table"], idx)) for idx in range(n_tables)
        )
        result = transform(_open(segment, 0), list(map(_unpack_totals, parts_by_table)))
        release_memory()
        return result

    tagged = (table.withColumn("table", F.lit(idx)) for idx, table in enumerate(tables))
    cogrouped = segments.groupBy("segment").cogroup(
        reduce(DataFrame.union, tagged).groupBy("sender")
    )
    return cogrouped.applyInArrow(process_segment, schema)


def _open(rows: pa.RecordBatch | pa.Table, row_idx: int) -> Segment:
    counts, vocabulary, codes = unpack(rows["content"][row_idx].as_py())
    return Segment(rows["keys"][row_idx].values, counts, vocabulary[codes])


def _partition_by_hash_range(
    sender: int, ngrams: np.ndarray, counts: np.ndarray, span: int
) -> pa.Table:
    """Split sorted hashes and their counts into one packed part per range of `span` hashes."""
    partition_ids = (ngrams // np.uint64(span)).view(np.int64)
    bounds = run_bounds(partition_ids)
    packed = [
        pack(
            np.diff(ngrams[start:end], prepend=np.uint64(0)),
            _downcast_counts(counts[start:end]),
        )
        for start, end in bounds
    ]
    return pa.table(
        {
            "sender": np.full(len(bounds), sender),
            "partition": partition_ids[[start for start, _ in bounds]],
            "packed": pa.array(packed, pa.binary()),
        }
    )


def _unpack_all(parts: pa.Table) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the concatenated hashes and counts of all parts, and the size of each part."""
    deltas, counts = zip(*map(unpack, parts["packed"].to_pylist()))
    return (
        np.concatenate(list(map(np.cumsum, deltas))),
        np.concatenate(counts),
        list(map(len, deltas)),
    )


def _build_count_replies(
    parts: pa.Table, totals: np.ndarray, sizes: list[int]
) -> pa.Table:
    packed = [
        pack(_downcast_counts(chunk))
        for chunk in np.split(totals, lengths_to_offsets(sizes)[1:-1])
    ]
    return parts.select(["sender", "partition"]).append_column(
        "packed", pa.array(packed)
    )


def _unpack_totals(replies: pa.Table) -> np.ndarray:
    """Unpack the total counts returned to one sender, in ascending hash order."""
    parts = (
        unpack(packed)[0]
        for packed in replies.sort_by("partition")["packed"].to_pylist()
    )
    return np.concatenate([np.empty(0, np.uint8), *parts]).astype(np.int64)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))
