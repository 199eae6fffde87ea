"""Exact substring deduplication: remove every repeated passage in a corpus by suffix sorting.

A window of `min_bytes` is repeated if its suffix shares a prefix of that length with an adjacent
suffix in sorted order. `bwt` sorts the suffixes of a collection column by column, taking one step
per byte of its longest text. A single collection of whole documents could not be distributed and
would be far too slow, so the corpus is first split into independent collections of short texts:

1. A window's anchor (its minimizer) is the fixed-length substring with the smallest hash. Equal
   windows have equal anchors. Consecutive windows with the same anchor form a fragment.
2. Fragments with a unique anchor cannot contain a repeat and are dropped. The rest are
   deduplicated.
3. Fragments with equal anchors go into the same collection. Oversized groups are split into
   narrower fragments, whose windows share more than the anchor, and regrouped on those bytes.
4. The bytes shared by all windows of a fragment are its core. Within a collection, each distinct
   core is dictionary-encoded as three bytes, which saves most of the sorting steps.

Hashes only determine which fragments are compared. Repeats are detected on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourbook.llm.arrays import (
    GOLDEN_RATIO_64,
    split_batches_by_bytes,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    run_bounds,
)
from hourbook.llm.bwt import longest_repeat_lengths
from hourbook.llm.rows import KEY_SCHEMA, keyed_texts
from hourbook.operators.joins import join_lookup, spread
from hourbook.sources.scratch import Workspace

MAX_WINDOWS_PER_FRAGMENT = 128

# Groups with more than CROWD distinct fragments are split, reducing the width by the factor below.
CROWD = 256
WIDTH_REDUCTION_FACTOR = 8

FRAGMENTS_PER_COLLECTION = 1024

_HASH_CHUNK_BYTES = 1 << 17
_BATCH_BYTES = 4 << 20
_NO_ANCHOR = np.iinfo(np.uint64).max
_INVALID_UTF8_BYTE = 0xFE


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that occurs more than once.

    Texts are compared as UTF-8 bytes. Matches never cross row boundaries, but may overlap or occur
    within one row. All occurrences are removed, including the first, so a duplicated row loses all
    its text if it is at least `min_bytes` long.

    Returns one row per input row (`doc_id`, `text`): `doc_id`, `n_bytes`, the maximal removed
    `spans` (zero-based, `start` inclusive, `end` exclusive) and the `kept` bytes, which may begin
    in the middle of a multi-byte character.
    """
    if not 1 <= min_bytes <= 30_000:
        raise ValueError("min_bytes must be from 1 to 30,000")
    texts = keyed_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        spans = workspace.result(
            _merge_spans(_find_repeats(workspace, texts, min_bytes))
        )
    schema = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    return texts.join(spans, "key", "left").mapInArrow(_remove_spans, schema)


def _find_repeats(workspace: Workspace, texts: DataFrame, window: int) -> DataFrame:
    """Return byte ranges (`start`, `end`) that together cover the repeats of each `key`."""
    width = min(MAX_WINDOWS_PER_FRAGMENT, (window + 2) // 3)
    eligible_texts = texts.where(F.octet_length("text") >= window)
    anchored = workspace.table(_add_anchored_fragments(eligible_texts, window, width))
    digest_counts = anchored.groupBy("digest").agg(
        F.min("key").alias("first"), F.count("*").alias("n")
    )
    duplicate_flags = workspace.table(
        join_lookup(anchored.drop("fragments"), digest_counts, "digest").select(
            "key",
            "node",
            "size",
            F.expr("key = first AS is_first"),
            F.expr("n > 1 AS is_copied"),
        )
    )
    canonical_nodes = (
        duplicate_flags.where("is_first")
        .groupBy("key")
        .agg(F.min("node").alias("node"))
    )
    fragments = anchored.join(canonical_nodes, "node", "semi").select(
        "node", F.inline("fragments")
    )
    repeated_cores = (
        fragments.groupBy("core").agg(F.sum("times").alias("times")).where("times > 1")
    )
    candidates = join_lookup(
        fragments, repeated_cores.select("core"), "core", "semi"
    ).groupBy("node")
    candidates = candidates.agg(
        F.collect_list(F.struct(*fragments.columns[1:])).alias("wanted")
    )
    candidates = workspace.table(candidates.join(canonical_nodes, "node").drop("node"))
    workspace.free(anchored)

    content = F.substring("text", F.col("start") + 1, F.col("windows") + window - 1)
    occurrences = workspace.table(
        eligible_texts.join(candidates, "key")
        .select("key", F.col("text").cast("binary"), F.inline("wanted"))
        .select("key", "start", "core", "lead", content.alias("content"))
        .withColumn("fragment", F.unhex(F.sha2("content", 256)))
    )
    distinct_fragments = occurrences.groupBy(
        "fragment", "core", "lead", "content"
    ).count()
    distinct_fragments = workspace.table(
        distinct_fragments.withColumn("twice", F.col("count") > 1).drop("count")
    )
    ranges = _place(
        _repeats_in_fragments(workspace, distinct_fragments, window, width),
        occurrences,
        "key",
    )
    periodic = candidates.select("key", F.inline("wanted")).where("times > 1")
    periodic = periodic.select(
        "key", "start", F.expr("start + times * windows") + window - 1
    )
    return ranges.union(periodic).union(
        duplicate_flags.where("is_copied").select("key", F.lit(0), "size")
    )


def _add_anchored_fragments(texts: DataFrame, window: int, width: int) -> DataFrame:
    """Replace each text with its `digest`, `size`, `fragments` and a unique `node` id.

    A fragment covers `windows` consecutive windows from offset `start`, which is `lead` bytes
    before the anchor. `core` is the hash of the anchor. `times` is the number of consecutive
    occurrences of the fragment in periodic text.
    """

    def add_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            fragments = _split_into_fragments(batch["text"], window, width)
            yield batch.drop_columns(["text"]).append_column("fragments", fragments)

    metadata_cols = {
        "digest": F.unhex(F.sha2("text", 256)),
        "size": F.octet_length("text"),
    }
    schema = (
        f"{KEY_SCHEMA}, digest binary, size int, "
        "fragments array<struct<core: bigint, start: int, windows: int, lead: int, times: int>>"
    )
    anchored = texts.withColumns(metadata_cols).mapInArrow(add_fragments, schema)
    return anchored.withColumn("node", F.monotonically_increasing_id())


def _split_into_fragments(texts: pa.Array, window: int, width: int) -> pa.ListArray:
    """Split texts into fragments, hashing in chunks. Fragments also break at chunk boundaries."""
    data, offsets = get_bytes_and_offsets(texts)
    chunk_results = []
    for chunk_start in range(0, len(data) - window + 1, _HASH_CHUNK_BYTES):
        chunk = data[chunk_start : chunk_start + _HASH_CHUNK_BYTES + window - 1]
        text_ends = offsets[
            slice(*offsets.searchsorted([chunk_start + 1, chunk_start + len(chunk)]))
        ]
        cores, starts, *other_fields = _split_chunk_into_fragments(
            chunk, text_ends - chunk_start, window, width
        )
        chunk_results.append([cores, starts + chunk_start, *other_fields])
    cores, starts, *other_fields = map(np.concatenate, zip(*chunk_results))
    fragment_counts = np.diff(starts.searchsorted(offsets))
    int_fields = (starts - np.repeat(offsets[:-1], fragment_counts), *other_fields)
    columns = [
        cores.view(np.int64),
        *(values.astype(np.int32) for values in int_fields),
    ]
    field_names = ["core", "start", "windows", "lead", "times"]
    return to_list_array(
        pa.StructArray.from_arrays(columns, field_names), fragment_counts
    )


def _split_chunk_into_fragments(
    data: np.ndarray, text_ends: np.ndarray, window: int, width: int
) -> list[np.ndarray]:
    hashes = _hash_substrings(data, window - width + 1)
    position_bits = np.uint64(32)
    minimizers = hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while (step := min(covered, width - covered)) > 0:
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    for end in text_ends:
        minimizers[max(end - window + 1, 0) : end] = _NO_ANCHOR

    starts = np.flatnonzero(np.append(True, minimizers[1:] != minimizers[:-1]))
    window_counts = np.diff(starts, append=len(minimizers))
    has_anchor = minimizers[starts] != _NO_ANCHOR
    starts, window_counts = starts[has_anchor], window_counts[has_anchor]
    anchors = minimizers[starts].astype(np.uint32)
    run_lengths = _count_consecutive_duplicates(
        data, starts, hashes[anchors], window, width
    )
    return [
        field[run_lengths > 0]
        for field in (
            hashes[anchors],
            starts,
            window_counts,
            anchors - starts,
            run_lengths,
        )
    ]


def _count_consecutive_duplicates(
    data: np.ndarray, starts: np.ndarray, cores: np.ndarray, window: int, width: int
) -> np.ndarray:
    """Run-length encode equal fragments: the first of a run gets its length and the rest get 0.

    All other fragments get 1. Text with a period of a few bytes has a new anchor in every period,
    which would otherwise inflate the number of fragments.
    """
    run_lengths = np.ones(len(starts), np.int64)
    periods = np.where(
        (cores[1:] == cores[:-1]) & (np.diff(starts) < width), np.diff(starts), 0
    )
    for first, end in run_bounds(periods):
        if period := periods[first]:
            first = first + width // period + 1
            end = end - width // period - 1
            run_bytes = (
                data[starts[first] : starts[end] + window - 1] if first < end else None
            )
            if first < end and np.array_equal(run_bytes[period:], run_bytes[:-period]):
                run_lengths[first:end] = 0
                run_lengths[first] = end - first
    return run_lengths


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of every substring of `length` bytes, using prefix doubling."""
    hashes = data * GOLDEN_RATIO_64
    covered = 1
    factor = int(GOLDEN_RATIO_64)
    while (step := min(covered, length - covered)) > 0:
        extended_hashes = hashes[:-step] * np.uint64(factor)
        extended_hashes += hashes[step:]
        hashes = extended_hashes
        covered = covered + step
        factor = pow(factor, 2, 1 << 64)
    return hashes


def _repeats_in_fragments(
    workspace: Workspace, distinct_fragments: DataFrame, window: int, width: int
) -> DataFrame:
    """Return ranges covering the repeats in each distinct `fragment` of at most `width` windows."""
    group_sizes = (
        distinct_fragments.groupBy("core")
        .agg(F.count("*").alias("size"))
        .where("size > 1")
    )
    group_sizes = workspace.table(
        group_sizes.withColumn("crowded", (F.col("size") > CROWD) & F.lit(width > 1))
    )
    skewed_cores = group_sizes.where("crowded")
    unskewed_fragments = distinct_fragments.join(
        group_sizes.where("NOT crowded"), "core", "semi"
    )
    range_dfs = [
        _find_repeats_by_suffix_sort(workspace, unskewed_fragments, window, width),
        distinct_fragments.where("twice").select(
            "fragment", F.lit(0), F.length("content")
        ),
    ]
    if not skewed_cores.isEmpty():
        width = -(-width // WIDTH_REDUCTION_FACTOR)
        slices = workspace.table(
            _slice(distinct_fragments.join(skewed_cores, "core", "semi"), window, width)
        )
        distinct_slices = slices.groupBy("fragment", "core", "lead", "content").count()
        distinct_slices = workspace.table(
            distinct_slices.withColumn("twice", F.col("count") > 1).drop("count")
        )
        range_dfs.append(
            _place(
                _repeats_in_fragments(workspace, distinct_slices, window, width),
                slices,
                "whole",
            )
        )
    return reduce(DataFrame.union, range_dfs)


def _slice(fragments: DataFrame, window: int, width: int) -> DataFrame:
    """Split each fragment by bucketing its windows' anchor offsets into bands of size `width`.

    Equal windows have the same anchor offset, so they fall into the same band and share its core.
    The `whole` column identifies the parent fragment.
    """
    lead = F.col("lead")
    band_start = F.col("band") * width
    last_lead = lead - (F.length("content") - window)
    bands = F.sequence(
        F.floor(last_lead / width).cast("int"), F.floor(lead / width).cast("int")
    )
    slice_lead = F.least(band_start + width - 1, lead)
    n_windows = slice_lead - F.greatest(band_start, last_lead) + 1
    core = F.substring("content", lead - band_start + 1, F.lit(window - width + 1))
    slices = fragments.withColumn("band", F.explode(bands)).select(
        F.col("fragment").alias("whole"),
        (lead - slice_lead).alias("start"),
        F.xxhash64("band", core).alias("core"),
        slice_lead.alias("lead"),
        F.substring("content", lead - slice_lead + 1, n_windows + window - 1).alias(
            "content"
        ),
    )
    return slices.withColumn("fragment", F.unhex(F.sha2("content", 256)))


def _find_repeats_by_suffix_sort(
    workspace: Workspace, fragments: DataFrame, window: int, width: int
) -> DataFrame:
    """Return ranges covering the repeats among fragments with the same core."""
    scratch_dir = workspace.folder()
    core_bytes = window - width + 1

    def find_collection_repeats(collection: pa.RecordBatch) -> pa.RecordBatch:
        core_ids: dict[bytes, int] = {}
        texts = []
        for content, lead in zip(
            collection["content"].to_pylist(), collection["lead"].to_pylist()
        ):
            start = lead % width
            end = lead % width + core_bytes
            core_id = core_ids.setdefault(content[start:end], len(core_ids))
            encoded_core = bytes(
                [_INVALID_UTF8_BYTE, *divmod(core_id, _INVALID_UTF8_BYTE)]
            )
            texts.append(content[:start] + encoded_core + content[end:])
        data, offsets = get_bytes_and_offsets(pa.array(texts))
        is_repeat = longest_repeat_lengths(
            data, offsets, scratch_dir
        ) >= window - core_bytes + len(encoded_core)
        boundaries = np.flatnonzero(np.diff(is_repeat, prepend=False, append=False))
        first = boundaries[::2]
        last = boundaries[1::2] - 1
        row_idx = offsets.searchsorted(first, "right") - 1
        start, end = (
            np.int32(position - offsets[row_idx]) for position in (first, last + window)
        )
        return pa.record_batch(
            {
                "fragment": collection["fragment"].take(row_idx),
                "start": start,
                "end": end,
            }
        )

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            start = 0
            for _, end in run_bounds(rows["core"].to_numpy())[:-1]:
                if end - start >= FRAGMENTS_PER_COLLECTION:
                    yield find_collection_repeats(rows.slice(start, end - start))
                    start = end
            pending = [rows.slice(start)]
        yield from map(find_collection_repeats, pending)

    sorted_fragments = spread(fragments.drop("twice"), "core").sortWithinPartitions(
        "core"
    )
    return workspace.table(
        sorted_fragments.mapInArrow(
            find_partition_repeats, "fragment binary, start int, end int"
        )
    )


def _place(ranges: DataFrame, occurrences: DataFrame, parent_col: str) -> DataFrame:
    """Convert fragment-relative ranges to offsets in every parent that contains the fragment."""
    fragment_offsets = occurrences.select(
        parent_col, "fragment", F.col("start").alias("shift")
    )
    shifted_cols = (
        (F.col(name) + F.col("shift")).alias(name) for name in ("start", "end")
    )
    return fragment_offsets.join(ranges, "fragment").select(parent_col, *shifted_cols)


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent ranges into a sorted `spans` array per `key`."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranges.distinct()
        .withColumn("begins", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn("span", F.count_if("begins").over(cumulative_window))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        spans = batch["spans"].flatten()
        span_counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
        starts, ends = (spans.field(name).to_pylist() for name in ("start", "end"))
        deduplicated_texts = [
            b"".join(
                text[a:b]
                for a, b in zip([0, *ends[i : i + n]], [*starts[i : i + n], None])
            )
            for text, i, n in zip(texts, lengths_to_offsets(span_counts), span_counts)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("doc_id"),
                "n_bytes": list(map(len, texts)),
                "spans": to_list_array(spans, span_counts),
                "kept": pa.array(deduplicated_texts, pa.binary()),
            }
        )
