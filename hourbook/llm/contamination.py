"""Detect benchmark contamination in documents with a prefix-filtered set containment join.

Each window of a benchmark item is represented as a set of word shingles with their offsets. Any
document span that contains enough of them must contain one of the few rarest: the window's prefix
(Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning", 2006).
Only prefix shingles are joined. A match determines the window's position, which must be within the
document, and the candidate span is then verified against the window word by word.

The benchmark can be any size: only a bounded-size bitmap is broadcast, which filters out
non-matching shingles before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourbook.llm.arrays import (
    split_batches_by_bytes,
    to_list_array,
    lengths_to_offsets,
)
from hourbook.llm.rows import KEY_SCHEMA, keyed_rows, keyed_texts
from hourbook.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    hash_ngrams,
    hash_words,
    ngram_starts,
    split_words,
)
from hourbook.operators.joins import join_lookup
from hourbook.sources.scratch import Workspace

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 3

# Bitmap bits per shingle, capped at 16 MB in total. Hitting the cap only adds false positives.
BITS_PER_SHINGLE = 1 << 12
MOST_BITS = 1 << 27

_BATCH_BYTES = 1 << 20
_BITS_PER_BUCKET = 1 << 15


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    containment: float = 1.0,
    hit_share: float = 0.05,
) -> DataFrame:
    """Measure the overlap between each document (`doc_id`, `text`) and the benchmark.

    Text is tokenized on ASCII punctuation, control characters and spaces, with A-Z lowercased.

    Args:
        benchmark: Rows of `item_id` and `text`. An item with no words matches nothing. An item
            with a null id counts toward `n_hit` but is omitted from `item_ids`.
        window_words: Number of consecutive words per window. A shorter item is a single window.
        containment: Minimum fraction of a window's shingles that must match at their expected
            offsets. A value of 1 requires an exact word-for-word match.
        hit_share: Minimum fraction of a document's words that matches must cover for it to be
            flagged as contaminated. At least one word must be covered.

    Returns per row: `doc_id`, `n_words`, `n_hit`, the sorted `item_ids` and `contaminated`.
    """
    metrics = _measure_contamination(
        docs, benchmark, window_words, containment, hit_share
    )
    return metrics.select("key.doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    containment: float = 1.0,
    hit_share: float = 0.05,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all input columns."""
    metrics = _measure_contamination(
        docs, benchmark, window_words, containment, hit_share
    )
    with Workspace(docs.sparkSession) as workspace:
        contaminated_keys = workspace.result(
            metrics.where("contaminated").select("key").distinct()
        )
    return keyed_rows(docs).join(contaminated_keys, "key", "left_anti").select("row.*")


def _measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    containment: float,
    hit_share: float,
) -> DataFrame:
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window_words must be at least 1, and containment above 0 and at most 1"
        )
    texts = keyed_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        item_windows = workspace.table(_item_windows(benchmark, window_words))
        shingles = workspace.table(
            _window_shingles(item_windows, _to_fraction(containment))
        )
        prefixes = workspace.table(
            _select_prefix_shingles(shingles, _count_in_corpus(texts, shingles))
        )
        scanned = workspace.table(
            _find_candidate_matches(texts, prefixes, window_words)
        )
        matches = workspace.table(
            _verify_candidates(scanned.dropna(subset="shingle"), prefixes)
        )

        items = matches.select("key", "window").distinct().join(item_windows, "window")
        items = items.groupBy("key").agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids")
        )
        threshold = _to_fraction(hit_share)
        n_hit = F.coalesce("n_hit", F.lit(0))
        meets_threshold = (
            n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator
        )
        return workspace.result(
            scanned.where(F.isnull("shingle"))
            .join(_count_covered_words(matches).join(items, "key"), "key", "left")
            .select(
                "key",
                "n_words",
                n_hit.alias("n_hit"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
                ((n_hit > 0) & meets_threshold).alias("contaminated"),
            )
        )


def _to_fraction(ratio: float) -> Fraction:
    return Fraction(ratio).limit_denominator(1_000_000)


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Return distinct (`item_id`, `window`) pairs, with each window's words joined by spaces."""
    lowercased = F.translate(
        "text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, size), " ")
    )
    return (
        benchmark.select("item_id", _words(lowercased).alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.explode(windows).alias("window"))
        .distinct()
    )


def _window_shingles(item_windows: DataFrame, containment: Fraction) -> DataFrame:
    """Explode each `window` into one row per `shingle`, with its `offset` and `width`.

    `needed` is the minimum number of the window's shingles that a match must contain.
    """

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "window", _BATCH_BYTES):
            for width in pc.unique(batch["width"]).to_pylist():
                rows = batch.filter(pc.equal(batch["width"], width))
                words = split_words(rows["window"], NOT_ALPHANUMERIC)
                hashes = hash_ngrams(hash_words(words), width)[
                    ngram_starts(words.counts, width)
                ]
                shingles = to_list_array(
                    hashes.view(np.int64), words.counts - width + 1
                )
                yield rows.append_column("shingles", shingles)

    min_overlap = (
        F.size("shingles").cast("bigint")
        * containment.numerator
        / containment.denominator
    )
    return (
        item_windows.select("window", F.size(F.split("window", " ")).alias("length"))
        .distinct()
        .withColumn("width", F.least("length", F.lit(SHINGLE_WORDS)))
        .mapInArrow(
            hash_shingles,
            "window string, length int, width int, shingles array<bigint>",
        )
        .withColumn("needed", F.ceil(min_overlap))
        .select("*", F.posexplode("shingles").alias("offset", "shingle"))
        .drop("shingles")
    )


def _select_prefix_shingles(shingles: DataFrame, corpus_counts: DataFrame) -> DataFrame:
    """Select each window's k + 1 rarest shingles, where k is the number a match may be missing."""
    frequencies = (
        shingles.select("shingle", F.lit(1).alias("count"))
        .union(corpus_counts)
        .groupBy("shingle")
        .agg(F.sum("count").alias("frequency"))
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("window").orderBy("frequency", "offset")
    )
    ranked = join_lookup(shingles, frequencies, "shingle").withColumn(
        "rarity", rarity_rank
    )
    return ranked.where("rarity <= length - width + 1 - needed + 1").select(
        *shingles.columns
    )


def _broadcast_shingle_bitmap(shingles: DataFrame) -> Broadcast:
    """Broadcast the distinct shingle widths and a bitmap with each shingle's bit set."""
    counts_by_width = dict(shingles.groupBy("width").count().collect())
    target_bits = BITS_PER_SHINGLE * sum(counts_by_width.values())
    n_bits = min(max(1 << target_bits.bit_length(), _BITS_PER_BUCKET), MOST_BITS)
    bit_index = F.col("shingle").bitwiseAND(n_bits - 1) + 1
    buckets = shingles.groupBy(F.bitmap_bucket_number(bit_index)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit_index))
    )
    bitmap = np.zeros((n_bits // _BITS_PER_BUCKET, _BITS_PER_BUCKET // 8), np.uint8)
    for bucket_number, bucket_bytes in buckets.collect():
        bitmap[bucket_number - 1] = np.frombuffer(bucket_bytes, np.uint8)
    return shingles.sparkSession.sparkContext.broadcast(
        (sorted(counts_by_width), bitmap.ravel())
    )


def _filter_shingles_by_bitmap(
    words: Words, bitmap: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash of every shingle whose bit is set."""
    widths, bits = bitmap.value
    hashes = hash_words(words)
    candidates = [np.empty((2, 0), np.int64)]
    for width in widths:
        starts = ngram_starts(words.counts, width)
        shingles = hash_ngrams(hashes, width)[starts].view(np.int64)
        is_set = (bits[(shingles >> 3) & (len(bits) - 1)] >> (shingles & 7)) & 1 > 0
        candidates.append(np.stack([starts[is_set], shingles[is_set]]))
    return tuple(np.concatenate(candidates, axis=1))


def _count_in_corpus(texts: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return partial corpus counts for the given shingles and any bitmap false positives."""
    bitmap = _broadcast_shingle_bitmap(shingles)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            words = split_words(pc.ascii_lower(batch["text"]), NOT_ALPHANUMERIC)
            value_counts = np.unique(
                _filter_shingles_by_bitmap(words, bitmap)[1], return_counts=True
            )
            yield pa.record_batch(list(value_counts), ["shingle", "count"])

    return texts.select("text").mapInArrow(
        count_shingles, "shingle bigint, count bigint"
    )


def _find_candidate_matches(
    texts: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Return one row per candidate prefix match, plus one row per text with a null `shingle`.

    `context` is the text around the shingle at word `position`, starting at word `context_start`.
    """
    bitmap = _broadcast_shingle_bitmap(prefixes)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            words = split_words(pc.ascii_lower(batch["text"]), NOT_ALPHANUMERIC)
            positions, shingles = _filter_shingles_by_bitmap(words, bitmap)
            offsets = lengths_to_offsets(words.counts)
            row_idx = np.searchsorted(offsets, positions, "right") - 1
            first = np.maximum(positions - window_words + 1, offsets[row_idx])
            last = np.minimum(positions + window_words, offsets[row_idx + 1]) - 1
            data = words.data.tobytes()
            context = [
                data[a:b].decode()
                for a, b in zip(words.starts[first], words.ends[last])
            ]
            candidates = {
                "key": batch["key"].take(row_idx),
                "n_words": words.counts[row_idx],
                "shingle": shingles,
                "position": positions - offsets[row_idx],
                "context_start": first - offsets[row_idx],
                "context": pa.array(context, pa.string()),
            }
            doc_lengths = {"key": batch["key"], "n_words": words.counts}
            combined = pa.concat_tables(
                map(pa.table, (candidates, doc_lengths)), promote_options="default"
            )
            yield from combined.to_batches()

    return texts.mapInArrow(
        scan_batches,
        f"{KEY_SCHEMA}, n_words long, shingle long, position long, context_start long, context string",
    )


def _verify_candidates(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the verified matches of each `window`, with their `start` and `length` in words."""
    width = F.col("width")
    context_offset = (F.col("start") - F.col("context_start")).cast("int")
    matching_positions = F.filter(
        F.sequence(F.lit(1), F.col("length") - width + 1),
        lambda pos: F.slice("found", pos, width) == F.slice("wanted", pos, width),
    )
    aligned_words = F.struct(
        F.slice(_words("context"), context_offset + 1, F.col("length")).alias("found"),
        F.split("window", " ").alias("wanted"),
    )
    return (
        candidates.join(prefixes, "shingle")
        .withColumn("start", F.col("position") - F.col("offset"))
        .where("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .select("*", F.inline(F.array(aligned_words)))
        .where(F.size(matching_positions) >= F.col("needed"))
        .select("key", "window", "start", "length")
    )


def _count_covered_words(matches: DataFrame) -> DataFrame:
    """Count the words covered by at least one match, per `key`."""
    end = F.max(F.col("start") + F.col("length")).alias("end")
    preceding = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding)), F.lit(0)
    )
    spans = matches.groupBy("key", "start").agg(end).withColumn("gain", newly_covered)
    return spans.groupBy("key").agg(F.sum("gain").alias("n_hit"))
