"""Distributed BPE encoding and decoding for texts of any length.

A long text is recursively split in half, ignoring word boundaries, and the resulting chunks (the
leaves of the split tree) are encoded in separate tasks. The chunks are then merged bottom-up. The
token ids of two halves can only be wrong near their boundary, so a window around it is decoded and
re-encoded. The window doubles until the tokens at both edges match the original ones, and the
re-encoded tokens are then spliced in.

The result is exact: a sequence is the BPE encoding of its text if every pair of adjacent tokens is
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023), and the matching edges are
longer than any context that the pre-tokenizer regex or a special token depends on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.llm.arrays import split_batches_by_bytes, run_bounds
from hourbook.llm.memory import release_memory
from hourbook.llm.rows import KEY_SCHEMA, keyed_texts
from hourbook.llm.vocabulary import (
    Vocabulary,
    load_task_vocabulary,
    broadcast_tokenizer,
)

_BATCH_BYTES = 1 << 20
_BATCH_TOKENS = 1 << 19

# The pre-tokenizer regex looks at no more than four characters on either side of a boundary.
_PATTERN_BYTES = 16


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    leaf_chars: int = 32_768,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each (`doc_id`, `text`) row into `doc_id` and `ids`. A null text yields no ids.

    The ids match the output of the tokenizers library on the full text, with no special tokens
    added. Texts longer than `leaf_chars` are split into chunks, which does not affect the ids. If
    `decode` is set, the output matches that of `decode_documents` but avoids starting a second
    Python worker per task.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be at least 1")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def append_ids(
        batch: pa.RecordBatch, ids: pa.ListArray, vocabulary: Vocabulary
    ) -> pa.RecordBatch:
        batch = batch.append_column("ids", ids)
        is_full_doc = "leaf" not in batch.column_names
        return (
            batch.append_column("text", vocabulary.decode(ids))
            if decode and is_full_doc
            else batch
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = None
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            vocabulary = vocabulary or load_task_vocabulary(tokenizer_bc)
            ids = vocabulary.encode(batch["text"])
            yield append_ids(batch.drop_columns(["text"]), ids, vocabulary)
        del vocabulary
        release_memory()

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            row_indices, chunk_indices, chunks = zip(
                *(
                    (row_idx, chunk_idx, chunk)
                    for row_idx, text in enumerate(batch["text"].to_pylist())
                    for chunk_idx, chunk in enumerate(_split_text(text, leaf_chars))
                )
            )
            keys = batch["key"].take(list(row_indices))
            yield pa.record_batch(
                {"key": keys, "leaf": pa.array(chunk_indices), "text": pa.array(chunks)}
            )

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = None
        for batch in batches:
            vocabulary = vocabulary or load_task_vocabulary(tokenizer_bc)
            ids = [
                merge_chunk_ids(
                    [chunk.values.to_numpy() for chunk in chunks.values], vocabulary
                )
                for chunks in batch["leaves"]
            ]
            ids = pa.array(ids, pa.list_(pa.int32()))
            yield append_ids(batch.drop_columns(["leaves"]), ids, vocabulary)

    texts = keyed_texts(docs)
    output_schema = "ids array<int>" + (", text string" if decode else "")
    is_long = F.coalesce(F.length("text") > leaf_chars, F.lit(False))
    short_df = texts.where(~is_long).mapInArrow(
        encode_batches, f"{KEY_SCHEMA}, {output_schema}"
    )
    long_df = (
        texts.where(is_long)
        .mapInArrow(split_into_chunks, f"{KEY_SCHEMA}, leaf bigint, text string")
        .groupBy("key", "leaf", "text")
        .agg(F.count("*").alias("repeats"))
        .mapInArrow(
            encode_batches, f"{KEY_SCHEMA}, leaf bigint, repeats bigint, ids array<int>"
        )
        .groupBy("key", "repeats")
        .agg(
            F.sort_array(F.collect_list(F.struct("leaf", "ids")))["ids"].alias("leaves")
        )
        .mapInArrow(merge_chunks, f"{KEY_SCHEMA}, repeats bigint, {output_schema}")
        .withColumn("repeats", F.explode(F.sequence(F.lit(1), "repeats")))
    )
    return short_df.union(long_df.drop("repeats")).select(
        "key.doc_id", *short_df.columns[1:]
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return `doc_id`, `ids` and the decoded `text` for each row, keeping special tokens.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD.
    """
    tokenizer_bc = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = None
        for batch in batches:
            vocabulary = vocabulary or load_task_vocabulary(tokenizer_bc)
            for start, end in run_bounds(
                batch["ids"].offsets.to_numpy()[:-1] // _BATCH_TOKENS
            ):
                sub_batch = batch.slice(start, end - start)
                yield sub_batch.append_column(
                    "text", vocabulary.decode(sub_batch["ids"])
                )

    ids_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(
        decode_batches, "doc_id bigint, ids array<int>, text string"
    )


def merge_chunk_ids(chunks: Sequence[np.ndarray], vocabulary: Vocabulary) -> np.ndarray:
    """Merge the ids of consecutive, independently encoded chunks into the ids of the full text."""
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    left, right = (
        merge_chunk_ids(half, vocabulary) for half in (chunks[:middle], chunks[middle:])
    )
    return _retokenize_boundary(np.concatenate([left, right]), len(left), vocabulary)


def _split_text(text: str, max_chars: int) -> list[str]:
    if len(text) <= max_chars:
        return [text]
    return _split_text(text[: len(text) // 2], max_chars) + _split_text(
        text[len(text) // 2 :], max_chars
    )


def _retokenize_boundary(
    ids: np.ndarray, boundary: int, vocabulary: Vocabulary
) -> np.ndarray:
    def starts_mid_character(idx: int) -> bool:
        return (
            0 < idx < len(ids)
            and vocabulary.spellings[ids[idx]].as_py()[0] & 0xC0 == 0x80
        )

    special_lengths = (len(token.encode()) for token in vocabulary.special.values())
    margin = _PATTERN_BYTES + max(special_lengths, default=0) + 1
    radius = 2 * margin
    while True:
        start = max(boundary - radius, 0)
        end = min(boundary + radius, len(ids))
        while starts_mid_character(start):
            start -= 1
        while starts_mid_character(end):
            end += 1
        old_ids = ids[start:end]
        new_ids = vocabulary.encode_one(vocabulary.spell(old_ids).decode())
        left_matches = start == 0 or np.array_equal(new_ids[:margin], old_ids[:margin])
        right_matches = end == len(ids) or np.array_equal(
            new_ids[-margin:], old_ids[-margin:]
        )
        if left_matches and right_matches:
            return np.concatenate([ids[:start], new_ids, ids[end:]])
        radius *= 2
