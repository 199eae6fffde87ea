"""Formatting of conversations as token sequences with loss masks, and parsing them back.

Sequences are assembled at the token level. Each text is escaped and encoded separately, and the
chat template's markers are inserted between texts as reserved ids beyond the vocabulary. As a
result, no token spans a segment boundary, no input text can inject a marker, and the loss mask can
be derived from the prefix sums of the segment lengths. A rendered conversation looks like this:

    <s><<SYS>>system text<</SYS>>[INST]user text[/INST][ANSWER]assistant text</s>
    [ROLE]any other role[TEXT]its text[/ROLE]
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from hourbook.llm.vocabulary import (
    Vocabulary,
    load_task_vocabulary,
    broadcast_tokenizer,
)
from hourbook.operators.ordering import running_total_within
from hourbook.sources.scratch import materialize

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[/ROLE]")
ROLE_TEXT_SEPARATOR = "[TEXT]"

# The marker at index n has token id `vocabulary.size + n`.
MARKERS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *FALLBACK_ROLE_MARKERS,
    ROLE_TEXT_SEPARATOR,
)

_BATCH_BYTES = 2 << 20


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str | None = None,
    sequence_bytes: int = 1 << 20,
    learn_to_stop: bool = False,
) -> DataFrame:
    """Build token sequences from (`conv_id`, `turn`, `role`, `text`) rows.

    Each row is one turn, and duplicates are kept. Turns are sorted by `turn` with nulls last, then
    by role and text. A null role or text is treated as empty, and all rows with a null `conv_id`
    form one conversation.

    Args:
        sequence_bytes: Conversations larger than this are split into parts at turn boundaries, so
            that no task has to hold one entirely in memory.
        learn_to_stop: Whether the loss mask includes the end marker of each assistant turn.

    Returns `conv_id`, `part` (ascending from 0), `is_whole`, `ids` and `loss_mask`, which is true
    for the tokens of assistant texts.
    """
    tokenizer_bc = broadcast_tokenizer(turns.sparkSession, tokenizer_file)

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = None
        for batch in batches:
            vocabulary = vocabulary or load_task_vocabulary(tokenizer_bc)
            for start, end in run_bounds(
                np.cumsum(batch["bytes"].to_numpy()) // _BATCH_BYTES
            ):
                yield _build_sequences(
                    batch.slice(start, end - start), vocabulary, learn_to_stop
                )

    schema = "conv_id long, part long, is_whole boolean, ids array<int>, loss_mask array<boolean>"
    return _group_turns_into_parts(turns, sequence_bytes).mapInArrow(
        format_batches, schema
    )


def parse_conversations(
    sequences: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Invert `format_conversations` using only the token ids and the loss mask.

    Returns `conv_id`, `part`, `is_whole`, `turns` (each with `role` and `text`), `loss_text` (the
    unescaped text selected by the loss mask) and `formatted` (the full sequence rendered as text).
    """
    tokenizer_bc = broadcast_tokenizer(sequences.sparkSession, tokenizer_file)
    passthrough_cols = ["conv_id", "part", "is_whole"]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = None
        for batch in batches:
            vocabulary = vocabulary or load_task_vocabulary(tokenizer_bc)
            for start, end in run_bounds(
                batch["ids"].offsets.to_numpy()[:-1] // _BATCH_BYTES
            ):
                sub_batch = batch.slice(start, end - start)
                parsed = (
                    _parse_sequence(
                        ids.values.to_numpy(), np.asarray(mask.values), vocabulary
                    )
                    for ids, mask in zip(sub_batch["ids"], sub_batch["loss_mask"])
                )
                columns = [
                    *sub_batch.select(passthrough_cols).columns,
                    *map(pa.array, zip(*parsed)),
                ]
                yield pa.record_batch(
                    columns, [*passthrough_cols, "turns", "loss_text", "formatted"]
                )

    return sequences.select(*passthrough_cols, "ids", "loss_mask").mapInArrow(
        parse_batches,
        "conv_id long, part long, is_whole boolean,"
        "turns array<struct<role: string, text: string>>, loss_text string, formatted string",
    )


def escape(texts: Iterable[str], control_tokens: Iterable[str]) -> list[str]:
    """Double each backslash and insert one after the first character of each control token."""
    token_patterns = (
        f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in control_tokens
    )
    pattern = re.compile("|".join([r"\\", *token_patterns]))
    return [pattern.sub(r"\g<0>\\", text) for text in texts]


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def _group_turns_into_parts(turns: DataFrame, max_bytes: int) -> DataFrame:
    """Return one row per conversation part, with its sorted `turns` and their total `bytes`."""
    keyed_turns = turns.select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias("key"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    ).withColumn(
        "bytes", F.octet_length("role") + F.octet_length("text") + len(MARKERS)
    )
    sort_cols = ["unnumbered", "turn", "role", "text"]
    sizes = keyed_turns.groupBy("key").agg(F.sum("bytes").alias("bytes"))
    oversized_keys = materialize(sizes.where(F.col("bytes") > max_bytes).select("key"))

    parts = keyed_turns.withColumns(
        {"part": F.lit(0).cast("bigint"), "is_whole": F.lit(True)}
    )
    if not oversized_keys.isEmpty():
        oversized_df = keyed_turns.join(oversized_keys, "key", "semi")
        oversized_df = running_total_within(
            oversized_df, ["key"], sort_cols, "bytes", "end"
        )
        part_col = F.expr(f"(end - bytes) DIV {max_bytes:d}").alias("part")
        oversized_df = oversized_df.select(
            *keyed_turns.columns, part_col, F.lit(False).alias("is_whole")
        )
        parts = parts.join(oversized_keys, "key", "anti").unionByName(oversized_df)
    return parts.groupBy("key.conv_id", "part", "is_whole").agg(
        F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("turns"),
        F.sum("bytes").alias("bytes"),
    )


def _build_sequences(
    parts: pa.RecordBatch, vocabulary: Vocabulary, learn_to_stop: bool
) -> pa.RecordBatch:
    """Build the token ids and loss mask of each conversation part.

    Each turn has six segments, some of which may be empty: BOS, opening marker, role, separator,
    text and closing marker.
    """
    turns = pc.list_flatten(parts["turns"])
    turn_offsets = lengths_to_offsets(pc.list_value_length(parts["turns"]).to_numpy())
    roles = turns.field("role").to_pylist()

    def encode_texts(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        escaped = escape(texts, [*MARKERS, *vocabulary.special.values()])
        ids = vocabulary.encode(pa.array(escaped, pa.string()))
        return pc.list_flatten(ids).to_numpy(), pc.list_value_length(ids).to_numpy()

    def encode_markers(
        markers: Iterable[str], is_present: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            vocabulary.size + np.array([MARKERS.index(marker) for marker in markers]),
            is_present,
        )

    has_bos = np.zeros(len(roles), np.int64)
    ones = np.ones(len(roles), np.int64)
    has_bos[turn_offsets[:-1]] = parts["part"].to_numpy() == 0
    opening, closing = zip(
        *(ROLE_MARKERS.get(role, FALLBACK_ROLE_MARKERS) for role in roles)
    )
    segments = [
        encode_markers([BOS_TOKEN], has_bos),
        encode_markers(opening, ones),
        encode_texts("" if role in ROLE_MARKERS else role for role in roles),
        encode_markers(
            [ROLE_TEXT_SEPARATOR], ones * [role not in ROLE_MARKERS for role in roles]
        ),
        encode_texts(turns.field("text").to_pylist()),
        encode_markers(closing, ones),
    ]
    offsets = lengths_to_offsets(
        np.column_stack([lengths for _, lengths in segments]).ravel()
    )
    starts = offsets[:-1].reshape(len(roles), len(segments)).T
    ids = np.empty(offsets[-1], np.int32)
    for start, (values, lengths) in zip(starts, segments):
        ids[concat_ranges(start, lengths)] = values

    text_start, text_end = starts[-2:, [role == "assistant" for role in roles]]
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[text_start] += 1
    mask_deltas[text_end + learn_to_stop] -= 1
    lengths = np.diff(offsets[turn_offsets * len(segments)])
    return (
        parts.select(["conv_id", "part", "is_whole"])
        .append_column("ids", to_list_array(ids, lengths))
        .append_column(
            "loss_mask", to_list_array(np.cumsum(mask_deltas[:-1]) > 0, lengths)
        )
    )


def _parse_sequence(
    ids: np.ndarray, mask: np.ndarray, vocabulary: Vocabulary
) -> tuple[list, str, str]:
    """Return a sequence's turns, the text selected by its loss mask, and its rendered text."""
    role_by_marker = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
    is_marker = ids >= vocabulary.size
    turns, rendered = [], []
    for start, end in pairwise([*np.flatnonzero(is_marker), len(ids)]):
        marker = MARKERS[ids[start] - vocabulary.size]
        content = (
            vocabulary.spell(ids[start + 1 : end]).decode() if end > start + 1 else ""
        )
        if marker in role_by_marker or marker == ROLE_TEXT_SEPARATOR:
            role = (
                role_by_marker[marker]
                if marker in role_by_marker
                else unescape(rendered[-1])
            )
            turns.append({"role": role, "text": unescape(content)})
        rendered += [marker, content]
    return (
        turns,
        unescape(vocabulary.spell(ids[mask & ~is_marker]).decode()),
        "".join(rendered),
    )
