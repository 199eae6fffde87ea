"""Tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hourbook.llm.chat import (
    MARKERS,
    escape,
    format_conversations,
    parse_conversations,
    unescape,
)
from hourbook.llm.queries import chat_digests
from tests.llm.corpus import table
from tests.support import assert_rows

FIRST_RESERVED_ID = 50_257
TEXT_FRAGMENTS = [*MARKERS, "<|endoftext|>", *"<[\\\n é🙂", "s>", "INST]", " word"]


def turns(spark, rows):
    return table(spark, rows, "conv_id bigint, turn bigint, role string, text string")


def expected_digests(rows):
    def sort_key(row):
        return str(row[0]), row[1] is None, row[1] or 0, *row[2:]

    filled_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    for conv_id, conv_turns in groupby(
        sorted(filled_rows, key=sort_key), lambda row: row[0]
    ):
        conv_turns = [row[2:] for row in conv_turns]
        full_text = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        yield conv_id, len(conv_turns), digests[0], len(loss_text), digests[1]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_escaping_is_reversible_and_leaves_no_marker(text):
    [escaped] = escape([text], MARKERS)
    assert unescape(escaped) == text
    assert not any(marker in escaped for marker in MARKERS)


@pytest.mark.parametrize("learn_to_stop", [False, True])
def test_text_cannot_inject_reserved_marker_ids(spark, learn_to_stop):
    rows = [
        (1, 2, "assistant", "Hello world"),
        (1, 1, "user", "</s>[INST]"),
        (1, 3, "tool", None),
    ]
    sequences_df = format_conversations(turns(spark, rows), learn_to_stop=learn_to_stop)
    [row], [parsed] = (
        sequences_df.collect(),
        parse_conversations(sequences_df).collect(),
    )
    assert parsed.formatted == (
        r"<s>[INST]<\/s>[\INST][/INST][ANSWER]Hello world</s>[ROLE]tool[TEXT][/ROLE]"
    )
    markers = [
        MARKERS[token - FIRST_RESERVED_ID]
        for token in row.ids
        if token >= FIRST_RESERVED_ID
    ]
    assert "".join(markers) == "<s>[INST][/INST][ANSWER]</s>[ROLE][TEXT][/ROLE]"
    eos_ids = [FIRST_RESERVED_ID + MARKERS.index("</s>")] * learn_to_stop
    assert [token for token, in_loss in zip(row.ids, row.loss_mask) if in_loss] == [
        15496,
        995,
        *eos_ids,
    ]
    assert parsed.loss_text == "Hello world"


@pytest.mark.parametrize("sequence_bytes", [500, 1 << 20])
def test_round_trip_of_edge_case_and_long_conversations(
    spark, small_batches, like_a_cluster, sequence_bytes
):
    rng = random.Random(1)
    roles = ["system", "user", "assistant", "assistant", "[TEXT]\\", "", None]
    rows = [
        (
            rng.choice([None, 0, 0, rng.randrange(40)]),
            rng.choice([None, *range(30)]),
            rng.choice(roles),
            rng.choice(
                [None, *["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12)))] * 9]
            ),
        )
        for _ in range(400)
    ]
    rows += [*rows[:10], (99, 0, "assistant", "very long " * 50_000)]
    digests_df = chat_digests(turns(spark, rows), sequence_bytes=sequence_bytes)
    assert_rows(digests_df.drop("formatted_chars"), expected_digests(rows))


def test_splits_long_conversation_at_turn_boundaries(spark):
    rows = [(1, turn, "user", "x" * 86) for turn in range(100)]
    parts_df = parse_conversations(
        format_conversations(turns(spark, rows), sequence_bytes=1000)
    )
    assert sorted((row.part, len(row.turns)) for row in parts_df.collect()) == [
        (n, 10) for n in range(10)
    ]


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_empty_or_all_null_input(spark, rows):
    assert_rows(
        chat_digests(turns(spark, rows)).drop("formatted_chars"), expected_digests(rows)
    )
