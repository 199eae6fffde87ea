import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourbook.llm import bwt, repeats
from hourbook.llm.arrays import get_bytes_and_offsets
from tests.llm.corpus import counted, documents, edge_case_documents, random_words


def brute_force_remove_repeats(rows, size):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + size] for text in texts for i in range(len(text) - size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - size + 1):
            if counts[text[start : start + size]] > 1:
                removal_mask[start : start + size] = b"x" * size
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, size):
    actual = repeats.remove_repeats(documents(spark, rows), size).collect()
    actual = [
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ]
    assert counted(actual) == counted(brute_force_remove_repeats(rows, size))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab\0", max_size=12), max_size=6), st.sampled_from([3, 16, 1000])
)
def test_bwt_and_lcp_match_naive_suffix_sort(tmp_path_factory, texts, block_size):
    suffixes = sorted(
        (text[start:], text_index, start)
        for text_index, text in enumerate(texts)
        for start in range(len(text) + 1)
    )
    scratch_dir = tmp_path_factory.mktemp("steps")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bwt, "BLOCK_SYMBOLS", block_size)
        symbols, lcp = bwt.build_bwt(
            *get_bytes_and_offsets(pa.array(texts, pa.string())), str(scratch_dir)
        )
    assert symbols.tolist() == [
        ord(texts[n][start - 1]) + 1 if start else 0 for _, n, start in suffixes
    ]
    sorted_suffixes = [suffix for suffix, _, _ in suffixes]
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip(["", *sorted_suffixes], sorted_suffixes)
    ]
    assert not list(scratch_dir.iterdir())


def test_repeats_at_minimum_length_boundary(spark):
    rng = random.Random(1)

    def random_text(size):
        return "".join(rng.choices("abcdefghij ", k=size))

    at_minimum = random_text(400)
    too_short = random_text(399)
    repeated_in_doc = "é" * 3 + random_text(394)
    duplicated = random_text(900)
    rows = [
        (1, f"{random_text(500)}<{at_minimum}>{random_text(20)}"),
        (2, f"{' '.join(random_words(rng, 50_000))}[{at_minimum}"),
        (3, f"<{too_short}>{random_text(500)}"),
        (4, f"{random_text(500)}[{too_short}]"),
        (5, f"{repeated_in_doc}|{repeated_in_doc}"),
        (6, at_minimum[:200]),
        (7, at_minimum[200:]),
        (8, "z" * 400),
        (9, "y" * 401),
        (10, f"{random_text(300)}{'la ' * 100_000}{random_text(300)}"),
        (11, f"{random_text(50)}{duplicated[100:700]}{random_text(50)}"),
        *edge_case_documents(20, duplicated),
    ]
    assert_matches_brute_force(spark, rows, 400)


def test_passage_shared_by_many_documents(
    spark, monkeypatch, small_batches, like_a_cluster
):
    monkeypatch.setattr(repeats, "CROWD", 3)
    monkeypatch.setattr(repeats, "FRAGMENTS_PER_COLLECTION", 40)
    rng = random.Random(2)
    passage = " ".join(random_words(rng, 30))[:96]
    texts = (
        "".join([*rng.choices("abc", k=60), passage, *rng.choices("abc", k=60)])
        for _ in range(80)
    )
    assert_matches_brute_force(spark, list(enumerate(texts)), 100)


@pytest.mark.parametrize("size", [1, 14])
def test_random_texts_over_binary_alphabet(spark, size):
    rng = random.Random(size)
    texts = ("".join(rng.choices("ab", [4, 1], k=rng.randrange(90))) for _ in range(40))
    assert_matches_brute_force(spark, [*enumerate(texts), (99, "c")], size)


def test_empty_table(spark):
    assert_matches_brute_force(spark, [], 400)
