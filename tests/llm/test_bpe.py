import os
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourbook.llm.bpe import merge_chunk_ids, decode_documents, encode_documents
from hourbook.llm.vocabulary import DEFAULT_FILE, Vocabulary
from tests.llm.corpus import documents, edge_case_documents, table
from tests.support import assert_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_FILE))
VOCABULARY = Vocabulary(REFERENCE_TOKENIZER.to_str())

# Fragments whose tokenization depends on the surrounding text.
TEXT_FRAGMENTS = [
    *" \n\t'sa1!é中🙂\u00a0\u2003\u0085\x1c\0",
    *(
        "'ll",
        " the",
        "ing",
        "   ",
        "\n\n",
        "<|endoftext|>",
        "<|endof",
        "a" * 70,
        "-" * 300,
        " " * 99,
    ),
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=150).map("".join)


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | TEXT_STRATEGY | st.text(), max_size=5))
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert VOCABULARY.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


@pytest.mark.parametrize("seed", range(30))
def test_merged_chunks_match_reference_for_any_split(seed):
    rng = random.Random(seed)
    text = "".join(
        rng.choices(rng.sample(TEXT_FRAGMENTS, rng.choice([1, 2, 5, 20])), k=600)
    )
    boundaries = sorted([0, len(text), *rng.choices(range(len(text)), k=40)])
    chunk_ids = [
        VOCABULARY.encode_one(text[start:end]) for start, end in pairwise(boundaries)
    ]
    assert merge_chunk_ids(chunk_ids, VOCABULARY).tolist() == library_ids(text)


@pytest.mark.parametrize("leaf_chars", [97, 32_768])
def test_round_trip(spark, small_batches, leaf_chars):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=size)) for size in (1, 10, 100, 5000)
    ]
    rows = [
        *enumerate([*texts, "a" * 100_001, "中文" * 20_000]),
        *edge_case_documents(10, texts[2]),
    ]
    expected = [(doc_id, library_ids(text), text or "") for doc_id, text in rows]
    docs_df = documents(spark, rows)
    assert_rows(
        decode_documents(encode_documents(docs_df, leaf_chars=leaf_chars)), expected
    )
    assert_rows(encode_documents(docs_df, leaf_chars=leaf_chars, decode=True), expected)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    rng = random.Random(1)
    id_lists = [rng.choices([*range(400), 50_256, 60_000], k=30) for _ in range(50)]
    rows = [*enumerate(id_lists), (None, None), (None, [None, 64, -1])]
    texts = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "a"]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<long>")
    )
    assert_rows(decoded_df, [(*row, text) for row, text in zip(rows, texts)])


def test_empty_table(spark):
    assert (
        decode_documents(
            encode_documents(table(spark, [], "doc_id int, text string"))
        ).count()
        == 0
    )


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(documents(spark, []), str(TOKENIZER_DIR / "word_bpe_49k.json"))
