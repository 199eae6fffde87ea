import math
import random

import pytest

from hourbook.llm import contamination
from hourbook.llm.contamination import (
    WORD_PATTERN,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    counted,
    documents,
    edge_case_documents,
    random_words,
    table,
    tokenize_words,
)
from tests.support import assert_rows


def benchmark(spark, items):
    return table(spark, items, "item_id bigint, text string")


def brute_force_contamination(rows, items, containment=1.0):
    windows = [
        (item_id, words[start : start + 13])
        for item_id, text in items
        if (words := tokenize_words(text, WORD_PATTERN))
        for start in range(max(len(words) - 12, 1))
    ]
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = (
            tokenize_words(text, WORD_PATTERN),
            set(),
            set(),
        )
        for item_id, window in windows:
            offsets = range(max(len(window) - 2, 1))
            for start in range(len(words) - len(window) + 1):
                doc_window = words[start : start + len(window)]
                n_matching_trigrams = sum(
                    doc_window[i : i + 3] == window[i : i + 3] for i in offsets
                )
                if n_matching_trigrams >= math.ceil(containment * len(offsets)):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        ), 20 * len(matched_positions) >= max(len(words), 1)


@pytest.mark.parametrize(("containment", "most_bits"), [(1.0, 1 << 27), (0.7, 1 << 15)])
def test_contamination_matches_brute_force(
    spark, monkeypatch, small_batches, like_a_cluster, containment, most_bits
):
    monkeypatch.setattr(contamination, "MOST_BITS", most_bits)
    rng = random.Random(1)
    passages = [
        random_words(rng, size, 300) for size in (1, 2, 3, 7, 12, 13, 14, 30, 30)
    ] + [["la"] * 15]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    items += [
        items[7],
        (20, items[7][1].upper()),
        (None, items[8][1] + " x"),
        (21, None),
        (22, "?!"),
    ]
    rows = []
    for doc_id in range(80):
        words = random_words(rng, rng.choice([0, 5, 60]), 300)
        for passage in rng.sample(passages, rng.randrange(3)):
            words += passage[
                rng.randrange(2) : rng.choice([12, 13, 20, 30])
            ] + random_words(rng, rng.randrange(2))
        if words and rng.random() < 0.3:
            words[rng.randrange(len(words))] = "é"
        rows.append((doc_id, rng.choice([" ", "_", ".\n"]).join(words)))
    rows += edge_case_documents(100, items[8][1] + " x")
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), 13, containment
    )
    assert_rows(result_df, brute_force_contamination(rows, items, containment))


def test_drops_documents_with_five_percent_overlap_at_any_position(spark):
    item = "a b c d e f g h i j k l m"
    rows = [
        (1, "x " * 247 + item),
        (1, "x " * 248 + item),
        (2, "x " * 190_000 + f"{item} " * 770),
        (None, item),
        (None, None),
        *[(3, item[2:])] * 2,
    ]
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, item)]))
    assert clean_df.dtypes == docs_df.dtypes
    assert counted(row[:2] for row in clean_df.collect()) == counted(
        [rows[1], *rows[4:]]
    )


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_rows(result_df, brute_force_contamination(rows, items))
