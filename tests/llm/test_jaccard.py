import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import pytest

from hourbook.llm import counting, jaccard
from tests.llm.corpus import (
    counted,
    documents,
    edge_case_documents,
    random_words,
    min_component_ids,
    tokenize_words,
)


def brute_force_clusters(rows, threshold="0.75", size=5):
    shingle_sets = []
    for _, text in rows:
        words = tokenize_words(text, r"[^ \t-\r]+")
        starts = range(max(len(words) - size + 1, 1)) if words else []
        shingle_sets.append({tuple(words[start : start + size]) for start in starts})
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(threshold) * len(a | b)
    ]
    ids = [doc_id for doc_id, _ in rows]
    degree = Counter(chain(*edges))
    return zip(
        ids,
        map(len, shingle_sets),
        min_component_ids(ids, edges),
        map(degree.__getitem__, range(len(ids))),
    )


def generate_near_duplicates(seed, vocab_size):
    """Generate clusters of edited, truncated and extended copies, some with a shared prefix."""
    rng = random.Random(seed)
    prefix, texts = random_words(rng, 12), []
    for cluster_size in [1] * 20 + [2] * 10 + [5, 10, 120]:
        words = prefix * rng.randrange(2) + random_words(
            rng, rng.choice([3, 8, 60, 150]), vocab_size
        )
        for _ in range(cluster_size):
            variant = words[rng.randrange(3) :] + random_words(
                rng, rng.randrange(4), vocab_size
            )
            for _ in range(rng.randrange(3)):
                variant[rng.randrange(len(variant))] = f"edit{rng.randrange(50)}"
            texts.append(rng.choice([" ", "\n", "  "]).join(variant))
            words = variant if rng.random() < 0.1 and len(variant) > 3 else words
    rng.shuffle(texts)
    return list(enumerate(texts, -5)) + edge_case_documents(1000, texts[0].upper())


@pytest.mark.parametrize(
    ("threshold", "size", "vocabulary"), [("0.75", 5, 5000), ("0.5", 2, 12)]
)
def test_links_match_brute_force(
    spark, monkeypatch, small_batches, like_a_cluster, threshold, size, vocabulary
):
    monkeypatch.setattr(counting, "GRAMS_PER_PARTITION", 3000)
    monkeypatch.setattr(jaccard, "BLOCK_MEMBERS", 16)
    rows = generate_near_duplicates(size, vocabulary)
    linked_df = jaccard.link_documents(documents(spark, rows), float(threshold), size)
    assert counted(linked_df.collect()) == counted(
        brute_force_clusters(rows, threshold, size)
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(1)
    prefix, suffix, other_suffix = (
        " ".join(random_words(rng, 150_000, 10**6)) for _ in range(3)
    )
    rows = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "a b c d e f"),
        (4, "one two"),
        (5, "ONE\ttwo"),
        (6, f"{prefix} {suffix}"),
        (7, f"{prefix} {other_suffix}"),
        (8, f"new {prefix} {suffix}"),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in jaccard.link_documents(documents(spark, rows)).collect()
    }
    assert [rows_by_id[doc_id].component_id for doc_id in range(1, 9)] == [
        1,
        1,
        3,
        4,
        4,
        6,
        7,
        6,
    ]
    assert [rows_by_id[doc_id].n_shingles for doc_id in range(1, 7)] == [
        3,
        4,
        2,
        1,
        1,
        299_996,
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    text = "a b c d e f g h i j k l"
    rows = [
        (None, text),
        (4, text),
        (4, text),
        (9, f"{text} m"),
        (4, "other"),
        (5, None),
        (6, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert counted(row[:2] for row in deduplicated_df.collect()) == counted(
        [(4, text), *rows[-3:]]
    )


def test_empty_table(spark):
    assert jaccard.link_documents(documents(spark, [])).count() == 0
