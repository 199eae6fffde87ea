import math
import random
from collections import Counter

import pytest

from hourbook.llm import counting
from hourbook.llm.backoff import score_documents
from hourbook.llm.contamination import WORD_PATTERN
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_words,
    tokenize_words,
)
from tests.support import assert_rows


def brute_force_scores(rows, order):
    tokenized_docs = [tuple(tokenize_words(text, WORD_PATTERN)) for _, text in rows]
    doc_counts = [
        Counter(
            words[i : i + n]
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
        for words in tokenized_docs
    ]
    corpus_counts = sum(doc_counts, Counter())
    for (doc_id, _), words, counts in zip(rows, tokenized_docs, doc_counts):
        leave_one_out_counts, total = corpus_counts - counts, sum(
            map(len, tokenized_docs)
        ) - len(words)
        ngrams = [words[max(end - order, 0) : end] for end in range(1, len(words) + 1)]
        score = sum(
            math.log10(backoff_score(ngram, leave_one_out_counts, total))
            for ngram in ngrams
        )
        n_backed_off = sum(
            len(ngram) > 1 and not leave_one_out_counts[ngram] for ngram in ngrams
        )
        n_unseen = sum(not leave_one_out_counts[word,] for word in words)
        yield doc_id, len(words), n_backed_off, n_unseen, float(score), (
            10 ** (-score / len(words)) if words else None
        )


def backoff_score(ngram, counts, total):
    if len(ngram) == 1:
        return (counts[ngram] + 1) / (total + 1)
    return (
        counts[ngram] / counts[ngram[:-1]]
        if counts[ngram]
        else 0.4 * backoff_score(ngram[1:], counts, total)
    )


@pytest.mark.parametrize(("order", "fan_out"), [(1, 2), (3, 4), (5, 512)])
def test_scores_match_brute_force(
    spark, monkeypatch, small_batches, like_a_cluster, order, fan_out
):
    monkeypatch.setattr(counting, "GRAMS_PER_PARTITION", 8_000)
    monkeypatch.setattr(counting, "FAN_OUT", fan_out)
    rng = random.Random(order)
    sizes = [rng.randrange(40) for _ in range(60)] + [30_000]
    rows = [
        (doc_id, ", ".join(random_words(rng, size, 40)))
        for doc_id, size in enumerate(sizes)
    ]
    rows += edge_case_documents(100, "W1 w2 w3 w4 w5 w6")
    assert_rows(
        score_documents(documents(spark, rows), order), brute_force_scores(rows, order)
    )


def test_applies_penalty_per_backoff_step(spark):
    rows = [(1, "a b c d"), (2, "a b c a b e")]
    result = score_documents(documents(spark, rows)).where("doc_id = 1").first()
    assert (result.n_words, result.n_backed_off, result.n_unseen) == (4, 1, 1)
    assert 10**result.log10_score == pytest.approx(3 / 7 * 2 / 2 * 1 / 2 * 0.4**2 / 7)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words(spark, rows):
    assert_rows(score_documents(documents(spark, rows)), brute_force_scores(rows, 3))
