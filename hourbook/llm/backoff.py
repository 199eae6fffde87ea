"""Document scoring with a Stupid Backoff n-gram model built from the same corpus.

Each word is scored as count(context, word) / count(context) using the longest context it has been
seen with, times a fixed factor per backoff step (Brants et al., "Large language models in machine
translation", 2007). The model consists only of hash-partitioned count tables, which are joined to
the exploded n-grams of each document. The log scores are then summed per document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.llm.arrays import lengths_to_run_ids, concat_ranges, run_sums
from hourbook.llm.counting import (
    Segment,
    apply_counts,
    count_corpus_ngrams,
    build_segments,
    add_segment_ids,
    total_words,
)
from hourbook.llm.words import NOT_ALPHANUMERIC, hash_ngrams, ngram_starts
from hourbook.sources.scratch import Workspace


def score_documents(docs: DataFrame, order: int = 3, backoff: float = 0.4) -> DataFrame:
    """Score each (`doc_id`, `text`) row using leave-one-out n-gram counts.

    A document's own n-grams are subtracted from the counts; otherwise they would all count as seen.
    Duplicates of the document are separate rows and still count. Text is split into words on ASCII
    punctuation, control characters and spaces, and A-Z is lowercased. Contexts are truncated at the
    start of the document with no backoff penalty. Unigrams are smoothed as
    (count + 1) / (words in other rows + 1), so no word scores zero.

    Returns one row per input row with `doc_id`, `n_words`, `n_backed_off` (words not seen with
    their full context), `n_unseen` (words that appear in no other row), `log10_score` and
    `perplexity`. A document with no words has a score of 0 and a null perplexity.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    schema = "doc_id long, n_words long, n_backed_off long, n_unseen long, log10_score double"
    with Workspace(docs.sparkSession) as workspace:
        segments = workspace.table(
            add_segment_ids(build_segments(docs, NOT_ALPHANUMERIC))
        )
        # Count one n-gram size at a time so that only one size's shuffle files are on disk at once.
        hash_fns = (partial(_hash_ngrams, size=size) for size in range(1, order + 1))
        counts = [
            count_corpus_ngrams(workspace, segments, hash_fn) for hash_fn in hash_fns
        ]
        score_fn = partial(_score, total=total_words(segments), backoff=backoff)
        scores = apply_counts(segments, counts, score_fn, schema)
        mean_score = F.try_divide("log10_score", "n_words")
        return workspace.result(
            scores.withColumn("perplexity", F.pow(F.lit(10.0), -mean_score))
        )


def _hash_ngrams(segment: Segment, size: int) -> np.ndarray:
    """Hash all n-grams of the given size that do not cross a document boundary."""
    return hash_ngrams(segment.words, size)[ngram_starts(segment.counts, size)]


def _leave_one_out_counts(
    segment: Segment, counts: np.ndarray, size: int
) -> np.ndarray:
    """Return how often the n-gram ending at each word occurs in other documents."""
    ngram_ids = np.unique(_hash_ngrams(segment, size), return_inverse=True)[1]
    ends = ngram_starts(segment.counts, size) + size - 1
    doc_ngram_keys = pa.array(
        lengths_to_run_ids(segment.counts)[ends] * len(counts) + ngram_ids
    )
    group_ids = doc_ngram_keys.dictionary_encode().indices.to_numpy()
    loo_counts = np.zeros(len(segment.words), np.int64)
    loo_counts[ends] = counts[ngram_ids] - np.bincount(group_ids)[group_ids]
    return loo_counts


def _score(
    segment: Segment, counts: list[np.ndarray], total: int, backoff: float
) -> pa.Table:
    lengths, order = segment.counts, len(counts)
    loo_counts = [
        _leave_one_out_counts(segment, ngram_counts, size)
        for size, ngram_counts in enumerate(counts, 1)
    ]
    rel_freq = (loo_counts[0] + 1) / np.repeat(total - lengths + 1, lengths)
    context_lengths = np.zeros(len(rel_freq), np.int64)
    for length in range(1, order):
        seen = np.flatnonzero(loo_counts[length])
        rel_freq[seen] = loo_counts[length][seen] / loo_counts[length - 1][seen - 1]
        context_lengths[seen] = length
    backoff_steps = np.minimum(concat_ranges(0, lengths), order - 1) - context_lengths
    return pa.table(
        {
            "doc_id": segment.keys.field("doc_id"),
            "n_words": lengths,
            "n_backed_off": run_sums((backoff_steps > 0).astype(np.int64), lengths),
            "n_unseen": run_sums((loo_counts[0] == 0).astype(np.int64), lengths),
            "log10_score": run_sums(
                np.log10(rel_freq) + backoff_steps * np.log10(backoff), lengths
            ),
        }
    )
