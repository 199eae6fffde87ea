"""Training and inference for a text classifier over sliding windows of words.

Each word is represented by its word embedding concatenated with the sum of its character n-gram
embeddings. Both tables use feature hashing. A text's toxicity score is the maximum over its
windows, so a toxic passage isn't diluted in a long text, and the loss gradient flows only through
the highest-scoring window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourbook.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_bounds,
)
from hourbook.llm.gru import Adam, Weights, backward, forward, init_weights
from hourbook.llm.words import NOT_ALPHANUMERIC, hash_ngrams, hash_words, split_words

WINDOW_SIZE = 48
STRIDE = 40

TABLE_BITS = 18
EMBEDDING_DIM = 4
HIDDEN_DIM = 8

# Character n-gram sizes in bytes, counting the boundary markers before and after the word.
CHAR_NGRAM_SIZES = (4, 5, 7)

TRAIN_BATCH_SIZE = 32
NETWORK_LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.01

# Embeddings are initialized from log-count ratios minus this many standard errors.
UNCERTAINTY_PENALTY = 2.0

_BATCH_WINDOWS = 1024
_BATCH_BYTES = 1 << 19


class Model(NamedTuple):
    """Network weights and embedding tables for words (0) and character n-grams (1), 8 MB total."""

    tables: np.ndarray
    network: Weights


class _EncodedTexts(NamedTuple):
    """Dictionary-encoded words (`codes`), with embedding rows for each word and its n-grams."""

    counts: np.ndarray
    codes: np.ndarray
    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_counts: np.ndarray


def score(model: Model, texts: pa.Array) -> np.ndarray:
    """Return the maximum window probability for each text, or 0 if it has no words."""
    max_logits = [np.empty(0)]
    for encoded in map(_encode, _split_into_batches(texts)):
        starts, sizes, window_counts = _sliding_windows(encoded.counts)
        logits = _compute_logits(
            model.network, _embed(model.tables, encoded), encoded.codes, starts, sizes
        )
        max_logits.append(np.full(len(window_counts), -np.inf))
        np.maximum.at(max_logits[-1], lengths_to_run_ids(window_counts), logits)
    return _sigmoid(np.concatenate(max_logits))


def fit(
    texts: pa.Array, labels: np.ndarray, base_rate: float, steps: int, seed: int = 0
) -> Model:
    """Train on texts labeled 0 or 1, then adjust the bias for a positive rate of `base_rate`.

    Each step samples a class-balanced batch. If either class has no texts with words, training is
    skipped and the model predicts the base rate for every window.
    """
    rng = np.random.default_rng(seed)
    tables = np.zeros((2, 1 << TABLE_BITS, EMBEDDING_DIM), np.float32)
    network = init_weights(2 * EMBEDDING_DIM, HIDDEN_DIM, rng)
    deduped_idx = _filter_near_duplicates(texts)
    idx_by_class = [deduped_idx[labels[deduped_idx] == label] for label in (0, 1)]
    if all(map(len, idx_by_class)):
        tables[:, :, 0] = _log_count_ratios(*(texts.take(idx) for idx in idx_by_class))
        optimizer = Adam(network)
        for step in range(steps):
            batch_idx = np.concatenate(
                [rng.choice(idx, TRAIN_BATCH_SIZE // 2) for idx in idx_by_class]
            )
            lr_scale = min(1, 2 * (1 - step / steps))
            _train_step(
                Model(tables, network),
                optimizer,
                texts.take(batch_idx),
                labels[batch_idx],
                lr_scale,
            )
    else:
        network["head"][:] = 0
    prior = np.clip(base_rate, 1e-9, 1 - 1e-9)
    network["bias"] += np.log(prior / (1 - prior))
    return Model(tables, network)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _encode(texts: pa.Array) -> _EncodedTexts:
    words = split_words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
    dict_array = pa.array(hash_words(words)).dictionary_encode()
    codes = dict_array.indices.to_numpy()
    occurrence_idx = np.empty(len(dict_array.dictionary), np.int64)
    occurrence_idx[codes] = np.arange(len(codes))

    # Zero-pad the distinct words so that one 8-byte read yields an n-gram with boundary markers.
    lengths = (words.ends - words.starts)[occurrence_idx]
    offsets = lengths_to_offsets(lengths + 8)
    padded = np.zeros(offsets[-1] + 8, np.uint8)
    padded[concat_ranges(offsets[:-1] + 1, lengths)] = words.data[
        concat_ranges(words.starts[occurrence_idx], lengths)
    ]
    gram_counts = np.maximum(lengths + 3 - min(CHAR_NGRAM_SIZES), 1)
    packed_bytes = np.ndarray(offsets[-1], "<u8", padded, strides=(1,))[
        concat_ranges(offsets[:-1], gram_counts)
    ]
    gram_rows = [
        _row(packed_bytes % (1 << 8 * size) + (size << 56)) for size in CHAR_NGRAM_SIZES
    ]
    return _EncodedTexts(
        words.counts,
        codes,
        _row(dict_array.dictionary.to_numpy()),
        np.stack(gram_rows),
        gram_counts,
    )


def _row(values: np.ndarray) -> np.ndarray:
    return (values * GOLDEN_RATIO_64 >> np.uint64(64 - TABLE_BITS)).view(np.int64)


def _embed(tables: np.ndarray, encoded: _EncodedTexts) -> np.ndarray:
    """Return the input vector of each distinct word, followed by a zero vector for padding."""
    vectors = np.zeros((len(encoded.word_rows) + 1, 2 * EMBEDDING_DIM), np.float32)
    gram_vectors = sum(tables[1].take(rows, axis=0) for rows in encoded.gram_rows)
    vectors[:-1, :EMBEDDING_DIM] = tables[0].take(encoded.word_rows, axis=0)
    vectors[:-1, EMBEDDING_DIM:] = np.add.reduceat(
        gram_vectors, lengths_to_offsets(encoded.gram_counts)[:-1]
    )
    return vectors


def _sliding_windows(
    word_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start index and size of each window, and the number of windows per text.

    The last window is aligned to the end of its text, so only texts shorter than one window need
    padding.
    """
    max_start = np.maximum(word_counts - WINDOW_SIZE, 0)
    window_counts = np.where(word_counts > 0, -(-max_start // STRIDE) + 1, 0)
    text_ids = lengths_to_run_ids(window_counts)
    starts = lengths_to_offsets(word_counts)[text_ids] + np.minimum(
        concat_ranges(0, window_counts) * STRIDE, max_start[text_ids]
    )
    return starts, np.minimum(word_counts, WINDOW_SIZE)[text_ids], window_counts


def _window_codes(
    codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    positions = np.arange(WINDOW_SIZE)[:, None]
    return np.where(positions < sizes, codes.take(starts + positions, mode="clip"), -1)


def _compute_logits(
    network: Weights,
    vectors: np.ndarray,
    codes: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    logits = np.empty(len(starts))
    for batch_start in range(0, len(starts), _BATCH_WINDOWS):
        batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
        window_codes = _window_codes(codes, starts[batch], sizes[batch])
        logits[batch] = forward(
            network, vectors.take(window_codes, axis=0), window_codes >= 0
        )[0]
    return logits


def _train_step(
    model: Model, optimizer: Adam, texts: pa.Array, labels: np.ndarray, lr_scale: float
) -> None:
    """Update the network with Adam, and the embeddings with SGD to keep rare-word updates small."""
    encoded = _encode(texts)
    vectors = _embed(model.tables, encoded)
    starts, sizes, window_counts = _sliding_windows(encoded.counts)
    logits = _compute_logits(model.network, vectors, encoded.codes, starts, sizes)
    top_windows = np.lexsort((logits, lengths_to_run_ids(window_counts)))[
        lengths_to_offsets(window_counts)[1:] - 1
    ]

    window_codes = _window_codes(encoded.codes, starts[top_windows], sizes[top_windows])
    logits, trace = forward(
        model.network, vectors[window_codes], window_codes >= 0, traced=True
    )
    d_logits = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
    gradients, d_vectors = backward(model.network, trace, d_logits)
    optimizer.step(gradients, NETWORK_LEARNING_RATE * lr_scale)

    codes = window_codes[window_codes >= 0]
    updates = np.clip(
        -EMBEDDING_LEARNING_RATE * lr_scale * d_vectors[window_codes >= 0], -0.1, 0.1
    )
    np.add.at(model.tables[0], encoded.word_rows[codes], updates[:, :EMBEDDING_DIM])
    gram_counts = encoded.gram_counts[codes]
    gram_idx = concat_ranges(
        lengths_to_offsets(encoded.gram_counts)[codes], gram_counts
    )
    np.add.at(
        model.tables[1],
        encoded.gram_rows[:, gram_idx],
        updates[lengths_to_run_ids(gram_counts), EMBEDDING_DIM:],
    )


def _split_into_batches(texts: pa.Array) -> list[pa.Array]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return [
        texts[start:end]
        for start, end in run_bounds(lengths_to_offsets(sizes)[:-1] // _BATCH_BYTES)
    ]


def _filter_near_duplicates(texts: pa.Array) -> np.ndarray:
    """Return the indices of texts that have words and are not near-duplicates of earlier texts.

    A text is kept if fewer than half the shingle hashes in its bottom-k sketch appear in earlier
    sketches. Without deduplication, any rare word in a heavily duplicated text would look like
    strong evidence for its label.
    """
    seen_hashes: set[int] = set()
    deduped_idx = []
    for i in range(len(texts)):
        word_hashes = hash_words(split_words(texts[i : i + 1], NOT_ALPHANUMERIC))
        sketch = set(np.sort(hash_ngrams(word_hashes, 3))[:16].tolist())
        if 2 * len(sketch & seen_hashes) < len(sketch):
            deduped_idx.append(i)
        seen_hashes |= sketch
    return np.array(deduped_idx, np.int64)


def _log_count_ratios(clean_texts: pa.Array, toxic_texts: pa.Array) -> np.ndarray:
    """Return each embedding row's toxic-to-clean log-count ratio, minus an uncertainty penalty.

    Initializing from these ratios saves the network from having to find the few predictive words
    among many thousands (Wang and Manning, "Baselines and bigrams", 2012).
    """
    counts = np.zeros((2, 2, 1 << TABLE_BITS))
    for label, texts in enumerate((clean_texts, toxic_texts)):
        for encoded in map(_encode, _split_into_batches(texts)):
            text_ids, codes = _distinct_pairs(
                lengths_to_run_ids(encoded.counts), encoded.codes
            )
            gram_counts = encoded.gram_counts[codes]
            gram_rows = encoded.gram_rows[
                :,
                concat_ranges(
                    lengths_to_offsets(encoded.gram_counts)[codes], gram_counts
                ),
            ]
            occurrences = [
                (text_ids, encoded.word_rows[codes]),
                (np.repeat(text_ids, gram_counts), gram_rows),
            ]
            for table_idx, (row_text_ids, rows) in enumerate(occurrences):
                rows = _distinct_pairs(row_text_ids, rows)[1]
                counts[label, table_idx] += np.bincount(rows, minlength=1 << TABLE_BITS)
    totals = counts.sum(axis=2, keepdims=True)
    expected = (counts[0] + 1) * totals[1] / totals[0]
    log_ratio = np.log((counts[1] + 1) / (expected + 1))
    penalty = UNCERTAINTY_PENALTY * np.sqrt(1 / (counts[1] + 1) + 1 / (counts[0] + 1))
    return np.maximum(log_ratio - penalty, 0)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort((left << 32 | right).ravel())
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF
