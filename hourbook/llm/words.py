"""Split batches of texts into words, and compute 64-bit hashes of words and n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hourbook.llm.arrays import (
    GOLDEN_RATIO_64,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)

# The two sets of separator bytes that operators use to split words.
WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """A batch's words in order. Word `i` is `data[starts[i]:ends[i]]`; text `t` has `counts[t]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts into maximal runs of non-separator bytes. Null texts have no words."""
    data, offsets = get_bytes_and_offsets(texts)
    word_byte_table = bytes(code not in separators for code in range(256))
    in_word = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    return Words(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def hash_words(words: Words) -> np.ndarray:
    """Hash each word by mixing its 8-byte blocks and summing the results."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    block_view = np.ndarray(len(words.data), "<u8", padded, strides=(1,))
    block_counts = (words.ends - words.starts + 7) // 8
    block_indices = concat_ranges(0, block_counts)
    block_starts = np.repeat(words.starts, block_counts) + 8 * block_indices
    remaining_bytes = np.repeat(words.ends, block_counts) - block_starts
    values = block_view[block_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    return run_sums(
        mix64(mix64(values) + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64),
        block_counts,
    )


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of `size` words starting at each word, ignoring text boundaries."""
    ngram_hashes = hashes.copy()
    for offset in range(1, size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes[:-offset] += hashes[offset:]
    return mix64(ngram_hashes)


def ngram_starts(counts: np.ndarray, size: int) -> np.ndarray:
    """Return the start indices of the n-grams of `size` words that lie within a single text."""
    return concat_ranges(
        lengths_to_offsets(counts)[:-1], np.maximum(counts - size + 1, 0)
    )
