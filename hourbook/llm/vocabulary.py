"""A byte-level BPE tokenizer for Arrow columns in Spark tasks."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hourbook.llm.arrays import get_bytes_and_offsets, to_list_array, lengths_to_offsets

DEFAULT_FILE = "byte_bpe_50k.json"

# Approximate number of words whose token ids are cached per task.
WORD_CACHE_SIZE = 200_000

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Lookup table of the UTF-8 leading bytes of whitespace, plus ASCII control characters.
_MAYBE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Validate and broadcast a tokenizer file (a few MB), by default from `$TOKENIZER_DIR`."""
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_lossless = (
        config["model"]["type"] == "BPE"
        and not config["normalizer"]
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )
    if not is_lossless:
        raise ValueError(
            "the tokenizer must be a byte-level BPE that keeps all text as it is"
        )
    return spark.sparkContext.broadcast(tokenizer_json)


class Vocabulary:
    """Encodes and decodes exactly as the tokenizers library does, without truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self.special = {
            token_id: token.content for token_id, token in added_tokens.items()
        }
        self.size = self._tokenizer.get_vocab_size()
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    @cached_property
    def spellings(self) -> pa.LargeBinaryArray:
        """The raw bytes of each token, indexed by token id."""
        non_printable = sorted(set(range(256)) - set(_PRINTABLE))
        unicode_to_byte = {
            0x100 + index: byte for index, byte in enumerate(non_printable)
        }
        tokens = map(self._tokenizer.id_to_token, range(self.size))
        token_bytes = [
            (
                token.encode()
                if token_id in self.special
                else token.translate(unicode_to_byte).encode("latin1")
            )
            for token_id, token in enumerate(tokens)
        ]
        return pa.array(token_bytes, pa.large_binary())

    @cached_property
    def widths(self) -> np.ndarray:
        return pc.binary_length(self.spellings).to_numpy()

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for null.

        A space followed by non-whitespace is always a token boundary, so texts are split into
        words there and only uncached words are passed to the tokenizer.
        """
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = _word_start_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _to_binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(boundaries.searchsorted(offsets)), ids.values
        )

    def spell(self, ids: np.ndarray) -> bytes:
        return get_bytes_and_offsets(self.spellings.take(ids))[0].tobytes()

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list to text. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        flat_ids = pc.list_flatten(ids)
        is_known = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.size))
        data, offsets = get_bytes_and_offsets(
            self.spellings.take(pc.if_else(is_known, flat_ids, None))
        )
        row_offsets = offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        texts = _to_binary_array(data, row_offsets).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _ids_of(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        if len(self._words) > WORD_CACHE_SIZE:
            num_retained = WORD_CACHE_SIZE // 2
            self._words, self._word_ids = (
                self._words[:num_retained],
                self._word_ids[:num_retained],
            )
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(uncached_words)]
        )
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode words in lines of up to 256, then assign the tokens to words by byte length."""
        data, offsets = get_bytes_and_offsets(words)
        is_line_start = ~_word_start_mask(data)[offsets[:-1]] | (np.diff(offsets) < 2)
        is_line_start[::256] = True
        line_offsets = [*offsets[:-1][is_line_start].tolist(), len(data)]
        raw_bytes = data.tobytes()
        lines = (raw_bytes[start:end].decode() for start, end in pairwise(line_offsets))
        line_ids = (
            encoding.ids
            for batch in batched(lines, 64)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        )
        ids = np.fromiter(chain.from_iterable(line_ids), np.int32)
        return to_list_array(
            ids, np.diff(lengths_to_offsets(self.widths[ids]).searchsorted(offsets))
        )


def load_task_vocabulary(tokenizer_broadcast: Broadcast) -> Vocabulary:
    """Load the vocabulary with tokenizer parallelism disabled, since a task has only one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Vocabulary(tokenizer_broadcast.value)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == ord(" ")) & ~_MAYBE_WHITESPACE[data[1:]]
    return mask


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
