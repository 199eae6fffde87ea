"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a set of texts.

This follows Bauer, Cox and Rosone, "Lightweight algorithms for constructing and inverting the BWT
of string collections" (2013), and its extension to the longest common prefix (LCP) array by Cox,
Garofalo, Rosone and Sciortino (2016). Step j inserts, for every text, the symbol that precedes its
suffix of length j. The partial BWT and LCP array are stored in a file. Each step reads that file
once, sequentially, and writes the next one with the new symbols merged in. The same pass counts
symbols to determine the insert positions for the following step.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hourbook.llm.arrays import lengths_to_offsets
from hourbook.sources.locations import resolve_location

BLOCK_SYMBOLS = 1 << 18

# Byte values are incremented to reserve 0 as the text terminator. UTF-8 never uses 255.
END_SYMBOL = 0
_ALPHABET = np.arange(256, dtype=np.uint8)
_EMPTY_BLOCK = (np.empty(0, np.uint8), np.empty(0, np.int16))
_MAX_LCP = np.iinfo(np.int16).max


class _LcpUpdates(NamedTuple):
    """Entries of the next BWT that get a new LCP value, sorted by position.

    `place` is the position and `common` the new LCP value. `text` is the index of the text whose
    suffix is inserted there, or -1 for an existing entry that follows an insertion.
    """

    place: np.ndarray
    common: np.ndarray
    text: np.ndarray


def longest_repeat_lengths(
    data: np.ndarray, offsets: np.ndarray, folder: str
) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each byte.

    Args:
        data: The concatenated texts. No text may contain the byte 255 or exceed 32,766 bytes.
        offsets: The start offset of each text, followed by the end offset of the last one.
        folder: An existing directory for intermediate files, which are deleted after use.
    """
    symbols, lcp = build_bwt(data, offsets, folder)
    max_neighbor_lcp = np.maximum(lcp, np.append(lcp[1:], np.int16(0)))
    lf_mapping = np.empty(len(symbols), np.int64)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(len(symbols))
    repeat_lengths = np.zeros(len(data), np.int16)
    bwt_pos = np.arange(len(offsets) - 1)
    data_pos = offsets[1:]
    while (is_active := symbols[bwt_pos] != END_SYMBOL).any():
        bwt_pos = lf_mapping[bwt_pos[is_active]]
        data_pos = data_pos[is_active] - 1
        repeat_lengths[data_pos] = max_neighbor_lcp[bwt_pos]
    return repeat_lengths


def build_bwt(
    data: np.ndarray, offsets: np.ndarray, folder: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and the LCP array (each sorted suffix's LCP with the previous one)."""
    system, path = resolve_location(f"{folder}/{uuid.uuid4().hex}")
    lengths = np.diff(offsets)
    text_ids = np.arange(len(offsets) - 1)
    shifted = np.append(data + np.uint8(1), np.uint8(END_SYMBOL))
    updates = _LcpUpdates(text_ids, np.zeros(len(text_ids), np.int16), text_ids)
    size = 0
    for step in range(lengths.max(initial=0) + 1):
        column = shifted[np.where(lengths > step, offsets[1:] - step - 1, -1)]
        size += np.count_nonzero(updates.text >= 0)
        prev_blocks = _read_blocks(system, f"{path}-{step - 1}") if step else iter(())
        scanner = _BlockScanner()
        with system.open_output_stream(f"{path}-{step}", None) as file:
            for symbols, lcp, insert_pos, text in _merge_insertions(
                prev_blocks, updates, column, size
            ):
                file.write(b"".join([np.int32(len(symbols)), lcp, symbols]))
                scanner.add(symbols, lcp, insert_pos, text)
        updates = scanner.changes(len(text_ids))
    return tuple(
        map(np.concatenate, zip(_EMPTY_BLOCK, *_read_blocks(system, f"{path}-{step}")))
    )


def _read_blocks(system, path: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (symbols, LCP) blocks of a step's file, then delete the file."""
    with system.open_input_stream(path, None) as file:
        while header := file.read(4):
            count = int(np.frombuffer(header, np.int32)[0])
            body = np.frombuffer(file.read(3 * count), np.uint8)
            yield body[2 * count :], body[: 2 * count].view(np.int16)
    system.delete_file(path)


def _merge_insertions(
    prev_blocks: Iterator, updates: _LcpUpdates, column: np.ndarray, size: int
) -> Iterator[tuple]:
    """Yield each block of the next BWT with the positions and text indices of its insertions."""
    old_symbols, old_lcp = _EMPTY_BLOCK
    for start in range(0, size, BLOCK_SYMBOLS):
        count = min(BLOCK_SYMBOLS, size - start)
        in_block = slice(*updates.place.searchsorted([start, start + count]))
        update_pos = updates.place[in_block] - start
        text_ids = updates.text[in_block]
        insert_pos = update_pos[text_ids >= 0]
        text_ids = text_ids[text_ids >= 0]
        n_copied = count - len(insert_pos)
        if len(old_symbols) < n_copied:
            next_symbols, next_lcp = next(prev_blocks)
            old_symbols = np.concatenate([old_symbols, next_symbols])
            old_lcp = np.concatenate([old_lcp, next_lcp])
        is_old = np.ones(count, bool)
        is_old[insert_pos] = False
        symbols = np.empty(count, np.uint8)
        lcp = np.empty(count, np.int16)
        symbols[is_old], lcp[is_old] = old_symbols[:n_copied], old_lcp[:n_copied]
        symbols[insert_pos], lcp[update_pos] = (
            column[text_ids],
            updates.common[in_block],
        )
        old_symbols = old_symbols[n_copied:]
        old_lcp = old_lcp[n_copied:]
        yield symbols, lcp, insert_pos, text_ids
    next(prev_blocks, None)


class _BlockScanner:
    """Scans the blocks of one step to compute the insertions and LCP updates for the next.

    Prepending a symbol to its suffix gives the suffix that the next step inserts. Its rank among
    suffixes starting with that symbol is the number of earlier occurrences of the symbol. Its LCP
    with the preceding suffix is one plus the minimum LCP since the symbol's previous occurrence.
    The same rule gives the new LCP for the symbol's next occurrence.
    """

    def __init__(self) -> None:
        self._seen = np.zeros(256, np.int64)
        self._least_since = np.full(256, -1, np.int16)
        self._just_inserted = np.zeros(256, bool)
        self._found: list[tuple[np.ndarray, ...]] = []

    def add(
        self,
        symbols: np.ndarray,
        lcp: np.ndarray,
        insert_pos: np.ndarray,
        text: np.ndarray,
    ) -> None:
        count = len(symbols)
        symbol_order = np.argsort(symbols, kind="stable")
        bounds = np.append(symbols.searchsorted(_ALPHABET, sorter=symbol_order), count)
        present_symbols = np.flatnonzero(bounds[1:] > bounds[:-1])
        first = bounds[present_symbols]
        last = bounds[present_symbols + 1] - 1

        is_new = np.zeros(count, bool)
        is_new[insert_pos] = True
        is_new = is_new.take(symbol_order)
        follows_new = np.roll(is_new, 1)
        follows_new[first] = self._just_inserted[present_symbols]
        sorted_idx = np.flatnonzero(is_new | follows_new)
        sorted_idx = sorted_idx[sorted_idx >= bounds[END_SYMBOL + 1]]
        sorted_idx = sorted_idx[np.argsort(symbol_order[sorted_idx])]
        block_pos = symbol_order[sorted_idx]
        symbol = symbols[block_pos]

        is_first = sorted_idx == bounds[symbol]
        padded_lcp = np.append(lcp, np.int16(_MAX_LCP))
        min_lcp = _range_minima(
            padded_lcp,
            np.where(is_first, 0, symbol_order[sorted_idx - 1] + 1),
            block_pos + 1,
        )
        min_lcp = np.where(
            is_first, np.minimum(min_lcp, self._least_since[symbol]), min_lcp
        )
        text_ids = np.full(len(sorted_idx), -1)
        text_ids[is_new[sorted_idx]] = text[symbols[insert_pos] != END_SYMBOL]
        self._found.append(
            (
                symbol,
                self._seen[symbol] + sorted_idx - bounds[symbol],
                min_lcp + 1,
                text_ids,
            )
        )

        last_order = np.argsort(symbol_order[last])
        range_minima = np.minimum.reduceat(
            padded_lcp, np.append(0, symbol_order[last[last_order]] + 1)
        )
        suffix_minima = np.minimum.accumulate(range_minima[::-1])[::-1]
        np.minimum(self._least_since, suffix_minima[0], out=self._least_since)
        self._least_since[present_symbols[last_order]] = suffix_minima[1:]
        self._just_inserted[present_symbols] = is_new[last]
        self._seen += bounds[1:] - bounds[:-1]

    def changes(self, n_texts: int) -> _LcpUpdates | None:
        if not self._found:
            return None
        symbol, rank, lcp, text_ids = map(np.concatenate, zip(*self._found))
        self._seen[END_SYMBOL] = n_texts
        bwt_pos = lengths_to_offsets(self._seen)[symbol] + rank
        order = np.argsort(symbol, kind="stable")
        return _LcpUpdates(bwt_pos[order], lcp[order], text_ids[order])


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range. Ranges must be non-empty and exclude the last value."""
    return np.minimum.reduceat(values, np.column_stack([starts, ends]).ravel())[::2]
