"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourbook.llm.memory import release_memory

# Odd-valued constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Packed array header: dtype code, element count and compressed size.
_PACKED_HEADER = "<cII"


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each consecutive run, or 0 for an empty run."""
    sums = np.zeros(len(lengths), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty]
    )
    return sums


def run_bounds(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return list(pairwise([0, *boundaries.tolist(), len(values)])) if len(values) else []


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and run lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating nulls as empty."""
    binary = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `size` bytes of `column`, excluding its last row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in run_bounds(lengths_to_offsets(lengths)[:-1] // size):
            yield batch.slice(start, end - start)
    release_memory()


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize integer arrays into one binary value, using byte shuffling and zstd compression."""
    parts = []
    for array in arrays:
        byte_planes = (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        )
        payload = pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)
        header = struct.pack(
            _PACKED_HEADER, array.dtype.char.encode(), len(array), len(payload)
        )
        parts += [header, payload]
    return b"".join(parts)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the arrays written by `pack`."""
    arrays, remaining = [], memoryview(packed)
    while remaining:
        type_code, count, size = struct.unpack_from(_PACKED_HEADER, remaining)
        dtype = np.dtype(type_code.decode())
        remaining = remaining[struct.calcsize(_PACKED_HEADER) :]
        byte_planes = np.frombuffer(
            pa.decompress(remaining[:size], count * dtype.itemsize, "zstd"), np.uint8
        )
        arrays.append(
            byte_planes.reshape(dtype.itemsize, count).T.copy().view(dtype).ravel()
        )
        remaining = remaining[size:]
    return arrays


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent
