"""Packed arrays that travel between blocks of documents and slices of a hash space.

A block sends each slice one row with everything it asks about the slice's keys,
and gets one row back. Keys are distinct inside a block, so a key that every
document has reaches its slice once for each block and never as single rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of ``values``, ordered by significance because high bytes are mostly alike."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(planes.tobytes(), asbytes=True)


def unpack(data: bytes, kind) -> np.ndarray:
    count, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.Codec("zstd").decompress(data[8:], count * size, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, count).T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """As ``pack``, for ascending keys: only their distances are kept."""
    return pack(np.diff(keys, prepend=keys[:0].dtype.type(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def slice_runs(sorted_keys: np.ndarray, slices: int) -> list[tuple[int, int, int]]:
    """The slices of the hash space that hold any of the sorted 64-bit keys: number, start and end.

    Work and length grow with the keys, not with the number of slices.
    """
    numbers = ((sorted_keys >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate(([True], numbers[1:] != numbers[:-1])))[: len(numbers)]
    return list(zip(numbers[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(numbers)], strict=False))
