"""Words and word n-grams of whole columns of text as 64-bit numbers, in numpy."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at a time, unless a single row is longer. Arrays take up to 60 times as much.
PIECE = 1 << 20
#: Bytes that are hashed at a time, unless a single word is longer.
HASHED = 1 << 17
STEP = 0x9E3779B97F4A7C15


def release_memory() -> None:
    """Give back what isn't in use: a Python worker lives on between tasks, beside others."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


def pieces(batch: pa.RecordBatch, column: str = "text", size: int = PIECE) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of 65,536 rows at most, whose texts hold about ``size`` bytes together, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    a = 0
    while a < batch.num_rows:
        b = min(a + (1 << 16), max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + size, "right"))))
        yield batch.slice(a, b - a)
        a = b
    release_memory()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column of strings and each row's start in them, with the end of the last; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=4)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number, and of its inverse modulo 2**64."""
    out = np.full((2, count), [[STEP], [pow(STEP, -1, 1 << 64)]], np.uint64)
    out[:, 0] = 1
    return tuple(np.cumprod(out, axis=1, dtype=np.uint64))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A random number for each byte, the same for A-Z as for a-z."""
    table = np.random.Generator(np.random.Philox(key=5)).integers(1, 1 << 63, 256, dtype=np.uint64)
    table[65:91] = table[97:123]
    return table


@lru_cache(maxsize=1)
def _bytes() -> np.ndarray:
    return np.random.Generator(np.random.Philox(key=6)).integers(1, 1 << 63, 260, dtype=np.uint64)


def byte_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """A function of ``(starts, lengths)`` that hashes these parts of ``data`` (numbers below 260)."""
    up, down = _powers(max(HASHED, 1 << len(data).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_bytes()[data] * up[: len(data)], dtype=np.uint64)])
    return lambda starts, lengths: mixed((total[starts + lengths] - total[starts]) * down[starts])


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_places(data: np.ndarray, starts: np.ndarray,
                in_words: Callable[[np.ndarray], np.ndarray] = lambda data: ~is_space(data),
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word's row, first byte and end; words are runs of bytes other than space and \\t to \\r, or ``in_words``."""
    inside = in_words(data)
    rows = starts[:-1][np.diff(starts) > 0]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    first[rows] = inside[rows]
    last[:-1] &= ~inside[1:]
    last[rows[1:] - 1] = inside[rows[1:] - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return np.searchsorted(starts, begin, "right") - 1, begin, end


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each word, A-Z like a-z; words must be in order."""
    hashes, a = np.empty(len(begin), np.uint64), 0
    while a < len(begin):
        b = max(a + 1, int(np.searchsorted(end, begin[a] + HASHED, "right")))
        part = data[begin[a] : end[b - 1]]
        up, down = _powers(max(HASHED, 1 << len(part).bit_length()))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_letters()[part] * up[: len(part)], dtype=np.uint64)])
        i, j = begin[a:b] - begin[a], end[a:b] - begin[a]
        hashes[a:b] = mixed((total[j] - total[i]) * down[i])
        a = b
    return hashes


def combined(hashes: np.ndarray, count: int, at: np.ndarray | slice | None = None) -> np.ndarray:
    """The hash of ``count`` words in a row, from each word on, or from those at ``at``."""
    size = max(0, len(hashes) - count + 1)
    total = np.full(size if at is None else len(at), count, np.uint64)
    for k in range(count):
        total = (total + (hashes[k : k + size] if at is None else hashes[at + k])) * np.uint64(STEP)
    return mixed(total)


def run_hashes(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of the words from each ``begin`` up to its ``end``, for runs of any length."""
    up, down = _powers(max(HASHED, 1 << len(hashes).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)])
    return mixed((total[end] - total[begin]) * down[begin])


def shingles(data: np.ndarray, starts: np.ndarray, count: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``count`` words of all rows, sorted within each row, and each row's start.

    A row with fewer words has the whole of them as one; a row without words has none.
    """
    row, begin, end = word_places(data, starts)
    hashes = word_hashes(data, begin, end)
    first = np.searchsorted(row, np.arange(len(starts)))
    runs = combined(hashes, count)
    found, sizes = [], np.zeros(len(starts), np.int64)
    for i, (a, b) in enumerate(zip(first.tolist(), first[1:].tolist())):
        if b > a:
            own = runs[a : b - count + 1] if b - a >= count else combined(hashes, b - a, np.array([a]))
            own = np.unique(own)
            found.append(own)
            sizes[i + 1] = len(own)
    return np.concatenate(found) if found else np.zeros(0, np.uint64), np.cumsum(sizes)
