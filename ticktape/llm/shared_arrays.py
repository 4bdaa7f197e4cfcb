"""Sorted arrays in files that all workers map into memory instead of loading them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def write_arrays(folder: str, *arrays: np.ndarray) -> str:
    """Write arrays one after the other to a new file in ``folder``; returns its path.

    Every attempt of a task writes a file of its own, and readers only learn of
    those whose task has ended well.
    """
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    name = uuid.uuid4().hex
    with system.open_output_stream(f"{path}/{name}") as out:
        for array in arrays:
            out.write(np.ascontiguousarray(array).data.cast("B") if len(array) else b"")
    return f"{folder}/{name}"


def read_arrays(path: str, count: int, *types: type) -> list[np.ndarray]:
    """The arrays of ``count`` entries each that a file holds, mapped into memory where it is on a mounted disk.

    From other stores the file is read; files are small enough for that.
    """
    system, path = _open(path)
    if not count:
        return [np.zeros(0, t) for t in types]
    local = isinstance(system, fs.LocalFileSystem)
    with pa.memory_map(path) if local else system.open_input_file(path) as source:
        data = source.read_buffer()
    out, at = [], 0
    for t in types:
        out.append(np.frombuffer(data, t, count, at))
        at += count * np.dtype(t).itemsize
    return out


@dataclass
class SortedFile:
    """A file of sorted keys and their values: its path, size and first key, and the rank of that key.

    ``more`` is a second file with values of the same keys.
    """

    path: str
    count: int
    first: int
    rank: int = 0
    more: str = ""


def sorted_files(rows: DataFrame, key: str, value: str, folder: str, per_file: int) -> list[SortedFile]:
    """Write two long columns of ``rows``, sorted by ``key``, in files of about ``per_file`` rows.

    Ranks go on from file to file. One row for each file reaches the driver.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if found:
            keys, values = (np.concatenate([b.column(k).to_numpy() for b in found]) for k in (key, value))
            yield pa.record_batch({"path": [write_arrays(folder, keys, values)], "count": [len(keys)], "first": [int(keys[0])]})

    parts = max(1, -(-rows.count() // per_file))
    written = (rows.select(key, value).repartitionByRange(parts, key).sortWithinPartitions(key)
               .mapInArrow(write, "path string, count long, first long").collect())
    files, rank = [], 0
    for path, count, first in sorted(written, key=lambda r: r[2]):
        files.append(SortedFile(path, count, first, rank))
        rank += count
    return files


def look_up(files: list[SortedFile], keys: np.ndarray, *types: type) -> Iterator[tuple[SortedFile, slice, np.ndarray, list[np.ndarray]]]:
    """Find sorted ``keys`` file by file: the file, which keys belong to it, each one's place or -1, and the file's values.

    One file is mapped at a time, and its pages are read in order.
    """
    starts = np.searchsorted(keys, np.array([f.first for f in files], keys.dtype))
    for file, a, b in zip(files, starts.tolist(), [*starts[1:].tolist(), len(keys)]):
        if b > a:
            own, *values = read_arrays(file.path, file.count, keys.dtype.type, *types)
            at = np.minimum(np.searchsorted(own, keys[a:b]), file.count - 1)
            yield file, slice(a, b), np.where(own[at] == keys[a:b], at, -1), values
