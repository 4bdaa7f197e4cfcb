"""Hand complete groups of sorted rows to a numpy function, many small groups in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0] if len(parts) > 1 else parts[0]


def key_starts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """The rows of a sorted batch at which a new key begins."""
    new = np.zeros(batch.num_rows, bool)
    new[:1] = True
    for k in keys:
        values = batch.column(k).to_numpy(zero_copy_only=False)
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def complete_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Sorted batches cut anew, so that none ends within a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = int(key_starts(batch, keys)[-1])
        same = held and all(held[-1].column(k)[-1] == batch.column(k)[0] for k in keys)
        if held and not same:
            yield _joined(held)
            held = []
        if last:
            yield _joined([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield _joined(held)


def apply_to_groups(df: DataFrame, keys: list[str], function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                    schema: str) -> DataFrame:
    """Call ``function`` with the rows of each group of ``keys`` (non-null integers).

    Groups must be small enough for a task's memory; the callers split theirs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in complete_groups(batches, keys):
            starts = [*key_starts(batch, keys).tolist(), batch.num_rows]
            found = [x for a, b in zip(starts, starts[1:]) if (x := function(batch.slice(a, b - a))) and x.num_rows]
            if found:
                yield _joined(found)

    # A set number of partitions: merging them by size would leave few tasks for what takes long per byte.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
