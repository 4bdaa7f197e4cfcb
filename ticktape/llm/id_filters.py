"""Pick documents by their ids without moving their texts.

A set of ids of any size becomes a table of bits that every task holds. It lets
all documents of the set through, and few others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a table.
SLOTS = 1 << 26


def id_slot(salt: int = 0) -> Column:
    """The bit of a ``doc_id``; each ``salt`` has bits of its own."""
    return F.pmod(F.xxhash64("doc_id", *[F.lit(salt)] * (salt > 0)), F.lit(SLOTS)).alias("slot")


def bit_table(ids: DataFrame, salt: int = 0) -> np.ndarray:
    """``SLOTS`` bits in words of 32, set for the slots of the documents in ``ids``.

    It has the same size for any number of documents. A table that fills up lets
    more documents through that aren't in ``ids``, and loses none.
    """
    found = (ids.select(id_slot(salt)).groupBy(F.shiftright("slot", 5).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, int(slot & 31)))").alias("bits")).toPandas())
    table = np.zeros(SLOTS // 32, np.uint32)
    table[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return table


def _is_set(table: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (table[slot >> 5] >> (slot & 31).astype(np.uint32) & 1) == 1


def batch_filter(docs: DataFrame, wanted: DataFrame) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """A function that keeps the rows of a batch with ``slot`` whose documents are in ``wanted``, and few others."""
    let_through = docs.sparkSession.sparkContext.broadcast(bit_table(wanted))
    return lambda batch: batch.filter(pa.array(_is_set(let_through.value, batch.column("slot").to_numpy())))


def _likely(table: Broadcast, salt: int = 0) -> Column:
    @F.pandas_udf("boolean")
    def likely(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for slot in batches:
            yield pd.Series(_is_set(table.value, slot.to_numpy()))

    return likely(id_slot(salt))


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` isn't in ``dropped``.

    Only ids are exchanged, and the rows of the few documents that the tables of
    bits can't tell from dropped ones.
    """
    share = docs.sparkSession.sparkContext.broadcast
    doubtful = _likely(share(bit_table(dropped)))
    # Documents to keep that share a bit with a dropped one have a table of their own.
    unlucky = docs.select("doc_id").where(doubtful).join(dropped, "doc_id", "left_anti")
    kept = docs.where(~doubtful)
    table = bit_table(unlucky, 1)
    if not table.any():
        return kept
    return kept.unionByName(docs.where(doubtful).where(_likely(share(table), 1)).join(dropped, "doc_id", "left_anti").select(docs.columns))
