"""Sorting, numbering and top-n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: Sequence[str], levels: Sequence[int],
                      split: str | None = None, split_width: int = 4096,
                      out: str = "rank_no") -> DataFrame:
    """Number all rows 1..n in ascending ``order`` (nulls first) without a single-task window.

    Rows are grouped by nested prefixes of ``order``: ``levels`` are prefix
    lengths (e.g. ``[1, 2]`` for (date) then (date, symbol)), optionally refined
    by ``split``, the next order column (numeric), cut into ranges of
    ``split_width``. Counts per group give each group's starting offset
    through small windows over the group tables; a row's number is its
    group's offset plus its position in the group. The first level's window
    sees one row per first-level value (e.g. one per trading day).
    """
    order = list(order)
    groups = [order[:k] for k in levels]
    x = df
    finest = list(groups[-1])
    if split is not None:
        if order[len(finest)] != split:
            raise ValueError("split must be the order column that follows the last level")
        x = x.withColumn("_split", F.floor(F.col(split) / F.lit(split_width)).cast("long"))
        finest.append("_split")
        groups = groups + [finest]
    counts = x.groupBy(*finest).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*finest, F.lit(0).cast("long").alias("_off"))
    parent: list[str] = []
    for g in groups:
        new = [F.col(c).asc_nulls_first() for c in g if c not in parent]
        w = (Window.partitionBy(*parent) if parent else Window).orderBy(*new)
        level = (counts.groupBy(*g).agg(F.sum("_n").alias("_ln"))
                 .select(*[F.col(c).alias(f"_g_{c}") for c in g],
                         F.coalesce(F.sum("_ln").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                    F.lit(0)).alias("_lo")))
        cond = F.lit(True)
        for c in g:
            cond = cond & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
        offsets = offsets.join(level, cond).select(*finest, (F.col("_off") + F.col("_lo")).alias("_off"))
        parent = list(g)
    rest = [c for c in order if c not in finest]
    w_in = Window.partitionBy(*finest).orderBy(*[F.col(c).asc_nulls_first() for c in rest])
    numbered = x.withColumn("_pos", F.row_number().over(w_in))
    offsets = offsets.select(*[F.col(c).alias(f"_f_{c}") for c in finest], "_off")
    cond = F.lit(True)
    for c in finest:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_f_{c}"))
    return (numbered.join(offsets, cond)
            .select(*df.columns, (F.col("_off") + F.col("_pos")).cast("long").alias(out)))


def first_n(df: DataFrame, order: Sequence[Column], n: int, out: str = "rank_no") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n.

    ``orderBy().limit()`` plans as a per-task top-n merged once, so only n rows
    per task are shuffled.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("long"))
