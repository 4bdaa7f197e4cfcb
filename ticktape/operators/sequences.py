"""Gaps in numberings that are too long for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Numbers that one task looks at together, at most.
RANGE_WIDTH = 1 << 20


def missing_ranges(rows: DataFrame, by: Sequence[str], number: str, range_width: int = RANGE_WIDTH) -> DataFrame:
    """``by, first_missing, last_missing, missing``: every run of whole numbers that no row of a group has.

    Only numbers between a group's least and greatest are missing. Numbers that
    occur several times count once; rows with a null in ``by`` or ``number`` don't count.
    Numbers are cut into ranges, gaps inside a range are found there, and a
    table with one row for each range carries its last number on to the next.
    """
    by = list(by)
    present = rows.select(*by, F.col(number).alias("_n")).dropna().distinct().withColumn(
        "_range", F.floor(F.col("_n") / F.lit(range_width)))
    inside = Window.partitionBy(*by, "_range").orderBy("_n")
    ranges = present.groupBy(*by, "_range").agg(F.min("_n").alias("_least"), F.max("_n").alias("_n"))
    across = Window.partitionBy(*by).orderBy("_range")
    steps = present.select(*by, "_n", F.lead("_n").over(inside).alias("_next")).unionByName(
        ranges.select(*by, "_n", F.lead("_least").over(across).alias("_next")))
    return steps.where(F.col("_next") > F.col("_n") + 1).select(
        *by, (F.col("_n") + 1).alias("first_missing"), (F.col("_next") - 1).alias("last_missing"),
        (F.col("_next") - F.col("_n") - 1).alias("missing"))
