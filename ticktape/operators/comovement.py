"""Which of many series move together: correlations of all pairs, as products of matrix blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Series whose pairs a task takes together, and days of them.
SERIES_PER_BLOCK, DAYS_PER_BLOCK = 512, 20
#: A series counts as constant if its variance is below this share of its mean square.
CONSTANT = 1e-12
_SUMS = ["n", "x", "y", "xx", "yy", "xy"]


def _matrix(rows: pd.DataFrame, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names, values and presence of the series in ``rows``, one column each."""
    names, columns = np.unique(rows["name"].to_numpy(object), return_inverse=True)
    values, present = np.zeros((2, len(times), len(names)))
    for column, at, value in zip(columns, rows["at"], rows["value"]):
        places = np.searchsorted(times, at)
        values[places, column], present[places, column] = value, 1
    return names, values, present


def _pair_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over the shared times of every pair of series from two blocks, or within one."""
    low, high = rows["low"].iat[0], rows["high"].iat[0]
    times = np.unique(np.concatenate(rows["at"].to_list()))
    names, x, in_x = _matrix(rows[rows["block"] == low], times)
    others, y, in_y = (names, x, in_x) if low == high else _matrix(rows[rows["block"] == high], times)
    sums = [in_x.T @ in_y, x.T @ in_y, in_x.T @ y, (x * x).T @ in_y, in_x.T @ (y * y), x.T @ y]
    i, j = np.nonzero(np.triu(sums[0], 1) if low == high else sums[0])
    return pd.DataFrame({"name": names[i], "other": others[j], **{k: s[i, j] for k, s in zip(_SUMS, sums)}})


def correlations(series: DataFrame, min_shared: int, per_block: int = SERIES_PER_BLOCK,
                 days: int = DAYS_PER_BLOCK) -> DataFrame:
    """``name, other, correlation, shared`` for every pair of series, once.

    ``series`` has one row for each name and day: ``name``, ``day`` and the equally long
    arrays ``at`` (whole numbers that order time over all days) and ``value``. Only
    times at which both have a value count. Pairs with fewer than ``min_shared`` of
    them, or of which one side is constant there, are left out. Names are dealt into
    blocks; each task multiplies two of them over some days, and the sums are added up.
    """
    blocks = series.select("name").distinct().count() // per_block + 1
    block, other = F.pmod(F.xxhash64("name"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = series.select("name", "at", "value", F.floor(F.unix_date("day") / days).alias("days"), block.alias("block"), other.alias("with"))
    sums = dealt.select("name", "at", "value", "days", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")
                        ).groupBy("low", "high", "days").applyInPandas(
        _pair_sums, "name string, other string, " + ", ".join(f"{c} double" for c in _SUMS))
    pairs = sums.groupBy("name", "other").agg(*[F.sum(c).alias(c) for c in _SUMS]).where(F.col("n") >= min_shared)
    pairs = pairs.select("*", F.expr("n * xx - x * x").alias("vx"), F.expr("n * yy - y * y").alias("vy"))
    return pairs.where(f"vx > n * xx * {CONSTANT} and vy > n * yy * {CONSTANT}").select(
        "name", "other", F.expr("(n * xy - x * y) / sqrt(vx) / sqrt(vy)").alias("correlation"), F.col("n").cast("long").alias("shared"))
