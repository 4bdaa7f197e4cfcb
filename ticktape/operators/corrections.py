"""Keeping the latest version of corrected records.

A correction repeats a record's key with a later ``arrival_tm``. Every
operator here works on the key columns given (by default the five-column KEY)
and, where asked, separately per ``rec_type``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticktape.schema import KEY, VERSION_ORDER


def _all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def with_complete_key(df: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Drop rows with a null key column or a null arrival time."""
    return df.where(_all_present([*keys, "arrival_tm"]))


def version_order(df: DataFrame, order: Sequence[str] = VERSION_ORDER) -> list[Column]:
    """Sort expressions ranking versions best first: each column descending, nulls last."""
    return [F.col(c).desc_nulls_last() for c in order if c in df.columns]


def latest_versions(df: DataFrame, keys: Sequence[str] = KEY, per_rec_type: bool = False,
                    order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """One row per key: the latest arrival, ties broken by greatest prices and sizes.

    Rows with a null key column or arrival time are dropped; exact duplicates
    count once. ``row_number() = 1`` plans as a window group limit, which also
    trims each map task's input to one row per key before the shuffle, so a key
    that is repeated very often does not pile up in one task.
    """
    group = (["rec_type"] if per_rec_type else []) + list(keys)
    w = Window.partitionBy(*group).orderBy(*version_order(df, order))
    return (with_complete_key(df, keys)
            .withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def join_latest_versions(df: DataFrame, keys: Sequence[str] = KEY,
                         per_rec_type: bool = False) -> DataFrame:
    """Every row carrying its key's latest arrival time; ties and duplicates kept.

    The latest arrival per key is a partial aggregate (small), joined back with
    a null-safe semi join; adaptive execution splits a key with very many copies.
    """
    group = (["rec_type"] if per_rec_type else []) + list(keys)
    clean = with_complete_key(df, keys)
    latest = clean.groupBy(*group).agg(F.max("arrival_tm").alias("_latest"))
    latest = latest.select(*[F.col(c).alias(f"_l_{c}") for c in group], "_latest")
    cond = F.col("arrival_tm") == F.col("_latest")
    for c in group:
        cond = cond & clean[c].eqNullSafe(F.col(f"_l_{c}"))
    return clean.join(latest, cond, "left_semi")


def superseded_versions(df: DataFrame, keys: Sequence[str] = KEY, per_rec_type: bool = False,
                        chunk_rows: int = 1 << 20) -> DataFrame:
    """The rows a correction drops: every row but one copy of each kept version.

    Identical rows are first counted (a partial aggregate, so a row re-sent
    very often costs one row per task); the kept version of each key is ranked
    among the key's distinct versions only. The surplus copies are then
    re-created in chunks of at most ``chunk_rows`` rows spread over tasks, so
    no single task writes all copies of a much-repeated row.
    """
    group = (["rec_type"] if per_rec_type else []) + list(keys)
    cols = df.columns
    counted = with_complete_key(df, keys).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy(*version_order(counted))
    surplus = (counted.withColumn("_rank", F.row_number().over(w))
               .withColumn("_s", F.when(F.col("_rank") == 1, F.col("_n") - 1).otherwise(F.col("_n")))
               .where(F.col("_s") > 0))
    last_chunk = F.floor((F.col("_s") - 1) / F.lit(chunk_rows)).cast("long")
    chunks = (surplus.select(*cols, "_s", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)).alias("_c"))
              .repartition(F.xxhash64(*cols, "_c")))
    size = F.least(F.lit(chunk_rows).cast("long"), F.col("_s") - F.col("_c") * F.lit(chunk_rows))
    return chunks.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_i")).select(*cols)
