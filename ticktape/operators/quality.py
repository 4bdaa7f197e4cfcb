"""Data-quality checks and summaries over event tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktape.schema import KEY


def duplicate_or_incomplete_keys(df: DataFrame, table_name: str, required: Sequence[str]) -> DataFrame:
    """Key values occurring in more than one row or holding a null in a key or required column.

    Nulls group together. A partial aggregate, so a key with very many copies
    is combined in each task before the shuffle.
    """
    has_null = F.lit(False)
    for c in [*KEY, *required]:
        has_null = has_null | F.col(c).isNull()
    return (df.groupBy(*KEY)
              .agg(F.count(F.lit(1)).alias("rows"), F.max(has_null).alias("_null"))
              .where((F.col("rows") > 1) | F.col("_null"))
              .select(F.lit(table_name).alias("table_name"), *KEY, "rows"))


class DuplicateKeyError(ValueError):
    """A stored table holds a record key more than once, or a null key."""


def require_unique_keys(df: DataFrame, table_name: str, required: Sequence[str]) -> None:
    """Fail when ``df`` holds a key twice or an incomplete key; reads at most one offending row."""
    bad = duplicate_or_incomplete_keys(df, table_name, required).limit(1).collect()
    if bad:
        raise DuplicateKeyError(f"{table_name} fails the record key check, e.g. {bad[0].asDict()}")


def correction_counts(events: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: rows in, records (distinct keys), superseded rows, re-sent copies
    and keys with more than one distinct version.

    Two partial aggregates: identical rows collapse first, then keys.
    """
    cols = events.columns
    per_row = events.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = (per_row.groupBy(*group, *[k for k in KEY if k not in group])
                      .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")))
    return (per_key.groupBy(*group)
            .agg(F.sum("_rows").alias("rows_in"), F.count(F.lit(1)).alias("records"),
                 F.sum(F.col("_rows") - F.col("_distinct")).alias("resent"),
                 F.count(F.when(F.col("_distinct") > 1, 1)).alias("corrected"))
            .select(*group, "rows_in", "records",
                    (F.col("rows_in") - F.col("records")).alias("superseded"),
                    "resent", "corrected"))
