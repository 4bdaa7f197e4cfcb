"""Raw exchange feed lines.

Lines come either from feed line tables (one row per line with its file and
position) or straight from the text files an exchange drops, laid out as
``<root>/csv/<date>/<exchange>/*.txt`` and ``<root>/json/<date>/<exchange>/*.txt``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticktape.schema import FEED_LINE_COLUMNS, FEED_LINE_SCHEMA
from ticktape.sources.dated_tables import names_in
from ticktape.sources.tables import read_table

CSV = "csv"
JSON = "json"
FEED_TABLES = {CSV: "csv_feed", JSON: "json_feed"}


def read_feed_lines(spark: SparkSession, root: str, feed: str,
                    dates: Iterable[_dt.date] | None = None) -> DataFrame:
    """Lines of one feed table (``csv`` or ``json``), optionally only some feed dates."""
    lines = read_table(spark, root, FEED_TABLES[feed]).select(*FEED_LINE_COLUMNS)
    if dates is not None:
        lines = lines.where(F.col("feed_dt").isin(sorted(set(dates))))
    return lines


def feed_file_dates(spark: SparkSession, root: str, feed: str) -> list[_dt.date]:
    """The feed dates that have a folder under ``root``, ascending."""
    return [_dt.date.fromisoformat(name) for name in names_in(spark, f"{root.rstrip('/')}/{feed}")]


def scan_feed_files(spark: SparkSession, root: str, feed: str, exchange: str | None = None,
                    dates: Iterable[_dt.date] | None = None) -> DataFrame:
    """One row per line of a feed's text files, with the columns of the feed line tables.

    Default are all exchanges and dates; dates without files have no rows. A line
    ends with a line feed, a carriage return or both; a byte-order mark at the very
    start of a file is dropped. ``line_no`` counts a file's lines from 1, also where
    the file is split over tasks: rows are numbered within each split, and a small
    table with one row for each split adds the lines before it. ``line_id`` is unique.
    """
    present = feed_file_dates(spark, root, feed)
    wanted = present if dates is None else sorted(set(dates) & set(present))
    paths = [f"{root.rstrip('/')}/{feed}/{d.isoformat()}" for d in wanted]
    if exchange is not None:
        paths = [f"{path}/{exchange}" for path in paths if exchange in names_in(spark, path)]
    if not paths:
        return spark.createDataFrame([], FEED_LINE_SCHEMA)
    raw = spark.read.option("recursiveFileLookup", "true").text(paths).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("value").alias("line"))
    splits = raw.groupBy("_path", "_start").agg(F.min("line_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_path", "_start", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    # Paths are URIs, in which a plus sign is itself.
    folders = F.transform(F.split("_path", "/"), lambda name: F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))))
    return raw.join(splits, ["_path", "_start"]).select(
        "line_id", F.element_at(folders, -3).cast("date").alias("feed_dt"), F.element_at(folders, -2).alias("exchange"),
        F.element_at(folders, -1).alias("file_name"), (F.col("line_id") + F.col("_shift")).alias("line_no"), "line")
