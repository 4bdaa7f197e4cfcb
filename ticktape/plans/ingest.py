"""Ingest: raw feed lines to the landing table, with bad lines set aside.

Both feeds are parsed with native column expressions (no Python on the
executors), unioned without a shuffle, and written partitioned by record
class T, Q or B. One line gives exactly one row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.functions.parsing import parse_csv_lines, parse_json_lines
from ticktape.schema import BAD, EVENT_COLUMNS, FEED_LINE_COLUMNS, LANDING_SCHEMA, QUOTE, TRADE
from ticktape.session import run_dir
from ticktape.sources.feeds import CSV, JSON, read_feed_lines
from ticktape.sources.storage import write_by_record_class

LANDING_COLUMNS = [*EVENT_COLUMNS, "partition"]
BAD_LINE_SCHEMA = ("bad_line struct<feed string, line_id long, feed_dt date, exchange string, file_name string, "
                   "line_no long, line string>, partition string")


def ingest_csv(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """CSV feed lines to landing rows; ``keep`` carries line columns along."""
    return parse_csv_lines(lines, keep)


def ingest_json(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """JSON feed lines to landing rows; ``keep`` carries line columns along."""
    return parse_json_lines(lines, keep)


def union_feeds(*events: DataFrame) -> DataFrame:
    """Concatenate parsed feeds by column name, keeping duplicates (no shuffle)."""
    out = events[0]
    for e in events[1:]:
        out = out.unionByName(e)
    return out


def parse_feeds(csv_lines: DataFrame, json_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Both feeds parsed into landing rows, with a ``feed`` column when kept.

    The feed's own ``exchange`` column is kept as ``feed_exchange``.
    """
    def prep(lines: DataFrame, feed: str) -> DataFrame:
        return lines.withColumn("feed", F.lit(feed)).withColumnRenamed("exchange", "feed_exchange")

    keep = ["feed_exchange" if k == "exchange" else k for k in keep]
    return union_feeds(ingest_csv(prep(csv_lines, CSV), keep), ingest_json(prep(json_lines, JSON), keep))


def job_ingest(csv_lines: DataFrame, json_lines: DataFrame, landing_path: str,
               quarantine_path: str | None = None) -> None:
    """Write the landing table (replacing it) and, optionally, the bad lines.

    Lines are parsed once. For a quarantine, the landing table gets the column
    ``bad_line`` with a bad record's text and file position; it is null in good ones.
    """
    if quarantine_path is None:
        write_by_record_class(parse_feeds(csv_lines, json_lines), landing_path)
        return
    write_by_record_class(with_bad_lines(parse_feeds(csv_lines, json_lines, ["feed", *FEED_LINE_COLUMNS])), landing_path)
    landing = csv_lines.sparkSession.read.schema(BAD_LINE_SCHEMA).parquet(landing_path)
    quarantine_bad_records(landing).write.mode("overwrite").partitionBy("feed").parquet(quarantine_path)


def with_bad_lines(parsed: DataFrame) -> DataFrame:
    """Landing rows of feeds parsed with all line columns; bad ones hold their line in ``bad_line``."""
    line = F.struct("feed", "line_id", "feed_dt", F.col("feed_exchange").alias("exchange"), "file_name", "line_no", "line")
    return parsed.select(*LANDING_COLUMNS, F.when(F.col("partition") == BAD, line).alias("bad_line"))


def quarantine_bad_records(landing: DataFrame) -> DataFrame:
    """The bad lines of a landing table with their raw text and file position; only their class is read."""
    return landing.where(F.col("partition") == BAD).select("bad_line.*")


def ingest_feeds(spark: SparkSession, root: str, dates: Iterable[_dt.date] | None = None) -> DataFrame:
    """Parse both feed tables of ``root`` into a fresh landing table and read it back."""
    landing = f"{run_dir(spark, 'ingest')}/landing"
    job_ingest(read_feed_lines(spark, root, CSV, dates), read_feed_lines(spark, root, JSON, dates), landing)
    return spark.read.schema(LANDING_SCHEMA).parquet(landing).select(*LANDING_COLUMNS)


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every unparseable feed line, written to a quarantine folder beside the landing table."""
    out = run_dir(spark, "ingest")
    job_ingest(read_feed_lines(spark, root, CSV), read_feed_lines(spark, root, JSON),
               f"{out}/landing", f"{out}/quarantine")
    schema = "line_id long, feed_dt date, exchange string, file_name string, line_no long, line string, feed string"
    return (spark.read.schema(schema).parquet(f"{out}/quarantine")
            .select("feed", "line_id", "feed_dt", "exchange", "file_name", "line_no", "line"))


def ingest_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed file: lines, and how many parsed as trades, quotes or bad."""
    parsed = parse_feeds(read_feed_lines(spark, root, CSV), read_feed_lines(spark, root, JSON),
                         ["feed", "feed_dt", "file_name"])
    cls = F.col("partition")
    return (parsed.groupBy("feed", "feed_dt", "file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(cls == TRADE, 1)).alias("trades"),
                 F.count(F.when(cls == QUOTE, 1)).alias("quotes"),
                 F.count(F.when(cls == BAD, 1)).alias("bad")))


def duplicate_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line texts occurring more than once in a feed, with their count and first line id.

    A partial aggregate: copies of a text are combined in each task before the
    shuffle, so a text re-sent very often costs no more than one sent twice.
    """
    lines = union_feeds(read_feed_lines(spark, root, CSV).withColumn("feed", F.lit(CSV)),
                        read_feed_lines(spark, root, JSON).withColumn("feed", F.lit(JSON)))
    return (lines.groupBy("feed", "line")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"))
            .where(F.col("copies") > 1))
