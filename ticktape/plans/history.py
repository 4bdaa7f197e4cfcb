"""Every version that a record has had, and taking back what a faulty feed file brought."""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticktape.operators.corrections import with_complete_key
from ticktape.plans.eod import TABLE_COLUMNS
from ticktape.plans.ingest import job_ingest, parse_feeds
from ticktape.plans.ingest_sql import PARSED_FEEDS_SQL
from ticktape.plans.jobs import merge_landing, stage_both
from ticktape.schema import KEY, LANDING_SCHEMA, QUOTE, TRADE, VERSION_ORDER
from ticktape.session import materialize, run_concurrently, run_dir
from ticktape.sources.dated_tables import read_dated, replace_dates
from ticktape.sources.feeds import CSV, JSON, read_feed_lines
from ticktape.sources.tables import read_landing, read_quotes, read_trades

RECORD = ["rec_type", *KEY]
#: Prices and sizes, in the order that ranks versions of the same arrival.
VALUES = [c for c in VERSION_ORDER if c != "arrival_tm"]


class FeedFile(NamedTuple):
    """A file that an exchange sent; ``feed`` is ``csv`` or ``json``."""

    feed: str
    feed_dt: _dt.date
    exchange: str
    file_name: str


def stored_versions(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Stored trades and quotes as one table of versions."""
    return trades.withColumn("rec_type", F.lit(TRADE)).unionByName(
        quotes.withColumn("rec_type", F.lit(QUOTE)), allowMissingColumns=True).select(*RECORD, *VERSION_ORDER)


def landed_versions(landing: DataFrame) -> DataFrame:
    """Landed trades and quotes with a complete key as versions; a row's class decides which values it has."""
    kind = F.col("partition")
    own = [F.when(kind == (TRADE if c == "trade_pr" else QUOTE), F.col(c)).alias(c) for c in VALUES]
    return with_complete_key(landing.where(kind.isin(TRADE, QUOTE))).select(kind.alias("rec_type"), *KEY, "arrival_tm", *own)


def version_periods(versions: DataFrame) -> DataFrame:
    """Each record's versions, numbered by arrival, with the period in which each was the latest.

    Versions that arrived at the same moment count as one, that with the greatest
    prices and sizes. ``valid_to`` is null for a record's last version.
    """
    once = versions.groupBy(*RECORD, "arrival_tm").agg(F.max(F.struct(*VALUES)).alias("_values"))
    arrivals = Window.partitionBy(*RECORD).orderBy("arrival_tm")
    return once.select(*RECORD, F.row_number().over(arrivals).cast("long").alias("version_no"),
                       F.col("arrival_tm").alias("valid_from"), F.lead("arrival_tm").over(arrivals).alias("valid_to"), "_values.*")


def as_known_at(history: DataFrame, moment: _dt.datetime) -> DataFrame:
    """The records of :func:`version_periods` as they were known at ``moment``, one row each."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def record_history(spark: SparkSession, root: str) -> DataFrame:
    """The history of every record over the stored tables, the landing table and both feeds of ``root``."""
    # Written first: a filter on parsed columns would otherwise repeat their parsers for each condition.
    feeds = materialize(parse_feeds(read_feed_lines(spark, root, CSV), read_feed_lines(spark, root, JSON)), "feeds")
    return version_periods(stored_versions(read_trades(spark, root), read_quotes(spark, root))
                           .unionByName(landed_versions(read_landing(spark, root))).unionByName(landed_versions(feeds)))


def _is_from(file: FeedFile, feed: Column, exchange: Column) -> Column:
    return ((feed == file.feed) & (F.col("feed_dt") == F.lit(file.feed_dt)) & (exchange == file.exchange)
            & (F.col("file_name") == file.file_name))


def withdrawn_records(stored: DataFrame, csv_lines: DataFrame, json_lines: DataFrame, file: FeedFile) -> DataFrame:
    """What happens to each record when the lines of ``file`` no longer count.

    ``stored`` has the versions that came without a feed file. A record is
    ``restored`` to its best remaining version, or ``removed`` if it has none. Records
    whose best version also came another way stay as they are and give no row.
    Only versions of records that the file names are compared.
    """
    # Written first: a filter on parsed columns would otherwise repeat their parsers for each condition.
    lines = materialize(parse_feeds(csv_lines, json_lines, ["feed", "feed_dt", "exchange", "file_name"]), "feeds")
    from_file = _is_from(file, F.col("feed"), F.col("feed_exchange"))
    touched = landed_versions(lines.where(from_file)).select(*RECORD).distinct()
    # A load brings few dates, so that stored tables are read for these alone.
    dates = [r.trade_dt for r in touched.select("trade_dt").distinct().collect()]
    versions = (stored.unionByName(landed_versions(lines.where(~from_file))).withColumn("_stays", F.lit(True))
                .unionByName(landed_versions(lines.where(from_file)).withColumn("_stays", F.lit(False))))
    version = F.struct(*VERSION_ORDER)
    best = (versions.where(F.col("trade_dt").isin(dates)).join(touched, RECORD, "left_semi").groupBy(*RECORD)
            .agg(F.max(version).alias("_loaded"), F.max(F.when(F.col("_stays"), version)).alias("_left")))
    return best.where(~F.col("_loaded").eqNullSafe(F.col("_left"))).select(
        F.when(F.col("_left").isNull(), "removed").otherwise("restored").alias("action"), *RECORD, "_left.*")


def apply_withdrawal(spark: SparkSession, changes: DataFrame, table_path: str, rec_class: str) -> list[_dt.date]:
    """Bring the rows of :func:`withdrawn_records` into a stored table; only dates with changes are rewritten, and returned."""
    changes = changes.where(F.col("rec_type") == rec_class)
    dates = sorted(r.trade_dt for r in changes.select("trade_dt").distinct().collect())
    if dates:
        columns = TABLE_COLUMNS[rec_class]
        kept = read_dated(spark, table_path).where(F.col("trade_dt").isin(dates)).select(*columns).join(changes, KEY, "left_anti")
        replace_dates(kept.select(*columns).unionByName(changes.where("action = 'restored'").select(*columns)), table_path, dates)
    return dates


def job_withdraw_file(spark: SparkSession, stored: DataFrame, csv_lines: DataFrame, json_lines: DataFrame, file: FeedFile,
                      trades_path: str, quotes_path: str, changes_path: str) -> None:
    """Take ``file`` back from the stored tables and write what changed to ``changes_path``.

    The changes follow from the versions received and not from the tables, so that a
    run that was stopped anywhere can be repeated and ends with the same tables.
    """
    withdrawn_records(stored, csv_lines, json_lines, file).write.mode("overwrite").parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    run_concurrently(lambda: apply_withdrawal(spark, changes, trades_path, TRADE),
                     lambda: apply_withdrawal(spark, changes, quotes_path, QUOTE))


def first_file(csv_lines: DataFrame, json_lines: DataFrame) -> FeedFile | None:
    """The least file name present, by feed, date and exchange; None without lines."""
    names = [lines.select(F.struct(F.lit(feed).alias("feed"), "feed_dt", "exchange", "file_name").alias("file"))
             for feed, lines in ((CSV, csv_lines), (JSON, json_lines))]
    least = names[0].union(names[1]).agg(F.min("file")).first()[0]
    return FeedFile(*least) if least else None


def load_feeds(spark: SparkSession, root: str, out: str) -> list[str]:
    """Working copies of both stored tables of ``root`` with its feeds merged into them."""
    job_ingest(read_feed_lines(spark, root, CSV), read_feed_lines(spark, root, JSON), f"{out}/landing")
    paths = stage_both(spark, root, out)
    merge_landing(spark, spark.read.schema(LANDING_SCHEMA).parquet(f"{out}/landing"), *paths)
    return paths


def withdraw_feed_file(spark: SparkSession, root: str, file: FeedFile | None = None) -> DataFrame:
    """Load the feeds of ``root`` into working copies of its stored tables, then take one file back (default: the first)."""
    out = run_dir(spark, "withdraw")
    csv_lines, json_lines = read_feed_lines(spark, root, CSV), read_feed_lines(spark, root, JSON)
    file = file or first_file(csv_lines, json_lines) or FeedFile(CSV, _dt.date(1970, 1, 1), "", "")
    trades_path, quotes_path = load_feeds(spark, root, out)
    job_withdraw_file(spark, stored_versions(read_trades(spark, root), read_quotes(spark, root)), csv_lines, json_lines, file,
                      trades_path, quotes_path, f"{out}/changes")
    return spark.read.parquet(f"{out}/changes")


_KEYS, _ORDER = ", ".join(RECORD), ", ".join(f"{c} DESC NULLS LAST" for c in VERSION_ORDER)
_STORED = f"""
  SELECT 'T' AS rec_type, {", ".join(KEY)}, arrival_tm, trade_pr, NULL AS bid_pr, NULL AS bid_size, NULL AS ask_pr, NULL AS ask_size,
         NULL AS file FROM trades_eod
  UNION ALL SELECT 'Q', {", ".join(KEY)}, arrival_tm, NULL, bid_pr, bid_size, ask_pr, ask_size, NULL FROM quotes_eod"""


def _landed(table: str, file: str = "NULL") -> str:
    values = ", ".join(f"CASE WHEN partition = '{TRADE if c == 'trade_pr' else QUOTE}' THEN {c} END" for c in VALUES)
    complete = " AND ".join(f"{c} IS NOT NULL" for c in [*KEY, "arrival_tm"])
    return f"SELECT partition, {', '.join(KEY)}, arrival_tm, {values}, {file} FROM {table} WHERE partition IN ('T', 'Q') AND {complete}"


# DuckDB statement of the expected result.
RECORD_HISTORY_SQL = f"""
WITH versions AS ({_STORED} UNION ALL {_landed("landing_events")} UNION ALL {_landed(f"({PARSED_FEEDS_SQL})")}),
once AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY {_KEYS}, arrival_tm ORDER BY {_ORDER}) = 1)
SELECT {_KEYS}, row_number() OVER w AS version_no, arrival_tm AS valid_from, lead(arrival_tm) OVER w AS valid_to, {", ".join(VALUES)}
FROM once WINDOW w AS (PARTITION BY {_KEYS} ORDER BY arrival_tm)
"""

# DuckDB statement of the expected result: both merges in full, compared record by record.
WITHDRAW_FEED_FILE_SQL = f"""
WITH versions AS ({_STORED} UNION ALL {_landed(f"({PARSED_FEEDS_SQL})", "(feed, feed_dt, feed_exchange, file_name)")}),
gone AS (SELECT min((feed, feed_dt, feed_exchange, file_name)) AS name FROM ({PARSED_FEEDS_SQL})),
loaded AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY {_KEYS} ORDER BY {_ORDER}) = 1),
remaining AS (SELECT * FROM versions WHERE file IS NULL OR file <> (SELECT name FROM gone)
              QUALIFY row_number() OVER (PARTITION BY {_KEYS} ORDER BY {_ORDER}) = 1)
SELECT CASE WHEN r.arrival_tm IS NULL THEN 'removed' ELSE 'restored' END AS action, {", ".join(f"l.{c}" for c in RECORD)},
       {", ".join(f"r.{c}" for c in VERSION_ORDER)}
FROM loaded l LEFT JOIN remaining r USING ({_KEYS})
WHERE {" OR ".join(f"l.{c} IS DISTINCT FROM r.{c}" for c in VERSION_ORDER)}
"""
