"""Whole runs: raw feeds to report, and the report refresh after late corrections.

Each run writes only to folders it is given (or fresh folders of the shared
area) and is safe to rerun: ingest replaces the landing table, merges keep
the best version per key, and reports replace whole dates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.operators.calendar import calendar_of
from ticktape.plans.eod import incoming_versions, merge_into_table, stage_stored_table
from ticktape.plans.ingest import job_ingest
from ticktape.plans.ingest_sql import PARSED_FEEDS_SQL
from ticktape.plans.report import build_quote_report, quote_report_sql
from ticktape.schema import KEY, LANDING_SCHEMA, QUOTE, REPORT_COLUMNS, TRADE
from ticktape.session import run_concurrently, run_dir
from ticktape.sources.feeds import CSV, JSON, feed_file_dates, read_feed_lines, scan_feed_files
from ticktape.sources.dated_tables import read_dated, replace_dates, stored_dates
from ticktape.sources.storage import write_report
from ticktape.sources.tables import read_landing, read_quotes, read_trades

_T_COLS = "trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr"
_Q_COLS = "trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size"

# DuckDB statement of the expected result: the report over stored rows merged with the good feed lines.
END_TO_END_REPORT_SQL = quote_report_sql(
    trades=f"""(SELECT {_T_COLS} FROM trades_eod UNION ALL
               SELECT {_T_COLS} FROM ({PARSED_FEEDS_SQL}) WHERE partition = 'T')""",
    quotes=f"""(SELECT {_Q_COLS} FROM quotes_eod UNION ALL
               SELECT {_Q_COLS} FROM ({PARSED_FEEDS_SQL}) WHERE partition = 'Q')""")

_MERGED_T = f"""(SELECT {_T_COLS} FROM trades_eod UNION ALL
    SELECT {_T_COLS} FROM landing_events WHERE partition = 'T' AND trade_dt IS NOT NULL
      AND symbol IS NOT NULL AND exchange IS NOT NULL AND event_tm IS NOT NULL
      AND event_seq_nb IS NOT NULL AND arrival_tm IS NOT NULL)"""
_MERGED_Q = f"""(SELECT {_Q_COLS} FROM quotes_eod UNION ALL
    SELECT {_Q_COLS} FROM landing_events WHERE partition = 'Q' AND trade_dt IS NOT NULL
      AND symbol IS NOT NULL AND exchange IS NOT NULL AND event_tm IS NOT NULL
      AND event_seq_nb IS NOT NULL AND arrival_tm IS NOT NULL)"""

# DuckDB statement of the expected result: the report over merged tables, restricted to the corrected
# dates and the trading day after each.
REFRESH_REPORT_AFTER_CORRECTIONS_SQL = f"""
WITH touched AS (
  SELECT DISTINCT trade_dt FROM landing_events
  WHERE partition IN ('T', 'Q') AND trade_dt IS NOT NULL AND symbol IS NOT NULL
    AND exchange IS NOT NULL AND event_tm IS NOT NULL AND event_seq_nb IS NOT NULL),
days AS (SELECT trade_dt, lag(trade_dt) OVER (ORDER BY trade_dt) AS prior_dt
         FROM (SELECT trade_dt FROM {_MERGED_T} WHERE trade_dt IS NOT NULL
               UNION SELECT trade_dt FROM {_MERGED_Q} WHERE trade_dt IS NOT NULL)),
affected AS (SELECT trade_dt FROM touched
             UNION SELECT trade_dt FROM days WHERE prior_dt IN (SELECT trade_dt FROM touched))
SELECT * FROM ({quote_report_sql(_MERGED_T, _MERGED_Q)})
WHERE trade_dt IN (SELECT trade_dt FROM affected)
"""


def stage_both(spark: SparkSession, root: str, out: str) -> list[str]:
    """Working copies of both stored tables of ``root``, written side by side."""
    return run_concurrently(
        lambda: stage_stored_table(spark, read_trades(spark, root), f"{out}/trades"),
        lambda: stage_stored_table(spark, read_quotes(spark, root), f"{out}/quotes"))


def merge_landing(spark: SparkSession, landing: DataFrame, trades_path: str, quotes_path: str,
                  unique: set[str] | None = None) -> tuple[bool, bool]:
    """Upsert the landing trades and quotes into the stored tables.

    Returns whether each table is known to have one row for each key: it was checked as a
    whole when it received rows, now or earlier in the same job (see ``merge_into_table`` for ``unique``).
    """
    unique = set() if unique is None else unique
    run_concurrently(
        lambda: merge_into_table(spark, trades_path, incoming_versions(landing, TRADE), TRADE, unique),
        lambda: merge_into_table(spark, quotes_path, incoming_versions(landing, QUOTE), QUOTE, unique))
    return trades_path in unique, quotes_path in unique


def affected_dates(landing: DataFrame, calendar: DataFrame) -> list[_dt.date]:
    """Dates of landing records with a complete key, plus the next trading day after each.

    Only dates reach the driver: a few per load.
    """
    touched = {r.trade_dt for r in landing.where(F.col("partition").isin(TRADE, QUOTE))
               .where(F.col(KEY[0]).isNotNull() & F.col("symbol").isNotNull() & F.col("exchange").isNotNull()
                      & F.col("event_tm").isNotNull() & F.col("event_seq_nb").isNotNull())
               .select("trade_dt").distinct().collect()}
    after = calendar.where(F.col("prior_dt").isin(sorted(touched)))
    return sorted(touched | {r.trade_dt for r in after.select("trade_dt").collect()})


def job_refresh_report(spark: SparkSession, landing: DataFrame, trades_path: str, quotes_path: str,
                       report_path: str, unique: set[str] | None = None, **marks: Column) -> list[_dt.date]:
    """Merge late corrections into the stored tables, then rewrite the report dates they change.

    ``unique``: see ``merge_into_table``.
    ``marks`` are further columns of the rewritten rows, for a report that has them.
    """
    corrected = merge_landing(spark, landing, trades_path, quotes_path, unique)
    trades, quotes = read_dated(spark, trades_path), read_dated(spark, quotes_path)
    calendar = calendar_of(spark, stored_dates(spark, trades_path) | stored_dates(spark, quotes_path))
    dates = affected_dates(landing, calendar)
    report = build_quote_report(trades, quotes, dates=dates, calendar=calendar, corrected=corrected)
    replace_dates(report.withColumns(marks) if marks else report, report_path, dates)
    return dates


def job_start_report(spark: SparkSession, trades_path: str, quotes_path: str, report_path: str) -> None:
    """Fill a lasting report from the stored tables; ``run_dt`` is null until a daily run replaces a date."""
    calendar = calendar_of(spark, stored_dates(spark, trades_path) | stored_dates(spark, quotes_path))
    report = build_quote_report(read_dated(spark, trades_path), read_dated(spark, quotes_path), calendar=calendar)
    replace_dates(report.withColumn("run_dt", F.lit(None).cast("date")), report_path)


def job_daily_run(spark: SparkSession, files: str, feed_dt: _dt.date, trades_path: str, quotes_path: str,
                  report_path: str, work: str, unique: set[str] | None = None) -> list[_dt.date]:
    """One day's operation: its feed files are ingested, merged into the stored tables and brought into the report.

    ``files`` has the feeds' text files (see ``sources.feeds``). Bad lines end up in
    ``work/quarantine`` with their file and line number. Only the report dates that
    the day's records change are replaced; they get ``run_dt``. A run that was
    stopped anywhere can be repeated: every step replaces what the same step of the
    stopped run left, and merging the same records again changes nothing. ``unique``:
    see ``merge_into_table``.
    """
    csv, json = (scan_feed_files(spark, files, feed, dates=[feed_dt]) for feed in (CSV, JSON))
    job_ingest(csv, json, f"{work}/landing", f"{work}/quarantine")
    landing = spark.read.schema(LANDING_SCHEMA).parquet(f"{work}/landing")
    return job_refresh_report(spark, landing, trades_path, quotes_path, report_path, unique, run_dt=F.lit(feed_dt))


def run_days(spark: SparkSession, files: str, trades_path: str, quotes_path: str, report_path: str, work: str) -> None:
    """A daily run for every feed date that has files, in order; the stored tables are checked as a whole once."""
    unique: set[str] = set()
    for feed_dt in sorted({*feed_file_dates(spark, files, CSV), *feed_file_dates(spark, files, JSON)}):
        job_daily_run(spark, files, feed_dt, trades_path, quotes_path, report_path, f"{work}/{feed_dt.isoformat()}", unique)


def refresh_report_after_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The refresh over working copies of the stored tables of ``root``."""
    out = run_dir(spark, "refresh")
    trades_path, quotes_path = stage_both(spark, root, out)
    job_refresh_report(spark, read_landing(spark, root), trades_path, quotes_path, f"{out}/report")
    return read_dated(spark, f"{out}/report").select(*REPORT_COLUMNS)


def job_end_to_end(spark: SparkSession, csv_lines: DataFrame, json_lines: DataFrame,
                   trades_path: str, quotes_path: str, work: str, report_path: str) -> None:
    """Raw feed lines to report: ingest (bad lines quarantined), merge into the
    stored tables, then the full report written unpartitioned."""
    landing_path = f"{work}/landing"
    job_ingest(csv_lines, json_lines, landing_path, f"{work}/quarantine")
    corrected = merge_landing(spark, spark.read.schema(LANDING_SCHEMA).parquet(landing_path), trades_path, quotes_path)
    calendar = calendar_of(spark, stored_dates(spark, trades_path) | stored_dates(spark, quotes_path))
    report = build_quote_report(read_dated(spark, trades_path), read_dated(spark, quotes_path), calendar=calendar, corrected=corrected)
    write_report(report, report_path, mode="overwrite")


def end_to_end_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole run over the feed lines and working copies of the stored tables of ``root``."""
    out = run_dir(spark, "end_to_end")
    trades_path, quotes_path = stage_both(spark, root, out)
    job_end_to_end(spark, read_feed_lines(spark, root, CSV), read_feed_lines(spark, root, JSON),
                   trades_path, quotes_path, out, f"{out}/report")
    return spark.read.parquet(f"{out}/report").select(*REPORT_COLUMNS)


