"""End-of-day load: the latest version of every record, stored by trade date.

Trades and quotes are corrected separately (a record's identity is its
rec_type and KEY). A load replaces whole trade dates, and only once their new
rows are complete (see ``sources.dated_tables``).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.operators.corrections import (join_latest_versions, latest_versions,
                                             superseded_versions, with_complete_key)
from ticktape.operators.quality import (correction_counts, duplicate_or_incomplete_keys,
                                        require_unique_keys)
from ticktape.schema import EVENT_COLUMNS, KEY, QUOTE, QUOTE_COLUMNS, TRADE, TRADE_COLUMNS
from ticktape.session import run_concurrently, run_dir
from ticktape.sources.dated_tables import publish_run, read_dated, replace_dates, write_run
from ticktape.sources.tables import read_landing, read_quotes, read_trades

TABLE_COLUMNS = {TRADE: TRADE_COLUMNS, QUOTE: QUOTE_COLUMNS}
REQUIRED = {TRADE: ["arrival_tm", "trade_pr"],
            QUOTE: ["arrival_tm", "bid_pr", "bid_size", "ask_pr", "ask_size"]}


def record_class(landing: DataFrame, rec_class: str) -> DataFrame:
    """Landing rows of one class; on a class-partitioned table this prunes directories."""
    return landing.where(F.col("partition") == rec_class)


def correct_records(landing: DataFrame, rec_class: str, per_rec_type: bool = True) -> DataFrame:
    """The latest version per rec_type (a null one included) and KEY of one class,
    in its table's columns."""
    rows = record_class(landing, rec_class)
    return latest_versions(rows, per_rec_type=per_rec_type).select(*TABLE_COLUMNS[rec_class])


def correct_trades(landing: DataFrame) -> DataFrame:
    return correct_records(landing, TRADE)


def correct_quotes(landing: DataFrame) -> DataFrame:
    return correct_records(landing, QUOTE)


def job_eod_load(landing: DataFrame, trades_path: str, quotes_path: str,
                 dates: Iterable[_dt.date] | None = None) -> None:
    """Landing table to the stored trade and quote tables.

    ``dates`` (default: all present) are the trade dates loaded; each is
    replaced as a whole, and one with no rows is emptied.
    """
    if dates is not None:
        dates = sorted(set(dates))
        landing = landing.where(F.col("trade_dt").isin(dates))
    run_concurrently(lambda: replace_dates(correct_trades(landing), trades_path, dates or ()),
                     lambda: replace_dates(correct_quotes(landing), quotes_path, dates or ()))


def eod_rows(spark: SparkSession, trades_path: str, quotes_path: str) -> DataFrame:
    """Both stored tables read back as one table of event columns."""
    return (read_dated(spark, trades_path).unionByName(read_dated(spark, quotes_path), allowMissingColumns=True)
             .select(*[c for c in EVENT_COLUMNS if c != "partition"]))


def eod_load(spark: SparkSession, root: str, dates: Iterable[_dt.date] | None = None) -> DataFrame:
    """Load the landing table of ``root`` into fresh stored tables and read them back."""
    out = run_dir(spark, "eod_load")
    job_eod_load(read_landing(spark, root), f"{out}/trades", f"{out}/quotes", dates)
    return eod_rows(spark, f"{out}/trades", f"{out}/quotes")


def incoming_versions(landing: DataFrame, rec_class: str) -> DataFrame:
    """Landing rows of a class with a complete key, as new versions for its table."""
    return (with_complete_key(record_class(landing, rec_class))
            .withColumn("rec_type", F.lit(rec_class))
            .select(*TABLE_COLUMNS[rec_class]))


def merge_into_table(spark: SparkSession, table_path: str, incoming: DataFrame, rec_class: str,
                     unique: set[str] | None = None) -> list:
    """Upsert ``incoming`` versions into the stored table at ``table_path`` by KEY.

    The whole table is checked for one row per key. Only the trade dates receiving
    rows are merged (latest arrival, then greatest prices and sizes) and rewritten.
    They replace the stored ones only once the check has passed. Returns the dates rewritten.
    ``unique`` names tables that passed the check earlier in the same job and were only
    merged into since; they aren't checked again, and this one is added.
    """
    cols = TABLE_COLUMNS[rec_class]
    dates = sorted(r.trade_dt for r in incoming.select("trade_dt").distinct().collect())
    if not dates:
        return []
    table = read_dated(spark, table_path).select(*cols)
    stored = table.where(F.col("trade_dt").isin(dates))
    merged = latest_versions(stored.unionByName(incoming.select(*cols)))
    unique = set() if unique is None else unique
    check = [] if table_path in unique else [lambda: require_unique_keys(table, table_path, REQUIRED[rec_class])]
    *_, run = run_concurrently(*check, lambda: write_run(merged, table_path))
    publish_run(merged, table_path, run)
    unique.add(table_path)
    return dates


def stage_stored_table(spark: SparkSession, table: DataFrame, path: str) -> str:
    """Write a stored table date-partitioned at ``path`` (a working copy to merge into)."""
    replace_dates(table, path)
    return path


def _merge_query(spark: SparkSession, root: str, rec_class: str) -> DataFrame:
    stored = read_trades(spark, root) if rec_class == TRADE else read_quotes(spark, root)
    path = stage_stored_table(spark, stored, f"{run_dir(spark, 'merge')}/table")
    merge_into_table(spark, path, incoming_versions(read_landing(spark, root), rec_class), rec_class)
    return read_dated(spark, path).select(*TABLE_COLUMNS[rec_class])


def merge_late_trade_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The landing trades of ``root`` upserted into a working copy of its stored trades."""
    return _merge_query(spark, root, TRADE)


def merge_late_quote_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The landing quotes of ``root`` upserted into a working copy of its stored quotes."""
    return _merge_query(spark, root, QUOTE)


def reload_dates(spark: SparkSession, table_path: str, landing: DataFrame, rec_class: str,
                 dates: Iterable[_dt.date]) -> None:
    """Replace whole dates of a stored table with the corrected landing rows of those dates.

    Stored rows of those dates are dropped, not compared; a date without
    landing rows ends up empty; other dates are not touched.
    """
    dates = sorted(set(dates))
    landing = landing.where(F.col("trade_dt").isin(dates))
    rows = correct_records(landing, rec_class, per_rec_type=False)
    replace_dates(rows.withColumn("rec_type", F.lit(rec_class)).select(*TABLE_COLUMNS[rec_class]), table_path, dates)


def reload_eod_dates(spark: SparkSession, root: str, dates: Iterable[_dt.date] | None = None) -> DataFrame:
    """Reload the dates of the landing trades (default) into a working copy of the stored trades."""
    landing = read_landing(spark, root)
    if dates is None:
        dates = [r.trade_dt for r in record_class(landing, TRADE).where(F.col("trade_dt").isNotNull())
                 .select("trade_dt").distinct().collect()]
    path = stage_stored_table(spark, read_trades(spark, root), f"{run_dir(spark, 'reload')}/trades")
    reload_dates(spark, path, landing, TRADE, dates)
    return read_dated(spark, path).select(*TRADE_COLUMNS)


def late_corrections(stored: DataFrame, landing: DataFrame, rec_class: str) -> DataFrame:
    """Stored records that landing rows of the same class correct, and whether they are replaced.

    Landing versions are reduced per KEY first (a partial aggregate), then
    joined to the stored rows of the dates they touch.
    """
    cols = TABLE_COLUMNS[rec_class]
    order = [c for c in ["arrival_tm", "trade_pr", "bid_pr", "bid_size", "ask_pr", "ask_size"] if c in cols]
    rank = F.struct(*[F.col(c) for c in order])
    versions = (record_class(landing, rec_class).where(F.col("arrival_tm").isNotNull())
                .groupBy(*KEY)
                .agg(F.count(F.lit(1)).alias("versions"),
                     F.max("arrival_tm").alias("latest_arrival_tm"),
                     F.max(rank).alias("_best")))
    kept = (stored.where(F.col("arrival_tm").isNotNull())
                  .groupBy(*KEY).agg(F.max(rank).alias("_stored")))
    return (versions.join(kept, KEY)
            .select(F.lit(rec_class).alias("rec_type"), *KEY,
                    F.col("_stored.arrival_tm").alias("stored_arrival_tm"),
                    "latest_arrival_tm", "versions",
                    (F.col("_best") > F.col("_stored")).alias("replaced")))


def late_correction_report(spark: SparkSession, root: str) -> DataFrame:
    """Late corrections of both stored tables of ``root`` by its landing table.

    Only the stored dates that landing rows touch are read.
    """
    landing = read_landing(spark, root)
    dates = [r.trade_dt for r in landing.where(F.col("partition").isin(TRADE, QUOTE))
             .where(F.col("trade_dt").isNotNull()).select("trade_dt").distinct().collect()]
    touched = F.col("trade_dt").isin(dates)
    return (late_corrections(read_trades(spark, root).where(touched), landing, TRADE)
            .unionByName(late_corrections(read_quotes(spark, root).where(touched), landing, QUOTE)))


def eod_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Keys held more than once, or incomplete, in either stored table of ``root``."""
    return (duplicate_or_incomplete_keys(read_trades(spark, root), "trades_eod", REQUIRED[TRADE])
            .unionByName(duplicate_or_incomplete_keys(read_quotes(spark, root), "quotes_eod", REQUIRED[QUOTE])))


def _landing_events(spark: SparkSession, root: str) -> DataFrame:
    landing = read_landing(spark, root)
    return landing.where(F.col("partition").isin(TRADE, QUOTE)).select(*[c for c in EVENT_COLUMNS])


def latest_version_ties(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows carrying their record's latest arrival time, ties and copies kept."""
    return join_latest_versions(_landing_events(spark, root), per_rec_type=True).select(*EVENT_COLUMNS)


def correct_quotes_narrow_key(spark: SparkSession, root: str) -> DataFrame:
    """Quote correction keyed by trade date, symbol and sequence number only."""
    quotes = record_class(read_landing(spark, root), QUOTE)
    narrow = ["trade_dt", "symbol", "event_seq_nb"]
    # Full ties (rows differing only in a missing rec_type) keep the row that has one.
    order = ["arrival_tm", "bid_pr", "bid_size", "ask_pr", "ask_size", "event_tm", "exchange", "rec_type"]
    return latest_versions(quotes, keys=narrow, order=order).select(*QUOTE_COLUMNS)


def superseded_records(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows the correction drops, written to an audit folder and read back."""
    dropped = superseded_versions(_landing_events(spark, root), per_rec_type=True)
    out = f"{run_dir(spark, 'audit')}/superseded"
    dropped.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select(*EVENT_COLUMNS)


def correction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per rec_type, trade date and exchange: rows arrived, records, superseded, re-sent, corrected."""
    events = with_complete_key(_landing_events(spark, root))
    return correction_counts(events, ["rec_type", "trade_dt", "exchange"])


def most_versioned_record(landing: DataFrame) -> tuple:
    """(trade_dt, symbol, event_seq_nb) with the most landing rows; the smallest on ties."""
    top = (landing.where(F.col("partition").isin(TRADE, QUOTE))
           .where(F.col("trade_dt").isNotNull() & F.col("symbol").isNotNull() & F.col("event_seq_nb").isNotNull())
           .groupBy("trade_dt", "symbol", "event_seq_nb").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), "trade_dt", "symbol", "event_seq_nb").limit(1).collect())
    return (top[0].trade_dt, top[0].symbol, top[0].event_seq_nb) if top else (None, None, None)


def record_versions(spark: SparkSession, root: str, trade_dt: _dt.date | None = None,
                    symbol: str | None = None, event_seq_nb: int | None = None) -> DataFrame:
    """Every landing row of class T or Q for a trade date, symbol and sequence number.

    What isn't given is taken from the record with the most versions received.
    """
    landing = read_landing(spark, root)
    given = {"trade_dt": trade_dt, "symbol": symbol, "event_seq_nb": event_seq_nb}
    if None in given.values():
        some = landing
        for column, value in given.items():
            some = some if value is None else some.where(F.col(column) == F.lit(value))
        trade_dt, symbol, event_seq_nb = most_versioned_record(some)
    return (landing.where(F.col("partition").isin(TRADE, QUOTE))
            .where((F.col("trade_dt") == F.lit(trade_dt)) & (F.col("symbol") == F.lit(symbol))
                   & (F.col("event_seq_nb") == F.lit(event_seq_nb)))
            .select(*EVENT_COLUMNS))
