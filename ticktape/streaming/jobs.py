"""Streaming jobs: feed ingest, record correction, moving averages, latest
quotes and the quote report, each resumable from its checkpoint."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ticktape.operators.calendar import calendar_of
from ticktape.operators.corrections import latest_versions, with_complete_key
from ticktape.plans.ingest import LANDING_COLUMNS, parse_feeds
from ticktape.plans.ingest_sql import PARSED_FEEDS_SQL
from ticktape.plans.report import build_quote_report, moving_averages
from ticktape.schema import (EVENT_COLUMNS, FEED_LINE_SCHEMA, KEY, LANDING_SCHEMA, MOVING_AVG_COLUMNS, QUOTE,
                             QUOTE_COLUMNS, REPORT_COLUMNS, TRADE, TRADE_COLUMNS, TRADE_SCHEMA)
from ticktape.session import materialize, run_concurrently, run_dir
from ticktape.sources.feeds import FEED_TABLES
from ticktape.sources.dated_tables import add_rows, read_dated, stored_dates, table_exists, written_once
from ticktape.sources.tables import table_path
from ticktape.streaming.sources import parquet_stream, table_stream


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# DuckDB statement of the latest quote per symbol and exchange, over quotes_eod.
LATEST_QUOTE_SQL = """
SELECT symbol, exchange, trade_dt, event_tm, event_seq_nb, bid_pr, bid_size, ask_pr, ask_size
FROM quotes_eod WHERE event_tm IS NOT NULL AND event_seq_nb IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, exchange ORDER BY event_tm DESC, event_seq_nb DESC) = 1
"""

# DuckDB statement of the streamed landing table: every feed line with its feed and id.
STREAM_INGEST_FEEDS_SQL = f"""
SELECT feed, line_id, trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
       trade_pr, bid_pr, bid_size, ask_pr, ask_size, partition
FROM ({PARSED_FEEDS_SQL})
"""


# ---------------------------------------------------------------- ingest

def start_ingest(csv_lines: DataFrame, json_lines: DataFrame, landing_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Parse both feed line streams and append to the landing table, partitioned by class.

    A line is known by its ``feed`` and ``line_id``.
    The file sink and the checkpoint together write every line exactly once,
    across stops and restarts.
    """
    parsed = parse_feeds(csv_lines, json_lines, keep=["feed", "line_id"]).select("feed", "line_id", *LANDING_COLUMNS)
    writer = (parsed.writeStream.format("parquet").partitionBy("partition")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(landing_path)


def stream_ingest_feeds(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest both feed tables of ``root`` as streams into a fresh landing table and read it back."""
    out = run_dir(spark, "stream_ingest")
    csv = parquet_stream(spark, table_path(root, FEED_TABLES["csv"]), FEED_LINE_SCHEMA, max_files_per_trigger)
    js = parquet_stream(spark, table_path(root, FEED_TABLES["json"]), FEED_LINE_SCHEMA, max_files_per_trigger)
    _run(start_ingest(csv, js, f"{out}/landing", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/landing").select("feed", "line_id", *LANDING_COLUMNS)


# ---------------------------------------------------------------- tables that batches add to

def add_versions(path: str, batch: DataFrame, columns: Sequence[str], per_rec_type: bool = False) -> list[_dt.date]:
    """Add a batch of record versions to the dated table at ``path``; returns the batch's dates.

    What is written follows the batch's size. Versions of one record may lie in
    several batches, so readers take :func:`latest_versions`. A batch that is
    repeated after a stop changes nothing for them.
    """
    return add_rows(latest_versions(batch.select(*columns), per_rec_type=per_rec_type), path)


def latest_results(results: DataFrame) -> DataFrame:
    """Of the results for one record, those of the latest batch (``batch_id``)."""
    newest = Window.partitionBy(*KEY).orderBy(F.col("batch_id").desc())
    return results.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n")


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """The latest results in the dated table at ``path``; where no date has those of two batches, that is all of them."""
    results = read_dated(spark, path)
    return results if written_once(spark, path) else latest_results(results)


def add_results(path: str, results: DataFrame, batch_id: int) -> None:
    """Add rows that a batch computed anew to the dated table at ``path``, over earlier ones of the same records."""
    add_rows(results.withColumn("batch_id", F.lit(batch_id).cast("long")), path)


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_versions_handler(trades_path: str, quotes_path: str) -> Callable[[DataFrame, int], None]:
    """The micro-batch step: add a batch of landing rows to both stored tables."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        events = materialize(batch.where(F.col("partition").isin(TRADE, QUOTE)), "landing-batch")
        run_concurrently(
            lambda: add_versions(trades_path, events.where(F.col("partition") == TRADE), TRADE_COLUMNS, True),
            lambda: add_versions(quotes_path, events.where(F.col("partition") == QUOTE), QUOTE_COLUMNS, True))

    return handle


def start_latest_versions(landing: DataFrame, trades_path: str, quotes_path: str,
                          checkpoint: str, handler: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Keep the stored trade and quote tables current from a landing table stream."""
    return start_batches(landing, handler or latest_versions_handler(trades_path, quotes_path), checkpoint)


def stream_latest_versions(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing table of ``root`` streamed into fresh stored tables, read back as one table."""
    out = run_dir(spark, "stream_latest")
    landing = parquet_stream(spark, table_path(root, "landing_events"), LANDING_SCHEMA, max_files_per_trigger)
    _run(start_latest_versions(landing, f"{out}/trades", f"{out}/quotes", f"{out}/checkpoint"))
    return _both_tables(spark, f"{out}/trades", f"{out}/quotes")


def _both_tables(spark: SparkSession, trades_path: str, quotes_path: str) -> DataFrame:
    """The latest versions in both stored tables."""
    rows = spark.createDataFrame([], StructType([LANDING_SCHEMA[c] for c in EVENT_COLUMNS]))
    for path in (trades_path, quotes_path):
        if table_exists(spark, path):
            rows = rows.unionByName(latest_versions(read_dated(spark, path), per_rec_type=True), allowMissingColumns=True)
    return rows.select(*EVENT_COLUMNS)


# ---------------------------------------------------------------- moving averages

def start_moving_avg(trades: DataFrame, state_path: str, output_path: str, checkpoint: str,
                     window: str = "30 minutes") -> StreamingQuery:
    """Keep 30-minute moving averages current while trades stream in.

    A trade changes the averages of its symbol from its own time to the end of
    the window after it. Of each symbol-day, only that stretch is computed anew
    and added to the output, so that the work follows the batch; a late trade
    updates every average it belongs to. Readers take :func:`read_results`.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, span = batch.sparkSession, F.expr(f"interval {window}")
        rows = materialize(with_complete_key(batch).select(*TRADE_COLUMNS), "trade-batch")
        dates = add_versions(state_path, rows, TRADE_COLUMNS)
        if not dates:
            return
        reach = rows.groupBy("trade_dt", "symbol").agg(F.min("event_tm").alias("_from"), (F.max("event_tm") + span).alias("_to"))
        near = (read_dated(spark, state_path).where(F.col("trade_dt").isin(dates)).join(reach, ["trade_dt", "symbol"])
                .where((F.col("event_tm") >= F.col("_from") - span) & (F.col("event_tm") <= F.col("_to"))))
        fresh = (moving_averages(near, window).join(reach, ["trade_dt", "symbol"])
                 .where(F.col("event_tm").between(F.col("_from"), F.col("_to"))))
        add_results(output_path, fresh.select(*MOVING_AVG_COLUMNS), batch_id)

    return start_batches(trades, handle, checkpoint)


def stream_moving_avg(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored trades of ``root`` streamed through the moving-average job, read back."""
    out = run_dir(spark, "stream_moving_avg")
    trades = table_stream(spark, root, "trades_eod", max_files_per_trigger)
    _run(start_moving_avg(trades, f"{out}/trades", f"{out}/moving_avg", f"{out}/checkpoint"))
    return read_results(spark, f"{out}/moving_avg").select(*MOVING_AVG_COLUMNS)


# ---------------------------------------------------------------- latest quote

LATEST_QUOTE_COLUMNS = ["symbol", "exchange", "trade_dt", "event_tm", "event_seq_nb",
                        "bid_pr", "bid_size", "ask_pr", "ask_size"]


def latest_quote_aggregate(quotes: DataFrame) -> DataFrame:
    """Per symbol and exchange, the quote with the greatest (event_tm, event_seq_nb).

    A streaming aggregate whose state is one row per symbol and exchange.
    """
    latest = F.max(F.struct("event_tm", "event_seq_nb", "trade_dt", "bid_pr", "bid_size", "ask_pr", "ask_size"))
    return (quotes.where(F.col("event_tm").isNotNull() & F.col("event_seq_nb").isNotNull())
                  .groupBy("symbol", "exchange").agg(latest.alias("_q"))
                  .select("symbol", "exchange", *[F.col(f"_q.{c}").alias(c) for c in LATEST_QUOTE_COLUMNS[2:]]))


def start_latest_quote(quotes: DataFrame, output_path: str, checkpoint: str) -> StreamingQuery:
    """Maintain the current quote of every symbol and exchange; each batch replaces the output."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    agg = latest_quote_aggregate(quotes)
    return (agg.writeStream.outputMode("complete").foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_latest_quote(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored quotes of ``root`` streamed through the latest-quote job, read back."""
    out = run_dir(spark, "stream_latest_quote")
    quotes = table_stream(spark, root, "quotes_eod", max_files_per_trigger)
    _run(start_latest_quote(quotes, f"{out}/latest", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/latest").select(*LATEST_QUOTE_COLUMNS)


# ---------------------------------------------------------------- quote report

def trade_stretches(new_trades: DataFrame, window: str = "30 minutes") -> DataFrame:
    """The stretches of each symbol's day in which new trades change moving averages.

    Each runs from a new trade at ``_from`` to one window after the last new trade that
    follows within a window of another, ``_to``. Longer breaks part them, so that a day
    has no more stretches than windows.
    """
    span, day = F.expr(f"interval {window}"), Window.partitionBy("trade_dt", "symbol").orderBy("event_tm")
    times = with_complete_key(new_trades).select("trade_dt", "symbol", "event_tm").distinct()
    after_break = F.coalesce(F.col("event_tm") > F.lag("event_tm").over(day) + span, F.lit(True))
    return (times.withColumn("_break", after_break.cast("int")).withColumn("_stretch", F.sum("_break").over(day))
                 .groupBy("trade_dt", "symbol", "_stretch")
                 .agg(F.min("event_tm").alias("_from"), (F.max("event_tm") + span).alias("_to")).drop("_stretch"))


def reached_quotes(quotes: DataFrame, trades: DataFrame, new_quotes: DataFrame, new_trades: DataFrame,
                   calendar: DataFrame, window: str = "30 minutes") -> DataFrame:
    """The stored ``quotes`` whose report rows new quotes and trades can change, all versions of each.

    ``trades`` holds the stored trades, the new ones included. A quote is reached if

    * it is new itself;
    * its latest trade lies in one of the :func:`trade_stretches`: it then comes after the
      stretch begins, and before the first trade beyond the stretch;
    * the last trade of its symbol and exchange on the prior trading day lies in one, since
      that trade's average is the close that prices are compared with.
    """
    stretches = materialize(trade_stretches(new_trades, window), "stretches")
    beyond = F.min(F.when(F.col("event_tm") > F.col("_to"), F.col("event_tm"))).alias("_next")
    ends = materialize(trades.join(stretches, ["trade_dt", "symbol"]).groupBy("trade_dt", "symbol", "exchange", "_from", "_to")
                       .agg(beyond, F.max("event_tm").alias("_last")), "stretch-ends")
    spans = (ends.groupBy("trade_dt", "symbol", "_from").agg(F.min("_next").alias("_next"))
                 .groupBy("trade_dt", "symbol").agg(F.collect_list(F.struct("_from", "_next")).alias("_spans")))
    closes = (ends.where(F.col("_last").between(F.col("_from"), F.col("_to")))
                  .select(F.col("trade_dt").alias("prior_dt"), "symbol", "exchange").distinct()
                  .join(calendar, "prior_dt").select("trade_dt", "symbol", "exchange", F.lit(True).alias("_new_close")))
    own = with_complete_key(new_quotes).select(*KEY).distinct().withColumn("_new", F.lit(True))
    at = F.col("event_tm")
    in_span = F.exists("_spans", lambda s: (at >= s["_from"]) & (s["_next"].isNull() | (at < s["_next"])))
    return (quotes.join(own, KEY, "left").join(closes, ["trade_dt", "symbol", "exchange"], "left")
                  .join(spans, ["trade_dt", "symbol"], "left")
                  .where(F.col("_new") | F.col("_new_close") | in_span).select(quotes.columns))


def start_quote_report(events: DataFrame, trades_path: str, quotes_path: str, report_path: str,
                       checkpoint: str) -> StreamingQuery:
    """Emit report rows as trades and quotes stream in.

    ``events`` carries trade and quote rows in the landing layout. Each batch
    is added to the stored tables. Then the rows of :func:`reached_quotes` are
    computed anew from the trades of their symbols and added to the report, so that
    it grows with what a batch changes. A trading day that the report has no row of
    yet becomes the prior day of the next one, whose rows are all computed anew.
    Readers take :func:`read_results`.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = materialize(batch, "report-batch")
        new_trades, new_quotes = (rows.where(F.col("rec_type") == kind) for kind in (TRADE, QUOTE))
        t_dates, q_dates = run_concurrently(
            lambda: add_versions(trades_path, new_trades, TRADE_COLUMNS),
            lambda: add_versions(quotes_path, new_quotes, QUOTE_COLUMNS))
        touched = set(t_dates) | set(q_dates)
        if not touched or not table_exists(spark, quotes_path):
            return
        trades = (read_dated(spark, trades_path) if table_exists(spark, trades_path)
                  else spark.createDataFrame([], TRADE_SCHEMA))
        days = sorted(stored_dates(spark, trades_path) | stored_dates(spark, quotes_path))
        following = {prior: day for prior, day in zip(days, days[1:])}
        dates = sorted(touched | {following[day] for day in touched if day in following})
        whole = {following[day] for day in touched - stored_dates(spark, report_path) if day in following}
        calendar = calendar_of(spark, days)
        quotes = read_dated(spark, quotes_path).where(F.col("trade_dt").isin(dates))
        reached = reached_quotes(quotes.where(~F.col("trade_dt").isin(whole)), trades.where(F.col("trade_dt").isin(t_dates)),
                                 new_quotes, new_trades, calendar)
        # Batches are corrected before they are stored: with one for each date, the tables have one row for each record.
        corrected = bool(whole) and written_once(spark, trades_path), written_once(spark, quotes_path)
        if corrected[1]:
            reached = materialize(reached, "reached")
        if whole:
            reached = reached.unionByName(quotes.where(F.col("trade_dt").isin(whole)))
        else:
            trades = trades.join(with_complete_key(rows).select("symbol").distinct(), "symbol", "left_semi")
        add_results(report_path, build_quote_report(trades, reached, dates=dates, calendar=calendar, corrected=corrected), batch_id)

    return start_batches(events, handle, checkpoint)


def stream_quote_report(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored trades and quotes of ``root`` streamed through the report job, read back."""
    out = run_dir(spark, "stream_report")
    t = table_stream(spark, root, "trades_eod", max_files_per_trigger)
    q = table_stream(spark, root, "quotes_eod", max_files_per_trigger)
    events = t.unionByName(q, allowMissingColumns=True)
    _run(start_quote_report(events, f"{out}/trades", f"{out}/quotes", f"{out}/report", f"{out}/checkpoint"))
    return read_results(spark, f"{out}/report").select(*REPORT_COLUMNS)
