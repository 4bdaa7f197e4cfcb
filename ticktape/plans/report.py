"""The quote report: every corrected quote with its symbol's latest trade price,
30-minute moving average and bid/ask movement against the prior day's close.

Plan, with one shuffle per step:

1. keep the latest version of every trade and quote (per record key);
2. the trailing moving average at every trade (running sums);
3. each quote's latest trade of the same day and symbol (as-of match);
4. closes of each day, symbol and exchange attached to the next trading day,
   joined to the quotes; adaptive execution broadcasts them when small.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.operators.calendar import prior_day_close, trading_calendar
from ticktape.operators.corrections import latest_versions
from ticktape.operators.timeseries import PIECE_ROWS, asof_match, duration_micros, epoch_micros, piece_starts, trailing_mean
from ticktape.schema import QUOTE_COLUMNS, REPORT_COLUMNS, TRADE_COLUMNS
from ticktape.session import materialize, run_concurrently, run_dir
from ticktape.sources.dated_tables import read_dated, replace_dates
from ticktape.sources.storage import write_report
from ticktape.sources.tables import read_quotes, read_trades

def quote_report_sql(trades: str = "trades_eod", quotes: str = "quotes_eod") -> str:
    """DuckDB statement of the full report over two table expressions holding
    stored (uncorrected) trades and quotes."""
    return f"""
WITH t AS (
  SELECT * FROM {trades}
  WHERE trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
    AND event_tm IS NOT NULL AND event_seq_nb IS NOT NULL AND arrival_tm IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
    ORDER BY arrival_tm DESC, trade_pr DESC NULLS LAST) = 1
), q AS (
  SELECT * FROM {quotes}
  WHERE trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
    AND event_tm IS NOT NULL AND event_seq_nb IS NOT NULL AND arrival_tm IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
    ORDER BY arrival_tm DESC, bid_pr DESC NULLS LAST, bid_size DESC NULLS LAST,
             ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST) = 1
), ma AS (
  SELECT *, CAST(sum(trade_pr) OVER w AS DOUBLE) / count(trade_pr) OVER w AS mov_avg_pr
  FROM t
  WINDOW w AS (PARTITION BY trade_dt, symbol ORDER BY event_tm
               RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND CURRENT ROW)
), tick AS (
  SELECT * FROM ma
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, event_tm
                             ORDER BY event_seq_nb DESC, exchange DESC) = 1
), closes AS (
  SELECT trade_dt, symbol, exchange, mov_avg_pr AS close_pr FROM ma
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange
                             ORDER BY event_tm DESC, event_seq_nb DESC) = 1
), cal AS (
  SELECT trade_dt, lag(trade_dt) OVER (ORDER BY trade_dt) AS prev_dt
  FROM (SELECT trade_dt FROM {trades} WHERE trade_dt IS NOT NULL
        UNION SELECT trade_dt FROM {quotes} WHERE trade_dt IS NOT NULL)
)
SELECT q.trade_dt, q.symbol, q.event_tm, q.event_seq_nb, q.exchange,
       CAST(q.bid_pr AS DOUBLE) AS bid_pr, q.bid_size,
       CAST(q.ask_pr AS DOUBLE) AS ask_pr, q.ask_size,
       CAST(tick.trade_pr AS DOUBLE) AS last_trade_pr, tick.mov_avg_pr AS last_mov_avg_pr,
       CAST(q.bid_pr AS DOUBLE) - c.close_pr AS bid_pr_mv,
       CAST(q.ask_pr AS DOUBLE) - c.close_pr AS ask_pr_mv
FROM q
ASOF LEFT JOIN tick
  ON q.trade_dt = tick.trade_dt AND q.symbol = tick.symbol AND q.event_tm >= tick.event_tm
JOIN cal ON cal.trade_dt = q.trade_dt
LEFT JOIN closes c
  ON c.trade_dt = cal.prev_dt AND c.symbol = q.symbol AND c.exchange = q.exchange
"""


QUOTE_REPORT_SQL = quote_report_sql()

# The daily run's default: the report rows of the two latest trading days.
QUOTE_REPORT_FOR_DATES_SQL = f"""
SELECT * FROM ({QUOTE_REPORT_SQL})
WHERE trade_dt IN (SELECT trade_dt FROM (SELECT trade_dt FROM trades_eod UNION SELECT trade_dt FROM quotes_eod)
                   WHERE trade_dt IS NOT NULL ORDER BY trade_dt DESC LIMIT 2)
"""


def corrected_trades(trades: DataFrame) -> DataFrame:
    return latest_versions(trades.select(*TRADE_COLUMNS))


def corrected_quotes(quotes: DataFrame) -> DataFrame:
    return latest_versions(quotes.select(*QUOTE_COLUMNS))


def moving_averages(trades: DataFrame, window="30 minutes", piece_rows: int = PIECE_ROWS,
                    corrected: bool = False, starts: DataFrame | None = None) -> DataFrame:
    """Corrected trades with ``mov_avg_pr``; prices as double."""
    t = trades if corrected else materialize(corrected_trades(trades), "trades")
    ma = trailing_mean(t.select("trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "trade_pr"),
                       window, piece_rows=piece_rows, starts=starts)
    return ma.select("trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb",
                     F.col("trade_pr").cast("double").alias("trade_pr"), "mov_avg_pr")


def dates_with_prior(calendar: DataFrame, dates: Iterable[_dt.date]) -> tuple[list, list]:
    """The requested dates present in the calendar, and those plus their prior days.

    Only the calendar rows of the requested dates reach the driver, so the
    result is as small as the request.
    """
    wanted = sorted(set(dates))
    rows = calendar.where(F.col("trade_dt").isin(wanted)).collect()
    present = sorted(r.trade_dt for r in rows)
    needed = sorted({r.trade_dt for r in rows} | {r.prior_dt for r in rows if r.prior_dt is not None})
    return present, needed


def asof_quote_trade(quotes: DataFrame, trades_with_avg: DataFrame, direction: str = "backward",
                     piece_rows: int = PIECE_ROWS, starts: DataFrame | None = None) -> DataFrame:
    """Quotes with ``last_trade_pr`` and ``last_mov_avg_pr`` of their symbol's
    latest trade that day at or before them (any exchange; ties to the greatest
    ``(event_seq_nb, exchange)``), or the next one with ``direction='forward'``."""
    return asof_match(quotes, trades_with_avg, payload=["trade_pr", "mov_avg_pr"],
                      names=["last_trade_pr", "last_mov_avg_pr"], direction=direction, piece_rows=piece_rows,
                      starts=starts)


def series_times(trades: DataFrame, quotes: DataFrame, window) -> DataFrame:
    """All times at which the report's steps have a row: those of trades, of their windows' starts, and of quotes."""
    at = epoch_micros("event_tm")
    both = F.explode(F.array(at, at - F.lit(duration_micros(window)))).alias("_t")
    return trades.select("trade_dt", "symbol", both).unionByName(quotes.select("trade_dt", "symbol", at.alias("_t")))


def join_prior_close(quotes: DataFrame, closes: DataFrame) -> DataFrame:
    """Quotes with ``close_pr`` of their symbol and exchange on the prior trading day.

    A left equi-join on (trade_dt, symbol, exchange). Closes hold one row per
    symbol, exchange and day; adaptive execution broadcasts them when their
    measured size is small and otherwise shuffles both sides, splitting the
    partition of a very busy symbol.
    """
    return quotes.join(closes.select("trade_dt", "symbol", "exchange", "close_pr"),
                       ["trade_dt", "symbol", "exchange"], "left")


def price_movement(quotes_with_close: DataFrame) -> DataFrame:
    """Report columns: prices as double, and bid/ask minus the prior close (null without one)."""
    bid = F.col("bid_pr").cast("double")
    ask = F.col("ask_pr").cast("double")
    return quotes_with_close.select(
        "trade_dt", "symbol", "event_tm", "event_seq_nb", "exchange",
        bid.alias("bid_pr"), "bid_size", ask.alias("ask_pr"), "ask_size",
        "last_trade_pr", "last_mov_avg_pr",
        (bid - F.col("close_pr")).alias("bid_pr_mv"),
        (ask - F.col("close_pr")).alias("ask_pr_mv"),
    ).select(*REPORT_COLUMNS)


def build_quote_report(trades: DataFrame, quotes: DataFrame, window="30 minutes",
                       measure: str = "moving_avg", direction: str = "backward",
                       dates: Iterable[_dt.date] | None = None,
                       piece_rows: int = PIECE_ROWS, calendar: DataFrame | None = None,
                       corrected: tuple[bool, bool] = (False, False)) -> DataFrame:
    """The report over stored (uncorrected) trades and quotes; see the module doc.

    ``dates`` restricts the output to those trade dates; their prior trading
    days are read too, so rows are identical to the full report's.
    ``calendar`` (trade_dt, prior_dt) is needed when ``trades`` and ``quotes``
    hold only some symbols; by default it is built from them. ``corrected`` tells
    whether the trades and the quotes are written tables with one row for each
    complete key already; these are then neither corrected nor written again.
    """
    if calendar is None:
        calendar = trading_calendar(trades, quotes)
    if dates is not None:
        present, needed = dates_with_prior(calendar, dates)
        trades = trades.where(F.col("trade_dt").isin(needed))
        quotes = quotes.where(F.col("trade_dt").isin(present))
    # The corrected quotes and trades, and the trades with their averages, are
    # each read by several steps: they are written once to the shared folder.
    columns = ["trade_dt", "symbol", "event_tm", "event_seq_nb", "exchange", "bid_pr", "bid_size", "ask_pr", "ask_size"]
    q, t = run_concurrently(
        lambda: quotes.select(*columns) if corrected[1] else materialize(corrected_quotes(quotes).select(*columns), "quotes"),
        lambda: trades.select(*TRADE_COLUMNS) if corrected[0] else materialize(corrected_trades(trades), "trades"))
    starts = piece_starts(series_times(t, q, window), ["trade_dt", "symbol"], piece_rows)
    ma = materialize(moving_averages(t, window, piece_rows, corrected=True, starts=starts), "moving_avg")
    closes = prior_day_close(ma, calendar, measure).drop("prior_dt")
    same_day = ma if dates is None else ma.where(F.col("trade_dt").isin(present))
    matched = asof_quote_trade(q, same_day, direction, piece_rows, starts)
    return price_movement(join_prior_close(matched, closes))


def quote_report(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: the report over all dates of the stored tables in ``root``,
    written unpartitioned to a fresh folder of the shared area and read back."""
    report = build_quote_report(read_trades(spark, root), read_quotes(spark, root))
    out = run_dir(spark, "quote_report")
    write_report(report, out)
    return spark.read.parquet(out)


def quote_report_for_dates(spark: SparkSession, root: str, dates: Iterable[_dt.date] | None = None) -> DataFrame:
    """The daily run for chosen dates (default: the last two trading days present),
    replacing only those partitions of a date-partitioned report."""
    trades, quotes = read_trades(spark, root), read_quotes(spark, root)
    if dates is None:
        cal = trading_calendar(trades, quotes)
        dates = [r.trade_dt for r in cal.orderBy(F.col("trade_dt").desc()).limit(2).collect()]
    report = build_quote_report(trades, quotes, dates=dates)
    out = run_dir(spark, "quote_report_by_date")
    replace_dates(report, out, dates)
    return read_dated(spark, out).select(*REPORT_COLUMNS)
