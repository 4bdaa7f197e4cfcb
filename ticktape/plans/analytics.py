"""Analytics over the stored trade and quote tables: moving averages, closes,
calendars, as-of matches, activity and data-quality summaries.

Every query corrects its input first (one version per KEY), so results do not
depend on stray re-sent rows in the stored tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticktape.operators.calendar import prior_day_close, trading_calendar as build_calendar
from ticktape.operators.ordering import first_n, global_row_number
from ticktape.operators.timeseries import PIECE_ROWS, asof_match, epoch_micros, latest_per_member
from ticktape.plans.report import corrected_quotes, corrected_trades, moving_averages
from ticktape.schema import EVENT_COLUMNS, MOVING_AVG_COLUMNS, QUOTE, TRADE, TRADE_COLUMNS
from ticktape.session import materialize, run_concurrently, run_dir
from ticktape.sources.storage import export_csv, publish_dataset, read_csv_export, save_staging_table
from ticktape.sources.tables import read_landing, read_quotes, read_trades, table_path

# Spread and lag quantiles are exact in rank to 1/10000 of a group's size.
QUANTILE_ACCURACY = 10_000


def moving_avg_window(spark: SparkSession, root: str, window: str = "30 minutes",
                      piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Moving average trade price per symbol over a trailing ``window``, at each corrected trade."""
    return moving_averages(read_trades(spark, root), window, piece_rows).select(*MOVING_AVG_COLUMNS)


def save_moving_avg_table(spark: SparkSession, root: str, name: str = "trade_moving_avg") -> DataFrame:
    """The 30-minute moving averages saved as the staging table ``name``, replacing any earlier one."""
    ma = moving_avg_window(spark, root)
    return save_staging_table(ma, name, f"{run_dir(spark, 'staging')}/{name}")


def busiest_symbol_day(trades: DataFrame) -> tuple:
    """The symbol with the most trades on the latest trade date present (smallest on ties)."""
    last = trades.agg(F.max("trade_dt").alias("d")).collect()[0].d
    top = (trades.where(F.col("trade_dt") == F.lit(last)).groupBy("symbol").count()
           .orderBy(F.col("count").desc(), "symbol").limit(1).collect())
    return (top[0].symbol if top else None), last


def symbol_moving_avg(spark: SparkSession, root: str, symbol: str | None = None,
                      trade_dt: _dt.date | None = None) -> DataFrame:
    """The 30-minute moving averages of one symbol on one day (default: the busiest
    symbol of the latest day; of one given value, the other's latest or busiest).
    Only that day and symbol are read and computed."""
    trades = read_trades(spark, root)
    if symbol is None or trade_dt is None:
        given = trades
        for column, value in (("symbol", symbol), ("trade_dt", trade_dt)):
            given = given if value is None else given.where(F.col(column) == F.lit(value))
        symbol, trade_dt = busiest_symbol_day(given)
    one = trades.where((F.col("symbol") == F.lit(symbol)) & (F.col("trade_dt") == F.lit(trade_dt)))
    return moving_averages(one).select(*MOVING_AVG_COLUMNS)


def export_moving_avg_csv(spark: SparkSession, root: str) -> DataFrame:
    """The 30-minute moving averages written as CSV with a header line, read back typed."""
    ma = moving_avg_window(spark, root)
    out = f"{run_dir(spark, 'export')}/moving_avg_csv"
    export_csv(ma, out)
    return read_csv_export(spark, out, ma.schema)


def trading_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each trading date of the stored tables with its prior trading date."""
    return build_calendar(read_trades(spark, root), read_quotes(spark, root))


def prior_close(spark: SparkSession, root: str, measure: str = "moving_avg") -> DataFrame:
    trades, quotes = read_trades(spark, root), read_quotes(spark, root)
    return prior_day_close(moving_averages(trades), build_calendar(trades, quotes), measure)


def save_prior_close_table(spark: SparkSession, root: str, measure: str = "moving_avg",
                           name: str = "prior_close") -> DataFrame:
    """Closes per symbol and exchange attached to the next trading day, saved as a staging table."""
    closes = prior_close(spark, root, measure)
    return save_staging_table(closes, name, f"{run_dir(spark, 'staging')}/{name}")


def daily_close_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day, symbol and exchange: trade count, first and last time, closing price and average."""
    ma = moving_averages(read_trades(spark, root))
    last = F.struct("event_tm", "event_seq_nb", "trade_pr", "mov_avg_pr")
    return (ma.groupBy("trade_dt", "symbol", "exchange")
            .agg(F.count(F.lit(1)).alias("trades"), F.min("event_tm").alias("first_tm"),
                 F.max("event_tm").alias("last_tm"), F.max(last).alias("_c"))
            .select("trade_dt", "symbol", "exchange", "trades", "first_tm", "last_tm",
                    F.col("_c.trade_pr").alias("close_pr"), F.col("_c.mov_avg_pr").alias("close_mov_avg_pr")))


def asof_next_trade(spark: SparkSession, root: str) -> DataFrame:
    """Each corrected quote with the next trade of its symbol that day, at or after it.

    Both inputs are read several times by the as-of match, so they are
    written once to the shared folder first.
    """
    ma, q = run_concurrently(
        lambda: materialize(moving_averages(read_trades(spark, root)), "moving_avg"),
        lambda: materialize(corrected_quotes(read_quotes(spark, root))
                            .select("trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"), "quotes"))
    return asof_match(q, ma, payload=["trade_pr", "mov_avg_pr"], names=["next_trade_pr", "next_mov_avg_pr"],
                      direction="forward")


def best_bid_offer(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated best bid and offer at every corrected quote.

    For each quote, every exchange's latest quote of the same day and symbol
    at or before its time (greatest (event_tm, event_seq_nb); quotes at the
    same time all count) is taken; the best bid is the highest of their bids,
    the best ask the lowest of their asks. The exchange list is read from the
    data (a few values).
    """
    q = materialize(corrected_quotes(read_quotes(spark, root))
                    .select("trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "bid_pr", "ask_pr"),
                    "quotes")
    exchanges = sorted(r.exchange for r in q.select("exchange").distinct().collect()) or [""]
    latest = latest_per_member(q, "exchange", exchanges, ["bid_pr", "ask_pr"])
    bids = [F.col(f"_latest_{i}.bid_pr") for i in range(len(exchanges))]
    asks = [F.col(f"_latest_{i}.ask_pr") for i in range(len(exchanges))]
    best_bid = F.greatest(*bids) if len(bids) > 1 else bids[0]
    best_ask = F.least(*asks) if len(asks) > 1 else asks[0]
    return latest.select("trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb",
                         best_bid.alias("best_bid_pr"), best_ask.alias("best_ask_pr"),
                         (best_ask - best_bid).cast("double").alias("best_spread"))


def crossed_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Corrected quotes with bid at or above ask: 'locked' when equal, 'crossed' when above."""
    q = corrected_quotes(read_quotes(spark, root))
    return (q.where(F.col("bid_pr") >= F.col("ask_pr"))
             .select("trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "bid_pr", "ask_pr",
                     F.when(F.col("bid_pr") == F.col("ask_pr"), F.lit("locked"))
                      .otherwise(F.lit("crossed")).alias("state")))


def symbol_activity(spark: SparkSession, root: str) -> DataFrame:
    """Corrected trade and quote counts per day, symbol and exchange, and their share of the day.

    The share's window sees one row per symbol and exchange of a day.
    """
    keys = ["trade_dt", "symbol", "exchange"]
    t = corrected_trades(read_trades(spark, root)).select(*keys, F.lit(1).alias("t"), F.lit(0).alias("q"))
    q = corrected_quotes(read_quotes(spark, root)).select(*keys, F.lit(0).alias("t"), F.lit(1).alias("q"))
    counts = (t.unionByName(q).groupBy(*keys)
              .agg(F.sum("t").cast("long").alias("trades"), F.sum("q").cast("long").alias("quotes")))
    day = F.sum(F.col("trades") + F.col("quotes")).over(Window.partitionBy("trade_dt"))
    return counts.withColumn("share", (F.col("trades") + F.col("quotes")).cast("double") / day)


def symbol_day_density(spark: SparkSession, root: str) -> DataFrame:
    """Per trading day and symbol: corrected trade and quote counts, and the
    busiest minute (most trades and quotes; the earliest on ties) with its count.

    Shows how concentrated the busiest symbols are, which is what the time
    pieces of the moving average and as-of steps split. Partial aggregates
    only: per-minute counts, then one row per symbol-day.
    """
    keys = ["trade_dt", "symbol"]
    minute = F.date_trunc("minute", F.col("event_tm")).alias("minute")
    t = corrected_trades(read_trades(spark, root)).select(*keys, minute, F.lit(1).alias("t"), F.lit(0).alias("q"))
    q = corrected_quotes(read_quotes(spark, root)).select(*keys, minute, F.lit(0).alias("t"), F.lit(1).alias("q"))
    per_minute = (t.unionByName(q).groupBy(*keys, "minute")
                  .agg(F.sum("t").alias("t"), F.sum("q").alias("q")))
    busiest = F.max(F.struct((F.col("t") + F.col("q")).alias("n"), (-epoch_micros("minute")).alias("earliest"),
                             F.col("minute").alias("m")))
    return (per_minute.groupBy(*keys)
            .agg(F.sum("t").cast("long").alias("trades"), F.sum("q").cast("long").alias("quotes"), busiest.alias("_b"))
            .select(*keys, "trades", "quotes", F.col("_b.m").alias("busiest_minute"),
                    F.col("_b.n").cast("long").alias("busiest_minute_events")))


def approx_distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Per trading day, estimated distinct symbols that quoted and that traded.

    HyperLogLog sketches are built per task and merged, so no symbol list is
    shuffled; small counts are exact.
    """
    def per_day(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("trade_dt").isNotNull()).groupBy("trade_dt")
                .agg(F.hll_sketch_estimate(F.hll_sketch_agg("symbol", 12)).alias(name)))

    q = per_day(read_quotes(spark, root), "quoting_symbols")
    t = per_day(read_trades(spark, root), "trading_symbols")
    return (q.join(t, "trade_dt", "full")
             .select("trade_dt", F.coalesce("quoting_symbols", F.lit(0)).cast("long").alias("quoting_symbols"),
                     F.coalesce("trading_symbols", F.lit(0)).cast("long").alias("trading_symbols")))


def approx_spread_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per day and symbol: quote count and approximate median and 99th-percentile spread.

    Quantile sketches are built per task and merged (no group is gathered whole).
    """
    q = corrected_quotes(read_quotes(spark, root))
    spread = (F.col("ask_pr") - F.col("bid_pr")).cast("double")
    pct = F.percentile_approx(spread, [0.5, 0.99], QUANTILE_ACCURACY)
    return (q.groupBy("trade_dt", "symbol")
             .agg(F.count(F.lit(1)).alias("quotes"), pct.alias("_p"))
             .select("trade_dt", "symbol", "quotes", F.col("_p")[0].alias("p50_spread"),
                     F.col("_p")[1].alias("p99_spread")))


def arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per trade date and exchange: rows and approximate median and 99th-percentile
    delay from event time to arrival, in seconds."""
    rows = (read_landing(spark, root).where(F.col("partition").isin(TRADE, QUOTE))
            .where(F.col("event_tm").isNotNull() & F.col("arrival_tm").isNotNull()))
    lag = (epoch_micros("arrival_tm") - epoch_micros("event_tm")).cast("double") / F.lit(1e6)
    pct = F.percentile_approx(lag, [0.5, 0.99], QUANTILE_ACCURACY)
    return (rows.groupBy("trade_dt", "exchange")
                .agg(F.count(F.lit(1)).alias("rows_in"), pct.alias("_p"))
                .select("trade_dt", "exchange", "rows_in", F.col("_p")[0].alias("p50_lag_s"),
                        F.col("_p")[1].alias("p99_lag_s")))


def sort_records(spark: SparkSession, root: str) -> DataFrame:
    """Stored trades numbered in order of date, symbol, sequence number, exchange and time."""
    order = ["trade_dt", "symbol", "event_seq_nb", "exchange", "event_tm"]
    numbered = global_row_number(read_trades(spark, root), order, levels=[1, 2], split="event_seq_nb")
    return numbered.select("rank_no", *TRADE_COLUMNS)


def first_n_records(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` landing records of class T or Q in a total order, numbered."""
    cols = [c for c in EVENT_COLUMNS]
    order_cols = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "rec_type", "arrival_tm",
                  "trade_pr", "bid_pr", "bid_size", "ask_pr", "ask_size"]
    rows = read_landing(spark, root).where(F.col("partition").isin(TRADE, QUOTE)).select(*cols)
    top = first_n(rows, [F.col(c).asc_nulls_first() for c in order_cols], n)
    return top.select("rank_no", *cols)


def rename_columns(df: DataFrame, suffix: str = "_df", mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename every column by ``suffix`` or by an explicit ``mapping``."""
    return df.withColumnsRenamed(mapping or {c: f"{c}{suffix}" for c in df.columns})


def rename_eod_columns(spark: SparkSession, root: str, suffix: str = "_df") -> DataFrame:
    """Stored trades with every column suffixed."""
    return rename_columns(read_trades(spark, root), suffix)


def publish_eod_tables(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Copy both stored tables to ``destination`` (default: a fresh shared folder),
    partitioned by trade date, and read the trade table back from there."""
    dst = destination or run_dir(spark, "publish")
    _, trades = run_concurrently(
        lambda: publish_dataset(spark, table_path(root, "quotes_eod"), f"{dst}/quotes_eod"),
        lambda: publish_dataset(spark, table_path(root, "trades_eod"), f"{dst}/trades_eod"))
    return trades.select(*TRADE_COLUMNS)
