"""Market quality and prices over the stored tables: spreads, executions, price bars and missing records."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticktape.operators.comovement import correlations
from ticktape.operators.sequences import missing_ranges
from ticktape.operators.timeseries import PIECE_ROWS, epoch_micros, latest_per_member, with_neighbours, with_next_instant
from ticktape.schema import KEY, QUOTE, TRADE
from ticktape.session import materialize
from ticktape.sources.tables import read_landing, read_quotes, read_trades

DAY = ["trade_dt", "symbol"]
MINUTE_US = 60_000_000


def standing_quotes(rows: DataFrame, exchange: str = "exchange", piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``rows`` with ``best_bid`` and ``best_ask`` of all exchanges at each row's time, as exact decimals.

    An exchange's standing quote is its latest of the day and symbol at or before
    that time. Rows without an ``exchange`` are no quotes and only get the values.
    The exchanges, a few names, are read from the data.
    """
    names = sorted(r[0] for r in rows.select(exchange).where(F.col(exchange).isNotNull()).distinct().collect()) or [""]
    latest = latest_per_member(rows, exchange, names, ["bid_pr", "ask_pr"], piece_rows=piece_rows)

    def best(pick, price: str) -> Column:
        # A repeated argument, because these functions take two at least.
        return pick(*[F.col(f"_latest_{i}.{price}") for i in range(len(names))], F.col(f"_latest_0.{price}"))

    return latest.select(*rows.columns, best(F.greatest, "bid_pr").alias("best_bid"), best(F.least, "ask_pr").alias("best_ask"))


def market_quality(quotes: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Per day and symbol, how wide the market was on average, and how long it was locked or crossed.

    The spread between the best bid and ask of all exchanges is a step function of
    time: it changes with every quote and holds until the next one. ``avg_spread``
    weighs each value with the microseconds that it held; quotes that are replaced
    within their microsecond have no weight. It is null for a day with quotes of a
    single instant.
    """
    best = standing_quotes(quotes.select(*DAY, "exchange", "event_tm", "event_seq_nb", "bid_pr", "ask_pr"), piece_rows=piece_rows)
    instants = best.groupBy(*DAY, epoch_micros("event_tm").alias("_t")).agg(
        F.count(F.lit(1)).alias("quotes"), F.max(F.col("best_ask") - F.col("best_bid")).alias("spread"))
    steps = with_next_instant(materialize(instants, "spreads"), DAY, piece_rows=piece_rows)
    held = F.coalesce(F.col("_next") - F.col("_t"), F.lit(0))

    def seconds(condition: Column) -> Column:
        return F.sum(F.when(condition, held).otherwise(0)).cast("double") / 1e6

    weighted = F.sum(F.col("spread").cast("decimal(20,6)") * held.cast("decimal(12,0)"))
    return steps.groupBy(*DAY).agg(
        F.sum("quotes").alias("quotes"), seconds(F.lit(True)).alias("observed_s"),
        F.try_divide(weighted.cast("double"), F.sum(held).cast("double")).alias("avg_spread"),
        seconds(F.col("spread") == 0).alias("locked_s"), seconds(F.col("spread") < 0).alias("crossed_s"))


def execution_report(trades: DataFrame, quotes: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Each trade against the best bid and ask that stood on any exchange at its time.

    ``side`` tells whether it was above, below or at the middle of the two, and
    ``effective_spread`` is twice its distance from there. Both follow from the exact
    decimals. Trades before the first quote have nulls.
    """
    ticks = quotes.select(*DAY, F.col("exchange").alias("_quoted"), "event_tm", "event_seq_nb", "bid_pr", "ask_pr").unionByName(
        trades.select(*DAY, "exchange", "event_tm", "event_seq_nb", "trade_pr"), allowMissingColumns=True)
    best = standing_quotes(materialize(ticks, "ticks"), "_quoted", piece_rows).where(F.col("_quoted").isNull())
    above = F.col("trade_pr") * 2 - (F.col("best_bid") + F.col("best_ask"))
    return best.select(
        *DAY, "exchange", "event_tm", "event_seq_nb", *[F.col(c).cast("double").alias(n) for c, n in (
            ("trade_pr", "trade_pr"), ("best_bid", "best_bid_pr"), ("best_ask", "best_ask_pr"))],
        F.when(above > 0, "buy").when(above < 0, "sell").when(above == 0, "mid").alias("side"),
        F.abs(above).cast("double").alias("effective_spread"),
        ((F.col("trade_pr") > F.col("best_ask")) | (F.col("trade_pr") < F.col("best_bid"))).alias("outside"))


def bars(trades: DataFrame, minutes: int = 5) -> DataFrame:
    """Open, high, low and close price of every symbol in bars of so many minutes, from its first to its last trade of the day.

    Trades are first summed up by bar. Each bar then also gives those after it
    without trades, in which the price stays at its close.
    """
    if minutes < 1 or 1440 % minutes:
        raise ValueError("a bar must have a whole number of minutes that divides a day")
    width = minutes * MINUTE_US
    tick = F.struct("event_tm", "event_seq_nb", "exchange", "trade_pr")
    traded = trades.groupBy(*DAY, F.floor(epoch_micros("event_tm") / F.lit(width)).alias("_bar")).agg(
        F.count(F.lit(1)).alias("trades"), F.min(tick)["trade_pr"].alias("open_pr"), F.max("trade_pr").alias("high_pr"),
        F.min("trade_pr").alias("low_pr"), F.max(tick)["trade_pr"].alias("close_pr"))
    following = F.lead("_bar").over(Window.partitionBy(*DAY).orderBy("_bar"))
    filled = traded.withColumn("_last", F.coalesce(following - 1, "_bar")).select(
        "*", F.explode(F.sequence("_bar", "_last")).alias("_at"))
    own = F.col("_at") == F.col("_bar")
    start = F.timestamp_add("MINUTE", (F.col("_at") * minutes).cast("int"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return filled.select(
        *DAY, start.alias("bar_start"), F.when(own, F.col("trades")).otherwise(0).cast("long").alias("trades"),
        *[F.when(own, F.col(c)).otherwise(F.col("close_pr")).cast("double").alias(c) for c in ("open_pr", "high_pr", "low_pr")],
        F.col("close_pr").cast("double").alias("close_pr"))


def judge_prices(trades: DataFrame, n: int = 25, k: float = 10, slack: float = 0.02, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Each trade's price against the ``n`` trades before and the ``n`` trades after it, on all exchanges.

    ``deviation`` is the mean distance of these prices from their median. A price is
    ``suspect`` if it is farther from the median than ``k`` deviations and ``slack``;
    this is null with fewer than ``n`` neighbours. Medians and means resist a few wrong
    prices nearby, so that one error doesn't hide the next.
    """
    near = with_neighbours(trades.select(*KEY, "trade_pr"), "trade_pr", n, out="_near", piece_rows=piece_rows).select(
        *KEY, "trade_pr", F.array_sort("_near").alias("_near"), F.size("_near").cast("long").alias("neighbours"))
    # Twice the median and twice the distances, which are exact decimals; the sum of the latter is compared undivided.
    middle = F.get("_near", F.floor((F.col("neighbours") - 1) / 2).cast("int")) + F.get("_near", F.floor(F.col("neighbours") / 2).cast("int"))
    rows = near.withColumn("_middle", middle).withColumn("_distances", F.aggregate(
        "_near", F.lit(0).cast("decimal(27,6)"),
        lambda total, price: (total + F.abs(price * 2 - F.col("_middle"))).cast("decimal(27,6)")))
    count = F.col("neighbours").cast("decimal(9,0)")
    limit = F.col("_distances") * F.lit(Decimal(str(k))) + count * F.lit(2 * Decimal(str(slack)))
    return rows.select(
        *KEY, F.col("trade_pr").cast("double").alias("trade_pr"), "neighbours",
        (F.col("_middle").cast("double") / 2).alias("median_pr"),
        F.try_divide(F.col("_distances").cast("double"), (F.col("neighbours") * 2).cast("double")).alias("deviation"),
        F.when(F.col("neighbours") >= n, F.abs(F.col("trade_pr") * 2 - F.col("_middle")) * count > limit).alias("suspect"))


MISSING_SEQUENCE_RANGES_SQL = """
WITH present AS (
  SELECT trade_dt, exchange, event_seq_nb AS n FROM trades_eod UNION SELECT trade_dt, exchange, event_seq_nb FROM quotes_eod
  UNION SELECT trade_dt, exchange, event_seq_nb FROM landing_events
  WHERE partition IN ('T', 'Q') AND trade_dt IS NOT NULL AND exchange IS NOT NULL AND event_seq_nb IS NOT NULL
), steps AS (SELECT *, lead(n) OVER (PARTITION BY trade_dt, exchange ORDER BY n) AS after FROM present)
SELECT trade_dt, exchange, n + 1 AS first_missing, after - 1 AS last_missing, after - n - 1 AS missing
FROM steps WHERE after > n + 1
"""


def missing_sequence_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in the sequence numbers of every exchange and day, over stored and landed records, to ask for what never arrived."""
    landed = read_landing(spark, root).where(F.col("partition").isin(TRADE, QUOTE))
    keys = ["trade_dt", "exchange", "event_seq_nb"]
    rows = read_trades(spark, root).select(*keys).union(read_quotes(spark, root).select(*keys)).union(landed.select(*keys))
    return missing_ranges(rows, keys[:2], keys[2])


def daily_market_quality(spark: SparkSession, root: str) -> DataFrame:
    """Time-weighted spread, and locked and crossed time, of every stored day and symbol."""
    return market_quality(read_quotes(spark, root))


def trade_execution_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored trade against the standing quotes of all exchanges."""
    return execution_report(read_trades(spark, root), read_quotes(spark, root))


PRICE_BARS_SQL = """
WITH t AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_tm) AS bar_start FROM trades_eod),
traded AS (
  SELECT trade_dt, symbol, bar_start, count(*) AS trades,
         arg_min(trade_pr, (event_tm, event_seq_nb, exchange)) AS open_pr, max(trade_pr) AS high_pr,
         min(trade_pr) AS low_pr, arg_max(trade_pr, (event_tm, event_seq_nb, exchange)) AS close_pr
  FROM t GROUP BY ALL),
grid AS (
  SELECT trade_dt, symbol, unnest(generate_series(min(bar_start), max(bar_start), INTERVAL 5 MINUTE)) AS bar_start
  FROM traded GROUP BY trade_dt, symbol)
SELECT g.trade_dt, g.symbol, g.bar_start, coalesce(b.trades, 0) AS trades,
       CAST(coalesce(b.open_pr, p.close_pr) AS DOUBLE) AS open_pr, CAST(coalesce(b.high_pr, p.close_pr) AS DOUBLE) AS high_pr,
       CAST(coalesce(b.low_pr, p.close_pr) AS DOUBLE) AS low_pr, CAST(p.close_pr AS DOUBLE) AS close_pr
FROM grid g
LEFT JOIN traded b USING (trade_dt, symbol, bar_start)
ASOF JOIN traded p ON p.trade_dt = g.trade_dt AND p.symbol = g.symbol AND g.bar_start >= p.bar_start
"""


def price_bars(spark: SparkSession, root: str, minutes: int = 5) -> DataFrame:
    """Price bars of every stored day and symbol, without holes."""
    return bars(read_trades(spark, root), minutes)


def suspect_trades(spark: SparkSession, root: str) -> DataFrame:
    """Every stored trade's price judged by the trades around it."""
    return judge_prices(read_trades(spark, root))


def peers(price_bars: DataFrame, k: int = 10, min_shared: int = 100, **blocks: int) -> DataFrame:
    """For every symbol, the ``k`` symbols whose returns from bar to bar correlate most with its own.

    A return is the logarithm of a bar's close over that of the bar before it on the same
    day. Pairs need ``min_shared`` bars in which both have one. Equal correlations, at
    6 decimals, rank by the peer's name.
    """
    before = F.lag("close_pr").over(Window.partitionBy(*DAY).orderBy("bar_start"))
    change = F.when((F.col("close_pr") > 0) & (before > 0), F.ln(F.col("close_pr") / before))
    returns = price_bars.select(*DAY, epoch_micros("bar_start").alias("at"), change.alias("value")).where("value is not null")
    series = returns.groupBy(*DAY).agg(F.collect_list(F.struct("at", "value")).alias("_r")).select(
        F.col("symbol").alias("name"), F.col("trade_dt").alias("day"), F.col("_r.at").alias("at"), F.col("_r.value").alias("value"))
    # Adding zero turns a negative zero into a plain one, so that both tie.
    pairs = correlations(materialize(series, "returns"), min_shared, **blocks).withColumn("correlation", F.round("correlation", 6) + F.lit(0.0))
    sides = F.explode(F.array(F.struct(F.col("name").alias("symbol"), F.col("other").alias("peer")),
                              F.struct(F.col("other").alias("symbol"), F.col("name").alias("peer"))))
    both = pairs.select(sides.alias("_s"), "correlation", "shared").select("_s.*", "correlation", F.col("shared").alias("shared_returns"))
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("correlation").desc(), "peer"))
    return both.withColumn("rank_no", rank).where(F.col("rank_no") <= k).select(
        "symbol", F.col("rank_no").cast("long").alias("rank_no"), "peer", "correlation", "shared_returns")


# DuckDB statement of the expected result, over all pairs of returns at the same time.
SYMBOL_PEERS_SQL = f"""
WITH steps AS (SELECT *, lag(close_pr) OVER (PARTITION BY trade_dt, symbol ORDER BY bar_start) AS before FROM ({PRICE_BARS_SQL})),
returns AS (SELECT trade_dt, symbol, bar_start, CASE WHEN close_pr > 0 AND before > 0 THEN ln(close_pr / before) END AS r FROM steps),
pairs AS (
  SELECT a.symbol, b.symbol AS peer, count(*) AS shared_returns,
         CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN round(corr(a.r, b.r), 6) END AS correlation
  FROM returns a JOIN returns b ON a.trade_dt = b.trade_dt AND a.bar_start = b.bar_start AND a.symbol <> b.symbol
  WHERE a.r IS NOT NULL AND b.r IS NOT NULL GROUP BY ALL HAVING count(*) >= 100)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS rank_no, peer, correlation, shared_returns
FROM pairs WHERE correlation IS NOT NULL QUALIFY rank_no <= 10
"""


def symbol_peers(spark: SparkSession, root: str, minutes: int = 5, k: int = 10, min_shared: int = 100) -> DataFrame:
    """The symbols that move most like each stored one."""
    return peers(bars(read_trades(spark, root), minutes), k, min_shared)
