"""Trading calendar and prior-day closing values."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticktape.operators.timeseries import last_by


def trading_calendar(*tables: DataFrame) -> DataFrame:
    """Each distinct ``trade_dt`` of the tables with ``prior_dt``, the previous date present.

    Weekends and holidays are absent from the data, so the prior trading day is
    the previous date present, not the calendar day before. The distinct dates
    are a partial aggregate; the ordering window then sees one row per trading
    day, a few hundred a year, so it runs in a single task.
    """
    dates = None
    for t in tables:
        d = t.select("trade_dt").where(F.col("trade_dt").isNotNull())
        dates = d if dates is None else dates.unionByName(d)
    dates = dates.distinct()
    return dates.select("trade_dt", F.lag("trade_dt").over(Window.orderBy("trade_dt")).alias("prior_dt"))


def calendar_of(spark: SparkSession, dates: Iterable[_dt.date]) -> DataFrame:
    """The calendar of known dates, such as those a dated table lists, without reading a row."""
    days = sorted(dates)
    return spark.createDataFrame(list(zip(days, [None, *days])), "trade_dt date, prior_dt date")


def closing_values(trades_with_avg: DataFrame, measure: str = "moving_avg") -> DataFrame:
    """Close per ``(trade_dt, symbol, exchange)``: the value at the last trade by
    ``(event_tm, event_seq_nb)``; its moving average or, for ``last_trade``, its price."""
    if measure not in ("moving_avg", "last_trade"):
        raise ValueError("measure must be 'moving_avg' or 'last_trade'")
    value = F.col("mov_avg_pr") if measure == "moving_avg" else F.col("trade_pr")
    return last_by(trades_with_avg, ["trade_dt", "symbol", "exchange"], ["event_tm", "event_seq_nb"],
                   {"close_pr": value.cast("double")})


def prior_day_close(trades_with_avg: DataFrame, calendar: DataFrame,
                    measure: str = "moving_avg") -> DataFrame:
    """Each day's closes attached to the next trading day.

    Columns ``trade_dt`` (the day the close applies to), ``prior_dt`` (the day it
    came from), ``symbol``, ``exchange``, ``close_pr``. The calendar has one row
    per trading day; adaptive execution broadcasts it once its measured size is
    known to be small.
    """
    closes = closing_values(trades_with_avg, measure).withColumnRenamed("trade_dt", "prior_dt")
    nxt = calendar.where(F.col("prior_dt").isNotNull())
    return (closes.join(nxt, "prior_dt")
                  .select("trade_dt", "prior_dt", "symbol", "exchange", "close_pr"))
