"""What late corrections change in a report that is already published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.operators.calendar import trading_calendar
from ticktape.plans.eod import REQUIRED, incoming_versions
from ticktape.plans.jobs import affected_dates
from ticktape.plans.report import build_quote_report, quote_report_sql
from ticktape.schema import KEY, QUOTE, REPORT_COLUMNS, TRADE
from ticktape.session import materialize
from ticktape.sources.tables import read_landing, read_quotes, read_trades

VALUES = [c for c in REPORT_COLUMNS if c not in KEY]
#: Values closer than this count as equal.
TOLERANCE = 1e-9


_COLUMNS = {TRADE: "trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr",
            QUOTE: "trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size"}


def _merged_sql(table: str, kind: str) -> str:
    landed = " AND ".join(f"{c.strip()} IS NOT NULL" for c in _COLUMNS[kind].split(","))
    return (f"(SELECT {_COLUMNS[kind]} FROM {table} UNION ALL "
            f"SELECT {_COLUMNS[kind]} FROM landing_events WHERE partition = '{kind}' AND {landed})")


# DuckDB statement of the expected result: both reports in full, value by value.
REPORT_RESTATEMENTS_SQL = f"""
WITH before AS ({quote_report_sql()}),
after AS ({quote_report_sql(_merged_sql("trades_eod", TRADE), _merged_sql("quotes_eod", QUOTE))}),
pairs AS ({" UNION ALL ".join(f"""
  SELECT {", ".join(f"b.{k}" for k in KEY)}, '{c}' AS column_name, CAST(b.{c} AS DOUBLE) AS old_value, CAST(a.{c} AS DOUBLE) AS new_value
  FROM before b JOIN after a USING ({", ".join(KEY)})""" for c in VALUES)})
SELECT * FROM pairs WHERE (old_value IS NULL) <> (new_value IS NULL) OR abs(old_value - new_value) > {TOLERANCE}
"""


def changed_values(before: DataFrame, after: DataFrame, keys: list[str], values: list[str],
                   tolerance: float = TOLERANCE) -> DataFrame:
    """``keys, column_name, old_value, new_value`` for every value that differs between two versions of a table.

    A value differs if it is null in one version only, or by more than ``tolerance``.
    Rows that only one version has are left out. ``keys`` must be unique and not null.
    """
    both = before.select(*keys, F.struct(*[F.col(c).cast("double").alias(c) for c in values]).alias("_old")).join(
        after.select(*keys, F.struct(*[F.col(c).cast("double").alias(c) for c in values]).alias("_new")), keys)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_old.{c}").alias("old_value"),
                                         F.col(f"_new.{c}").alias("new_value")) for c in values]))
    differs = (F.col("old_value").isNull() != F.col("new_value").isNull()) | (
        F.abs(F.col("old_value") - F.col("new_value")) > tolerance)
    return both.select(*keys, pairs.alias("_v")).select(*keys, "_v.*").where(differs)


def restatements(trades: DataFrame, quotes: DataFrame, landing: DataFrame) -> DataFrame:
    """The values of the quote report over ``trades`` and ``quotes`` that change once ``landing`` is merged into them.

    A correction changes the report of its own date and of the trading day after it,
    so that both reports are computed for these dates only.
    """
    landing = landing.where((F.col("partition") == TRADE) & F.col("trade_pr").isNotNull() | (F.col("partition") == QUOTE) & ~F.greatest(
        *[F.col(c).isNull() for c in REQUIRED[QUOTE]]))
    # Merging keeps the latest version of every record, as the report does with the versions it is given.
    new_trades, new_quotes = (old.unionByName(incoming_versions(landing, kind)) for old, kind in ((trades, TRADE), (quotes, QUOTE)))
    calendar = materialize(trading_calendar(new_trades, new_quotes), "calendar")
    dates = affected_dates(landing, calendar)
    before = build_quote_report(trades, quotes, dates=dates)
    after = build_quote_report(new_trades, new_quotes, dates=dates, calendar=calendar)
    return changed_values(before, after, KEY, VALUES)


def report_restatements(spark: SparkSession, root: str) -> DataFrame:
    """What the landing table's corrections change in the report over the stored tables."""
    return restatements(read_trades(spark, root), read_quotes(spark, root), read_landing(spark, root))
