"""Parsing raw feed lines into typed event columns with native expressions.

Every parse is a guarded ``try_cast``: a field that does not have the exact
textual form becomes null, and a line whose required fields are not all
present becomes a bad record instead of failing the job. Nothing runs in
Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticktape.schema import BAD, EVENT_COLUMNS, PRICE_TYPE, QUOTE, TRADE

# Textual forms accepted for each field type (ASCII digits only).
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{1,6}\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A JSON line must hold one object, optionally surrounded by JSON white space.
JSON_OBJECT_PATTERN = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*\z"

# A price sent as a string, in the line or in something that it holds. The reader of decimals takes such
# a string for a number and that of doubles doesn't, so these lines are read a second time to tell.
QUOTED_PRICE_PATTERN = r'(?<!\\)"(price|bid_pr|ask_pr)"[ \t\r\n]*:[ \t\r\n]*"'
NUMERIC_PRICES = "price double, bid_pr double, ask_pr double"

# Minimum number of comma-separated fields of each CSV layout.
CSV_MIN_FIELDS = {TRADE: 8, QUOTE: 11}

# Keys of the JSON layouts, typed as the feed sends them: times and dates as
# strings, sequence numbers and sizes as integers, prices as numbers.
JSON_SCHEMA = T.StructType([
    T.StructField("event_type", T.StringType()),
    T.StructField("trade_dt", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("event_tm", T.StringType()),
    T.StructField("event_seq_nb", T.LongType()),
    T.StructField("file_tm", T.StringType()),
    T.StructField("price", PRICE_TYPE),
    T.StructField("bid_pr", PRICE_TYPE),
    T.StructField("bid_size", T.LongType()),
    T.StructField("ask_pr", PRICE_TYPE),
    T.StructField("ask_size", T.LongType()),
])
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNumericLeadingZeros": "false",
                "allowNonNumericNumbers": "false", "allowUnquotedFieldNames": "false",
                "allowComments": "false", "mode": "PERMISSIVE"}


def parse_date(s: Column) -> Column:
    """``yyyy-M-d`` that names a real day, else null."""
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("date"))


def parse_timestamp(s: Column) -> Column:
    """``yyyy-M-d H:m:s`` plus a 1-6 digit fraction that names a real instant, else null."""
    return F.when(s.rlike(TIMESTAMP_PATTERN), s.try_cast("timestamp_ntz"))


def parse_integer(s: Column) -> Column:
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("long"))


def parse_price(s: Column) -> Column:
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(PRICE_TYPE))


def _all_present(cols: list[Column]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull()
    return cond


_COMMON = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "arrival_tm"]
_QUOTE_ONLY = ["bid_pr", "bid_size", "ask_pr", "ask_size"]


def _classify(fields: DataFrame, keep: Sequence[str]) -> DataFrame:
    """From typed fields (and ``_type``, ``_is_t``, ``_is_q``) to the landing columns.

    Each step is its own projection, so the validity flag is computed once
    per line rather than once per output column.
    """
    trade_ok = F.col("_is_t") & _all_present([F.col(c) for c in _COMMON + ["trade_pr"]])
    quote_ok = F.col("_is_q") & _all_present([F.col(c) for c in _COMMON + _QUOTE_ONLY])
    flagged = fields.select("*", F.coalesce(trade_ok | quote_ok, F.lit(False)).alias("_good"))
    good = F.col("_good")
    out = []
    for c in EVENT_COLUMNS:
        value = F.col("_type") if c == "rec_type" else F.col(c)
        if c == "trade_pr":
            value = F.when(F.col("_is_t"), value)
        elif c in _QUOTE_ONLY:
            value = F.when(F.col("_is_q"), value)
        out.append(F.when(good, value).alias(c))
    out.append(F.when(good, F.col("_type")).otherwise(F.lit(BAD)).alias("partition"))
    return flagged.select(*keep, *out)


def parse_csv_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """CSV lines (column ``line``) to the 13 landing columns: split on commas,
    no quoting or trimming; field 2 chooses the layout, later fields are ignored."""
    parts = lines.select(*keep, F.split(F.col("line"), ",", -1).alias("_f"))
    f = F.col("_f")

    def field(i: int) -> Column:
        return F.get(f, i)

    n = F.size(f)
    fields = parts.select(
        *keep,
        field(2).alias("_type"),
        F.coalesce((field(2) == TRADE) & (n >= CSV_MIN_FIELDS[TRADE]), F.lit(False)).alias("_is_t"),
        F.coalesce((field(2) == QUOTE) & (n >= CSV_MIN_FIELDS[QUOTE]), F.lit(False)).alias("_is_q"),
        parse_date(field(0)).alias("trade_dt"),
        parse_timestamp(field(1)).alias("arrival_tm"),
        field(3).alias("symbol"),
        parse_timestamp(field(4)).alias("event_tm"),
        parse_integer(field(5)).alias("event_seq_nb"),
        field(6).alias("exchange"),
        parse_price(field(7)).alias("trade_pr"),
        parse_price(field(7)).alias("bid_pr"),
        parse_integer(field(8)).alias("bid_size"),
        parse_price(field(9)).alias("ask_pr"),
        parse_integer(field(10)).alias("ask_size"),
    )
    return _classify(fields, keep)


def parse_json_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """JSON lines (column ``line``) to the 13 landing columns: a strict object
    whose layout keys are all present and non-null; extra keys are ignored."""
    line = F.col("line")
    # Read as an array: text after the object then makes the line invalid or a second element.
    found = F.from_json(F.concat(F.lit("["), line, F.lit("]")), T.ArrayType(JSON_SCHEMA), JSON_OPTIONS)
    strict = line.rlike(JSON_OBJECT_PATTERN)
    arrays = lines.select(*keep, F.when(strict, found).alias("_a"),
                          F.when(line.rlike(QUOTED_PRICE_PATTERN), F.from_json(line, NUMERIC_PRICES, JSON_OPTIONS)).alias("_n"))
    objs = arrays.select(*keep, "_n", F.when(F.size("_a") == 1, F.get("_a", F.lit(0))).alias("_j"))
    j = F.col("_j")

    def price(key: str) -> Column:
        return F.when(F.col("_n").isNull() | F.col("_n")[key].isNotNull(), j[key])

    fields = objs.select(
        *keep,
        j["event_type"].alias("_type"),
        F.coalesce(j["event_type"] == TRADE, F.lit(False)).alias("_is_t"),
        F.coalesce(j["event_type"] == QUOTE, F.lit(False)).alias("_is_q"),
        parse_date(j["trade_dt"]).alias("trade_dt"),
        parse_timestamp(j["file_tm"]).alias("arrival_tm"),
        j["symbol"].alias("symbol"),
        parse_timestamp(j["event_tm"]).alias("event_tm"),
        j["event_seq_nb"].alias("event_seq_nb"),
        j["exchange"].alias("exchange"),
        price("price").alias("trade_pr"),
        price("bid_pr").alias("bid_pr"),
        j["bid_size"].alias("bid_size"),
        price("ask_pr").alias("ask_pr"),
        j["ask_size"].alias("ask_size"),
    )
    return _classify(fields, keep)
