"""Column names, record identity and the common event schema."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_TYPE = T.DecimalType(18, 6)

# A record is identified by these five columns, separately for trades and quotes.
KEY = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]

# Versions of one record are ranked by these columns, each descending:
# latest arrival first, then greatest prices and sizes.
VERSION_ORDER = ["arrival_tm", "trade_pr", "bid_pr", "bid_size", "ask_pr", "ask_size"]

EVENT_COLUMNS = [
    "trade_dt", "rec_type", "symbol", "exchange", "event_tm", "event_seq_nb",
    "arrival_tm", "trade_pr", "bid_pr", "bid_size", "ask_pr", "ask_size",
]

EVENT_SCHEMA = T.StructType([
    T.StructField("trade_dt", T.DateType()),
    T.StructField("rec_type", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("event_tm", T.TimestampNTZType()),
    T.StructField("event_seq_nb", T.LongType()),
    T.StructField("arrival_tm", T.TimestampNTZType()),
    T.StructField("trade_pr", PRICE_TYPE),
    T.StructField("bid_pr", PRICE_TYPE),
    T.StructField("bid_size", T.LongType()),
    T.StructField("ask_pr", PRICE_TYPE),
    T.StructField("ask_size", T.LongType()),
])

# The landing table: the common event columns plus the record class.
LANDING_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("partition", T.StringType())])

TRADE_COLUMNS = [
    "rec_type", "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb",
    "arrival_tm", "trade_pr",
]

QUOTE_COLUMNS = [
    "trade_dt", "rec_type", "symbol", "exchange", "event_tm", "event_seq_nb",
    "arrival_tm", "bid_pr", "bid_size", "ask_pr", "ask_size",
]

FEED_LINE_COLUMNS = ["line_id", "feed_dt", "exchange", "file_name", "line_no", "line"]

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed_dt", T.DateType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

REPORT_COLUMNS = [
    "trade_dt", "symbol", "event_tm", "event_seq_nb", "exchange",
    "bid_pr", "bid_size", "ask_pr", "ask_size",
    "last_trade_pr", "last_mov_avg_pr", "bid_pr_mv", "ask_pr_mv",
]

MOVING_AVG_COLUMNS = [
    "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "trade_pr", "mov_avg_pr",
]

TRADE = "T"
QUOTE = "Q"
BAD = "B"

TRADE_SCHEMA = T.StructType([
    T.StructField("rec_type", T.StringType()),
    *[f for f in EVENT_SCHEMA.fields if f.name in TRADE_COLUMNS and f.name != "rec_type"],
])

# The report's columns with their types, to read one that has no rows.
REPORT_DDL = ("trade_dt date, symbol string, event_tm timestamp_ntz, event_seq_nb bigint, exchange string, bid_pr double, "
              "bid_size bigint, ask_pr double, ask_size bigint, last_trade_pr double, last_mov_avg_pr double, bid_pr_mv double, ask_pr_mv double")
