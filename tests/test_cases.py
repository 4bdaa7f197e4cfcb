"""Hand-computed cases on small invented rows: frame edges, ties, colliding
sequence numbers, a quote before any trade, a symbol that never trades, and
raw lines of every bad kind. All rows here are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ticktape.operators.corrections import latest_versions
from ticktape.operators.timeseries import asof_match, duration_micros, trailing_mean
from ticktape.plans.ingest import ingest_csv, ingest_json
from ticktape.plans.report import build_quote_report, moving_averages
from ticktape.schema import EVENT_SCHEMA, QUOTE_COLUMNS, TRADE_COLUMNS

D5, D6 = dt.date(2020, 8, 5), dt.date(2020, 8, 6)


def ts(d, h, m, s=0, us=0):
    return dt.datetime(d.year, d.month, d.day, h, m, s, us)


def trade(d, sym, exch, tm, seq, arr, px):
    return (d, "T", sym, exch, tm, seq, arr, Decimal(px), None, None, None, None)


def quote(d, sym, exch, tm, seq, arr, bid, ask):
    return (d, "Q", sym, exch, tm, seq, arr, None, Decimal(bid), 100, Decimal(ask), 100)


ROWS = [
    trade(D5, "SYMA", "NYSE", ts(D5, 15, 30), 1, ts(D5, 17, 0), 10),              # 1
    trade(D5, "SYMA", "NYSE", ts(D5, 16, 0), 2, ts(D5, 17, 0), 99),               # 2 superseded
    trade(D5, "SYMA", "NYSE", ts(D5, 16, 0), 2, ts(D5, 18, 0), 20),               # 3 correction
    quote(D6, "SYMA", "NYSE", ts(D6, 9, 0), 1, ts(D6, 17, 0), 16, 17),            # 4
    trade(D6, "SYMA", "NYSE", ts(D6, 9, 30), 2, ts(D6, 17, 0), 30),               # 5
    trade(D6, "SYMA", "NASDAQ", ts(D6, 10, 0), 2, ts(D6, 17, 0), 40),             # 6
    quote(D6, "SYMA", "NYSE", ts(D6, 10, 0), 3, ts(D6, 17, 0), 39, 41),           # 7
    quote(D6, "SYMA", "NASDAQ", ts(D6, 10, 0), 3, ts(D6, 17, 30), 38, 42),        # 8
    trade(D6, "SYMA", "NYSE", ts(D6, 10, 0, 0, 1), 4, ts(D6, 17, 0), 50),         # 9
    quote(D6, "SYMB", "NYSE", ts(D6, 11, 0), 1, ts(D6, 17, 0), 5, 6),             # 10
    quote(D6, "SYMB", "NYSE", ts(D6, 11, 0), 1, ts(D6, 17, 0), 5, 6),             # 11 re-sent
]


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(ROWS, EVENT_SCHEMA)


@pytest.fixture(scope="module")
def tables(events):
    trades = events.where("rec_type = 'T'").select(*TRADE_COLUMNS)
    quotes = events.where("rec_type = 'Q'").select(*QUOTE_COLUMNS)
    return trades, quotes


def test_correction_keeps_latest_and_one_copy(events):
    kept = latest_versions(events, per_rec_type=True)
    assert kept.count() == 9
    assert kept.where("symbol = 'SYMA' AND event_seq_nb = 2 AND trade_dt = '2020-08-05'").first().trade_pr == 20


@pytest.mark.parametrize("piece_rows", [1, 2, 3, 1 << 20])
def test_moving_average_frames(tables, piece_rows):
    ma = {(r.trade_dt, r.event_seq_nb, r.exchange): r.mov_avg_pr
          for r in moving_averages(tables[0], piece_rows=piece_rows).collect()}
    assert ma == {(D5, 1, "NYSE"): 10.0, (D5, 2, "NYSE"): 15.0, (D6, 2, "NYSE"): 30.0,
                  (D6, 2, "NASDAQ"): 35.0, (D6, 4, "NYSE"): 45.0}


def _report(tables, **kw):
    rep = build_quote_report(*tables, **kw)
    return {(r.symbol, r.exchange, r.event_seq_nb): (r.last_trade_pr, r.last_mov_avg_pr, r.bid_pr_mv, r.ask_pr_mv)
            for r in rep.collect()}


@pytest.mark.parametrize("piece_rows", [1, 2, 1 << 20])
def test_report(tables, piece_rows):
    assert _report(tables, piece_rows=piece_rows) == {
        ("SYMA", "NYSE", 1): (None, None, 1.0, 2.0),
        ("SYMA", "NYSE", 3): (40.0, 35.0, 24.0, 26.0),
        ("SYMA", "NASDAQ", 3): (40.0, 35.0, None, None),
        ("SYMB", "NYSE", 1): (None, None, None, None),
    }


def test_report_last_trade_close_and_forward(tables):
    assert _report(tables, measure="last_trade")[("SYMA", "NYSE", 1)][2:] == (-4.0, -3.0)
    fwd = _report(tables, direction="forward")
    assert fwd[("SYMA", "NYSE", 1)][:2] == (30.0, 30.0)
    assert fwd[("SYMA", "NYSE", 3)][:2] == (40.0, 35.0)


def test_report_for_one_date_reads_its_prior_day(tables):
    assert _report(tables, dates=[D6]) == _report(tables)
    assert _report(tables, dates=[D5]) == {}


def test_asof_is_exact_across_pieces(spark):
    # Trades far apart in time, quotes between them.
    t = spark.createDataFrame(
        [(D6, "X", "A", ts(D6, 4, 0), 1, 1.0), (D6, "X", "A", ts(D6, 19, 59), 2, 2.0)],
        "trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb long, px double")
    q = spark.createDataFrame([(D6, "X", ts(D6, 12, 0)), (D6, "X", ts(D6, 3, 0)), (D6, "X", ts(D6, 20, 0))],
                              "trade_dt date, symbol string, event_tm timestamp_ntz")
    back = {r.event_tm.hour: r.px for r in asof_match(q, t, ["px"], piece_rows=1).collect()}
    fwd = {r.event_tm.hour: r.px for r in asof_match(q, t, ["px"], direction="forward", piece_rows=1).collect()}
    assert back == {12: 1.0, 3: None, 20: 2.0}
    assert fwd == {12: 2.0, 3: 1.0, 20: None}


def test_trailing_mean_window_lengths(spark, tables):
    t = latest_versions(tables[0]).select("trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "trade_pr")
    def avg(window):
        return {(r.event_seq_nb, r.exchange): r.mov_avg_pr
                for r in trailing_mean(t, window).where(F.col("trade_dt") == D6).collect()}

    # One second back from 10:00:00.000001 still reaches the 10:00 trade.
    assert avg("1 second") == {(2, "NYSE"): 30.0, (2, "NASDAQ"): 40.0, (4, "NYSE"): 45.0}
    assert avg("1 microsecond") == {(2, "NYSE"): 30.0, (2, "NASDAQ"): 40.0, (4, "NYSE"): 45.0}
    assert avg("2 hours") == {(2, "NYSE"): 30.0, (2, "NASDAQ"): 35.0, (4, "NYSE"): 40.0}
    assert duration_micros("1 hour 30 minutes") == 5_400_000_000


CSV_LINES = [
    ("2020-08-05,2020-08-05 17:00:00.0,T,SYMA,2020-08-05 09:30:00.25,1,NYSE,10.5", "T"),
    ("2020-08-05,2020-08-05 17:00:00.0,T,SYMA,2020-08-05 09:30:00.25,1,NYSE,10.5,300", "T"),
    ("2020-08-05,2020-08-05 17:00:00.0,Q,SYMA,2020-08-05 09:30:00.25,2,NYSE,10.4,100,10.6,200", "Q"),
    ("2020-08-05,2020-08-05 17:00:00.0,Q,SYMA,2020-08-05 09:30:00.25,2,NYSE,10.4,100", "B"),
    ("2020-08-05,2020-08-05 17:00:00.0,T,SYMA,2020-08-05 09:30:00,1,NYSE,10.5", "B"),
    ("2020-02-30,2020-08-05 17:00:00.0,T,SYMA,2020-08-05 09:30:00.25,1,NYSE,10.5", "B"),
    ("2020-08-05,2020-08-05 17:00:00.0,T,SYMA,2020-08-05 09:30:00.25,1.5,NYSE,10.5", "B"),
    ("2020-08-05,2020-08-05 17:00:00.0,X,SYMA,2020-08-05 09:30:00.25,1,NYSE,10.5", "B"),
    ("2020-08-05,2020-08-05 17:00:00.0,t,SYMA,2020-08-05 09:30:00.25,1,NYSE,10.5", "B"),
    ("﻿2020-08-05,2020-08-05 17:00:00.0,T,SYMA,2020-08-05 09:30:00.25,1,NYSE,10.5", "B"),
    ("trade_dt,arrival_tm,rec_type,symbol,event_tm,event_seq_nb,exchange,trade_pr", "B"),
    ("2020-08-05,2020-08-05 17:00:00.0,T,SYMA,2020-08-05 09:30:00.25,1,NYSE,", "B"),
    ("2020-08-05,2020-08-05 17:00:00.0,T,SYMA,2020-08-05 09:30:00.25,1,NYSE,abc", "B"),
    ("ttttt", "B"),
    ("", "B"),
    ("x" * 20000, "B"),
]

JSON_LINES = [
    ('{"event_type":"T","trade_dt":"2020-08-05","symbol":"SYMB","exchange":"NASDAQ",'
     '"event_tm":"2020-08-05 09:30:00.25","event_seq_nb":1,"file_tm":"2020-08-05 17:00:00.0","price":10}', "T"),
    ('{"event_type":"Q","trade_dt":"2020-08-05","symbol":"SYMB","exchange":"NASDAQ",'
     '"event_tm":"2020-08-05 09:30:00.25","event_seq_nb":2,"file_tm":"2020-08-05 17:00:00.0",'
     '"bid_pr":9.9,"bid_size":100,"ask_pr":10.1,"ask_size":200,"extra":[1]}', "Q"),
    ('{"event_type":"T","trade_dt":"2020-08-05"}', "B"),
    ('{"event_type":', "B"),
    ("[1]", "B"),
    ("{'event_type':'T'}", "B"),
    ('{"event_type":"T","trade_dt":"2020-08-05","symbol":"SYMB","exchange":"NASDAQ",'
     '"event_tm":"2020-08-05 09:30:00.25","event_seq_nb":1.5,"file_tm":"2020-08-05 17:00:00.0","price":10}', "B"),
    ('{"event_type":"T","trade_dt":"2020-08-05","symbol":"SYMB","exchange":"NASDAQ",'
     '"event_tm":"2020-08-05 09:30:00","event_seq_nb":1,"file_tm":"2020-08-05 17:00:00.0","price":10}', "B"),
    ('{"event_type":"T","trade_dt":"2020-08-05","symbol":"SYMB","exchange":"NASDAQ",'
     '"event_tm":"2020-08-05 09:30:00.25","event_seq_nb":1,"file_tm":"2020-08-05 17:00:00.0","price":null}', "B"),
    ('﻿{"event_type":"T","trade_dt":"2020-08-05","symbol":"SYMB","exchange":"NASDAQ",'
     '"event_tm":"2020-08-05 09:30:00.25","event_seq_nb":1,"file_tm":"2020-08-05 17:00:00.0","price":10}', "B"),
    ("", "B"),
]


@pytest.mark.parametrize("parse,lines", [(ingest_csv, CSV_LINES), (ingest_json, JSON_LINES)],
                         ids=["csv", "json"])
def test_raw_line_classes(spark, parse, lines):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(lines)], "line_id long, line string")
    got = {r.line_id: r.partition for r in parse(df, ["line_id"]).collect()}
    assert got == {i: cls for i, (_, cls) in enumerate(lines)}


def test_bad_lines_carry_no_values(spark):
    df = spark.createDataFrame([(line,) for line, _ in CSV_LINES], "line string")
    bad = ingest_csv(df).where("partition = 'B'")
    assert bad.where("trade_dt IS NOT NULL OR symbol IS NOT NULL OR trade_pr IS NOT NULL").count() == 0


def test_parsed_values(spark):
    df = spark.createDataFrame([(JSON_LINES[0][0],)], "line string")
    r = ingest_json(df).first()
    assert (r.trade_pr, r.event_tm, r.arrival_tm) == (Decimal("10.000000"), ts(D5, 9, 30, 0, 250000),
                                                      ts(D5, 17, 0))


def test_bursts_are_split(spark):
    """990 trades within one millisecond and 10 over the day: no piece exceeds 100 rows."""
    from ticktape.operators.timeseries import epoch_micros, in_pieces

    open_ = ts(D5, 9, 30)
    times = [open_ + dt.timedelta(microseconds=i) for i in range(990)] + [ts(D5, 10 + h % 6, h) for h in range(10)]
    rows = spark.createDataFrame([(D5, "SYMA", t) for t in times] + [(D5, "SYMB", open_)],
                                 "trade_dt date, symbol string, event_tm timestamp_ntz")
    pieces = in_pieces(rows.withColumn("_t", epoch_micros("event_tm")), ["trade_dt", "symbol"], 100)
    found = pieces.groupBy("symbol", "_b").agg(F.count("*").alias("n"), F.min("_t").alias("a"),
                                               F.max("_t").alias("z")).orderBy("symbol", "_b").collect()
    assert [(r.symbol, r["_b"], r.n) for r in found] == [("SYMA", i, 100) for i in range(10)] + [("SYMB", None, 1)]
    assert all(x.z < y.a for x, y in zip(found[:9], found[1:10]))


def test_superseded_copies_of_a_much_repeated_row(spark, events):
    from ticktape.operators.corrections import superseded_versions

    # Row 11 re-sent 2,500 times more, and row 2 (a superseded version) 1,000 times.
    many = events.unionByName(spark.createDataFrame([ROWS[10]] * 2500 + [ROWS[1]] * 1000, EVENT_SCHEMA))
    dropped = superseded_versions(many, per_rec_type=True, chunk_rows=300)
    counts = {(r.symbol, r.trade_dt, r.event_seq_nb): r["count"]
              for r in dropped.groupBy("symbol", "trade_dt", "event_seq_nb").count().collect()}
    assert counts == {("SYMB", D6, 1): 2501, ("SYMA", D5, 2): 1001}
    assert dropped.count() + latest_versions(many, per_rec_type=True).count() == many.count()


def test_report_without_any_trade(spark, tables):
    no_trades = tables[0].limit(0)
    rows = build_quote_report(no_trades, tables[1]).collect()
    assert len(rows) == 4
    assert all(r.last_trade_pr is None and r.bid_pr_mv is None for r in rows)
