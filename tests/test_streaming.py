"""Streaming jobs reach the batch results, in one batch or many, across a restart."""

import os
import tempfile
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ticktape.plans import analytics_sql, eod, eod_sql, report
from ticktape.plans.report import moving_averages
from ticktape.schema import KEY, MOVING_AVG_COLUMNS
from ticktape.sources import dated_tables
from ticktape.streaming import jobs as S

from .conftest import assert_same_rows, duck, duck_rows, rows_of

CASES = [
    (S.stream_ingest_feeds, S.STREAM_INGEST_FEEDS_SQL),
    (S.stream_latest_versions, eod_sql.EOD_LOAD_SQL),
    (S.stream_moving_avg, analytics_sql.MOVING_AVG_SQL),
    (S.stream_latest_quote, S.LATEST_QUOTE_SQL),
    (S.stream_quote_report, report.QUOTE_REPORT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_one_batch(spark, sf, query, sql):
    assert_same_rows(rows_of(query(spark, sf)), duck_rows(duck(sf), sql))


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd, query, sql):
    assert_same_rows(rows_of(query(spark, odd)), duck_rows(duck(odd), sql))


@pytest.fixture(scope="module")
def split_root(spark, sf):
    """The tables of sf0.01 split into several files each, in shuffled order."""
    root = tempfile.mkdtemp(prefix="ticktape-split-")
    for t in ["csv_feed", "json_feed", "landing_events", "trades_eod", "quotes_eod"]:
        (spark.read.parquet(f"{sf}/{t}.parquet").orderBy(F.rand(7)).repartition(5)
         .write.parquet(f"{root}/{t}.parquet"))
    return root


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_many_batches(spark, sf, split_root, query, sql):
    got = rows_of(query(spark, split_root, max_files_per_trigger=1))
    assert_same_rows(got, duck_rows(duck(sf), sql))


def test_a_batch_writes_what_it_changes(spark, sf, tmp_path):
    """A late trade adds itself and the averages of the window after it, and nothing else."""
    src, out = f"{tmp_path}/in", f"{tmp_path}/out"
    trades = spark.read.parquet(f"{sf}/trades_eod.parquet")
    late = eod.latest_versions(trades).orderBy("trade_dt", "event_tm", "symbol", "exchange", "event_seq_nb").limit(1)
    late = late.withColumn("trade_pr", (F.col("trade_pr") + 1).cast(trades.schema["trade_pr"].dataType))
    late = late.withColumn("arrival_tm", F.col("arrival_tm") + F.expr("interval 9 days"))

    def run(rows):
        rows.coalesce(1).write.mode("append").parquet(src)
        S.start_moving_avg(S.parquet_stream(spark, src, trades.schema, None), f"{out}/t", f"{out}/m", f"{out}/c").awaitTermination()

    run(trades)
    before = dated_tables.read_dated(spark, f"{out}/m").count()
    run(late)
    row = late.first()
    window = trades.where((F.col("symbol") == row.symbol) & (F.col("trade_dt") == row.trade_dt)
                          & F.col("event_tm").between(row.event_tm, row.event_tm + timedelta(minutes=30)))
    results = dated_tables.read_dated(spark, f"{out}/m")
    assert results.count() - before == eod.latest_versions(window).count() < before
    assert dated_tables.read_dated(spark, f"{out}/t").count() == eod.latest_versions(trades).count() + 1
    want = moving_averages(trades.unionByName(late.select(trades.columns))).select(*MOVING_AVG_COLUMNS)
    assert_same_rows(rows_of(S.latest_results(results).select(*MOVING_AVG_COLUMNS)), rows_of(want))


def test_report_batches_write_the_rows_they_reach(spark, tmp_path):
    """Made-up prices of one symbol on two days; each batch adds the report rows that it can change, and no others."""
    from pyspark.sql.types import StructType

    from ticktape.schema import EVENT_COLUMNS, LANDING_SCHEMA

    schema, src, out = StructType([LANDING_SCHEMA[c] for c in EVENT_COLUMNS]), f"{tmp_path}/in", f"{tmp_path}/out"
    monday, tuesday = date(2030, 6, 17), date(2030, 6, 18)
    sent = []

    def event(kind, day, hour, minute, number, exchange="NYSE", price=10):
        at = datetime.combine(day, time(hour, minute))
        row = dict.fromkeys(EVENT_COLUMNS) | {"trade_dt": day, "rec_type": kind, "symbol": "SYMA", "exchange": exchange,
                                              "event_tm": at, "event_seq_nb": number, "arrival_tm": at}
        row |= {"trade_pr": Decimal(price)} if kind == "T" else {
            "bid_pr": Decimal(price), "bid_size": 1, "ask_pr": Decimal(price + 1), "ask_size": 1}
        return tuple(row[c] for c in EVENT_COLUMNS)

    def run(*rows):
        """The (day, number) of the report rows that a batch of ``rows`` adds."""
        sent.extend(rows)
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        S.start_quote_report(S.parquet_stream(spark, src, schema, None), f"{out}/t", f"{out}/q", f"{out}/r", f"{out}/c").awaitTermination()
        report_rows = dated_tables.read_dated(spark, f"{out}/r")
        everything = spark.createDataFrame(sent, schema)
        want = report.build_quote_report(everything.where("rec_type = 'T'"), everything.where("rec_type = 'Q'"))
        assert_same_rows(rows_of(S.latest_results(report_rows).select(want.columns)), rows_of(want))
        newest = report_rows.agg(F.max("batch_id")).first()[0]
        return sorted((r.trade_dt.day, r.event_seq_nb) for r in report_rows.where(F.col("batch_id") == newest).collect())

    quotes = [event("Q", monday, hour, 0, hour) for hour in range(9, 17)]
    later = [event("Q", tuesday, 9, 0, 1), event("Q", tuesday, 9, 0, 2, "NASDAQ")]
    trades = [event("T", monday, 9, 30, 101), event("T", monday, 12, 30, 102), event("T", monday, 15, 30, 103, "NASDAQ")]
    assert run(*quotes, *later, *trades) == [(17, h) for h in range(9, 17)] + [(18, 1), (18, 2)]
    assert run(event("Q", monday, 10, 30, 50)) == [(17, 50)]
    # Quotes up to the next trade at 12:30 have this one as their latest.
    assert run(event("T", monday, 10, 45, 104, price=12)) == [(17, 11), (17, 12)]
    # Quotes until 10:45 and after 15:15. Monday's last trades of both exchanges, at 15:15 and 15:30, are Tuesday's prior closes.
    assert run(event("T", monday, 9, 15, 105, price=9), event("T", monday, 15, 15, 106, price=14)) == [
        (17, 10), (17, 16), (17, 50), (18, 1), (18, 2)]


def test_restart_neither_loses_nor_repeats(spark, sf, split_root):
    out = tempfile.mkdtemp(prefix="ticktape-restart-")
    schema = spark.read.parquet(f"{sf}/landing_events.parquet").schema

    def stream():
        return S.parquet_stream(spark, f"{split_root}/landing_events.parquet", schema, 1)

    step = S.latest_versions_handler(f"{out}/trades", f"{out}/quotes")

    def crash_after_first(batch, batch_id):
        if batch_id > 0:
            raise RuntimeError("stopped")  # a stop in the middle of the stream
        step(batch, batch_id)

    first = S.start_latest_versions(stream(), f"{out}/trades", f"{out}/quotes", f"{out}/ckpt", crash_after_first)
    with pytest.raises(Exception):
        first.awaitTermination()
    partial = S._both_tables(spark, f"{out}/trades", f"{out}/quotes").count()
    assert partial > 0
    again = S.start_latest_versions(stream(), f"{out}/trades", f"{out}/quotes", f"{out}/ckpt")
    again.awaitTermination()
    got = rows_of(S._both_tables(spark, f"{out}/trades", f"{out}/quotes"))
    assert_same_rows(got, duck_rows(duck(sf), eod_sql.EOD_LOAD_SQL))
    assert len(os.listdir(f"{out}/ckpt/commits")) > 1


def test_report_batches_by_symbol_group(spark, sf):
    """Later batches touch only some symbols of known dates; the others' rows are kept."""
    root = tempfile.mkdtemp(prefix="ticktape-bysym-")
    for t in ["trades_eod", "quotes_eod"]:
        df = spark.read.parquet(f"{sf}/{t}.parquet").withColumn("_g", F.abs(F.hash("symbol")) % 3)
        for g in range(3):
            df.where(F.col("_g") == g).drop("_g").coalesce(1).write.mode("append").parquet(f"{root}/{t}.parquet")
    got = rows_of(S.stream_quote_report(spark, root, max_files_per_trigger=1))
    assert_same_rows(got, duck_rows(duck(sf), report.QUOTE_REPORT_SQL))


def test_ingest_resumes_without_losing_or_repeating_lines(spark, sf):
    from collections import Counter

    from ticktape.schema import FEED_LINE_SCHEMA

    src = tempfile.mkdtemp(prefix="ticktape-feedsrc-")
    out = tempfile.mkdtemp(prefix="ticktape-ingest-")
    feeds = {f: spark.read.parquet(f"{sf}/{f}_feed.parquet").withColumn("_g", F.col("line_id") % 3)
             for f in ("csv", "json")}

    def land(groups):
        for f, df in feeds.items():
            for g in groups:
                df.where(F.col("_g") == g).drop("_g").coalesce(1).write.mode("append").parquet(f"{src}/{f}")
        csv = S.parquet_stream(spark, f"{src}/csv", FEED_LINE_SCHEMA, 1)
        js = S.parquet_stream(spark, f"{src}/json", FEED_LINE_SCHEMA, 1)
        S.start_ingest(csv, js, f"{out}/landing", f"{out}/ckpt").awaitTermination()

    land([0])
    first = spark.read.parquet(f"{out}/landing").count()
    land([1, 2])
    got = Counter((r.feed, r.line_id, r.partition) for r in spark.read.parquet(f"{out}/landing").collect())
    want = Counter((r[0], r[1], r[14]) for r in duck_rows(duck(sf), S.STREAM_INGEST_FEEDS_SQL))
    assert 0 < first < sum(want.values())
    assert got == want


def test_results_of_a_single_batch_are_not_ranked(spark, sf):
    report = S.stream_quote_report(spark, sf)
    assert "Window" not in report._jdf.queryExecution().optimizedPlan().toString()
    assert report.count() == report.select(*KEY).distinct().count() > 0
