"""Runs without any matching rows, and lines that only look right."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticktape.functions.parsing import parse_csv_lines, parse_json_lines
from ticktape.plans import analytics, eod, ingest, report
from ticktape.sources.storage import export_csv, read_csv_export
from ticktape.sources.tables import read_landing

ABSENT = [dt.date(1999, 1, 4)]
# Feed lines made up for the test.
TRADE_JSON = ('{"event_type":"T","trade_dt":"2030-06-18","symbol":"AAAB","exchange":"NASDAQ","event_tm":'
              '"2030-06-18 10:00:00.000001","event_seq_nb":1,"file_tm":"2030-06-18 10:00:01.000001","price":%s}')
TRADE_CSV = "2030-06-18,2030-06-18 10:00:01.000001,T,AAAB,2030-06-18 10:00:00.000001,1,NYSE,10.5"


@pytest.mark.parametrize("line, good", [
    (TRADE_JSON % "12.5", True), (TRADE_JSON % '"1,000"', False), (TRADE_JSON % '"12.5"', False),
    (TRADE_JSON % "12.5" + ' {"x":1}', False), (TRADE_JSON % "12.5" + "junk}", False),
    (TRADE_JSON % "12.5" + "," + TRADE_JSON % "12.5", False),
    (TRADE_JSON % '12.5,"raw":{"price":"12.5"}', True), (TRADE_JSON % '12.5,"bid_pr":"n/a"', True),
    (TRADE_JSON % '"12.5","raw":{"price":12.5}', False)])
def test_json_lines_hold_one_strict_object(spark, line, good):
    rows = parse_json_lines(spark.createDataFrame([(line,)], "line string")).collect()
    assert [r.partition for r in rows] == ["T" if good else "B"]


@pytest.mark.parametrize("end, expected", [("", "T"), ("\n", "B"), ("\r", "B"), (",more", "T")])
def test_csv_fields_have_no_line_ends(spark, end, expected):
    assert parse_csv_lines(spark.createDataFrame([(TRADE_CSV + end,)], "line string")).first().partition == expected


def test_dates_without_rows(spark, sf):
    assert ingest.ingest_feeds(spark, sf, ABSENT).count() == 0
    assert eod.eod_load(spark, sf, ABSENT).count() == 0
    assert report.quote_report_for_dates(spark, sf, ABSENT).count() == 0


def test_load_without_quotes(spark, sf, tmp_path):
    trades = read_landing(spark, sf).where(F.col("partition") == "T")
    eod.job_eod_load(trades, f"{tmp_path}/t", f"{tmp_path}/q")
    loaded = eod.eod_rows(spark, f"{tmp_path}/t", f"{tmp_path}/q")
    assert {r.rec_type for r in loaded.select("rec_type").distinct().collect()} == {"T"}


def test_one_given_value_is_used(spark, sf):
    rows = analytics.symbol_moving_avg(spark, sf, symbol="ZBLM").select("symbol").distinct().collect()
    assert [r.symbol for r in rows] == ["ZBLM"]


def test_csv_export_keeps_texts(spark, tmp_path):
    rows = [(" A ", 1), ("B\nC", 2), ('D"E', 3), ("F,G", 4), ("", 5), (None, 6)]
    table = spark.createDataFrame(rows, "symbol string, n int")
    export_csv(table, f"{tmp_path}/out")
    assert sorted(map(tuple, read_csv_export(spark, f"{tmp_path}/out", table.schema).collect()), key=str) == sorted(rows, key=str)
