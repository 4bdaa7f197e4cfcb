"""Daily runs from text files into one lasting report, stopped and repeated. All feed lines are made up for the tests."""

import datetime as dt

import pytest

from ticktape.operators.calendar import trading_calendar
from ticktape.plans import eod, jobs, restatements
from ticktape.plans.report import build_quote_report
from ticktape.schema import REPORT_COLUMNS
from ticktape.sources.dated_tables import read_dated
from ticktape.sources.feeds import scan_feed_files
from ticktape.sources.tables import read_quotes, read_trades

from .conftest import assert_same_rows, duck, duck_rows, rows_of


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def days(spark, sf):
    """The last stored trading day, and the next two calendar days."""
    last = trading_calendar(read_trades(spark, sf)).agg({"trade_dt": "max"}).first()[0]
    return [last, last + dt.timedelta(1), last + dt.timedelta(2)]


@pytest.fixture(scope="module")
def files(spark, sf, days, tmp_path_factory):
    """Two feed days: a new trading day, then another with a late correction of the last stored one."""
    root = tmp_path_factory.mktemp("feeds")

    def trade(day, arrival, symbol, seq, price):
        return f"{day},{arrival} 18:00:00.0,T,{symbol},{day} 10:00:00.5,{seq},NYSE,{price}"

    def quote(day, arrival, symbol, seq, bid):
        return f"{day},{arrival} 18:00:00.0,Q,{symbol},{day} 10:00:01.5,{seq},NYSE,{bid},1,{bid + 1},2"

    texts = {days[1]: "﻿" + "\r\n".join([trade(days[1], days[1], "NEWA", 1, 10), quote(days[1], days[1], "NEWA", 2, 9), "junk", ""]),
             days[2]: "\n".join([quote(days[2], days[2], "NEWA", 1, 11), quote(days[0], days[2], "NEWA", 7, 5), ""])}
    for day, text in texts.items():
        folder = root / "csv" / day.isoformat() / "NYSE"
        folder.mkdir(parents=True)
        (folder / "feed 1.txt").write_bytes(text.encode())
    return str(root)


def run_all(spark, sf, files, out):
    trades, quotes = jobs.stage_both(spark, sf, out)
    jobs.job_start_report(spark, trades, quotes, f"{out}/report")
    return trades, quotes, f"{out}/report"


def test_lines_and_places(spark, files, days):
    rows = scan_feed_files(spark, files, "csv", dates=[days[1]]).orderBy("line_no").collect()
    assert [(r.line_no, r.line[:10], r.exchange, r.file_name) for r in rows] == [
        (1, str(days[1]), "NYSE", "feed 1.txt"), (2, str(days[1]), "NYSE", "feed 1.txt"), (3, "junk", "NYSE", "feed 1.txt")]
    assert scan_feed_files(spark, files, "json").count() == 0
    assert scan_feed_files(spark, files, "csv", "OTHER").count() == 0


def test_runs_keep_one_report(spark, sf, files, days, tmp_path, monkeypatch):
    trades, quotes, report = run_all(spark, sf, files, str(tmp_path))
    first = rows_of(read_dated(spark, report))
    jobs.job_daily_run(spark, files, days[1], trades, quotes, report, f"{tmp_path}/run-1")
    second = {r.trade_dt: r.run_dt for r in read_dated(spark, report).select("trade_dt", "run_dt").distinct().collect()}
    assert {d for d, run in second.items() if run} == {days[1]}
    assert rows_of(read_dated(spark, report).where("run_dt is null")) == first

    def stop(*_, **__):
        raise Stopped

    # The second day's run stops before its merge, then after it, and is repeated.
    for step in ("merge_landing", "build_quote_report", "replace_dates"):
        with monkeypatch.context() as patch:
            patch.setattr(jobs, step, stop)
            with pytest.raises(Stopped):
                jobs.job_daily_run(spark, files, days[2], trades, quotes, report, f"{tmp_path}/run-2")
        assert {r.run_dt for r in read_dated(spark, report).select("run_dt").distinct().collect()} == {None, days[1]}
    for _ in range(2):
        changed = jobs.job_daily_run(spark, files, days[2], trades, quotes, report, f"{tmp_path}/run-2")
        assert changed == days
        whole = build_quote_report(read_dated(spark, trades), read_dated(spark, quotes))
        assert rows_of(read_dated(spark, report).select(*REPORT_COLUMNS)) == rows_of(whole)
        assert {r.run_dt for r in read_dated(spark, report).where(f"trade_dt >= '{days[0]}'").select("run_dt").collect()} == {days[2]}


def test_stored_tables_are_checked_once_for_all_days(spark, sf, files, tmp_path, monkeypatch):
    trades, quotes, report = run_all(spark, sf, files, str(tmp_path))
    check, checked = eod.require_unique_keys, []

    def counted(table, path, *rest):
        checked.append(path)
        return check(table, path, *rest)

    monkeypatch.setattr(eod, "require_unique_keys", counted)
    jobs.run_days(spark, files, trades, quotes, report, f"{tmp_path}/runs")
    assert sorted(checked) == sorted([trades, quotes])


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_restatements(spark, request, folder):
    root = request.getfixturevalue(folder)
    found = rows_of(restatements.report_restatements(spark, root))
    assert found
    assert_same_rows(found, duck_rows(duck(root), restatements.REPORT_RESTATEMENTS_SQL), rel=1e-9)


def test_changed_values(spark):
    schema = "id int, a double, b int"
    before = spark.createDataFrame([(1, 1.0, 1), (2, None, 2), (3, 3.0, 3), (4, None, None)], schema)
    after = spark.createDataFrame([(1, 1.0 + 1e-12, 2), (2, 2.0, 2), (4, None, None), (5, 5.0, 5)], schema)
    assert rows_of(restatements.changed_values(before, after, ["id"], ["a", "b"])) == [(1, "b", 1.0, 2.0), (2, "a", None, 2.0)]
