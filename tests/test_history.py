"""Record histories and withdrawn feed files. All feed lines are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from ticktape.operators.corrections import latest_versions
from ticktape.plans import history
from ticktape.schema import EVENT_SCHEMA, FEED_LINE_SCHEMA, QUOTE_COLUMNS, TRADE_COLUMNS
from ticktape.sources.dated_tables import read_dated, replace_dates
from ticktape.sources.tables import read_quotes, read_trades

from .conftest import assert_same_rows, duck, duck_rows, rows_of

DAY, NEXT = dt.date(2020, 8, 5), dt.date(2020, 8, 6)
AT = dt.datetime(2020, 8, 5, 10)
FAULTY = history.FeedFile("csv", DAY, "X", "b.txt")


@pytest.mark.parametrize("query,sql", [(history.record_history, history.RECORD_HISTORY_SQL),
                                       (history.withdraw_feed_file, history.WITHDRAW_FEED_FILE_SQL)], ids=["history", "withdrawal"])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_queries(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    found = rows_of(query(spark, root))
    assert found
    assert_same_rows(found, duck_rows(duck(root), sql))


def test_history_holds_past_states(spark, sf):
    trades, quotes = read_trades(spark, sf), read_quotes(spark, sf)
    landed = history.landed_versions(spark.read.parquet(f"{sf}/landing_events.parquet"))
    versions = history.stored_versions(trades, quotes).unionByName(landed)
    periods = history.version_periods(versions).cache()
    moment = versions.selectExpr("percentile_approx(unix_micros(cast(arrival_tm as timestamp)), 0.5)").first()[0]
    moment = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=moment)
    columns = [*history.RECORD, *history.VALUES]
    known = latest_versions(versions.where(versions["arrival_tm"] <= moment), per_rec_type=True).select(*columns)
    assert rows_of(history.as_known_at(periods, moment).select(*columns)) == rows_of(known)
    periods.unpersist()


def trade(seq, arrival, price, day=DAY):
    return f"{day},{DAY} {arrival}:00:00.0,T,SYMA,{day} 10:00:00.0,{seq},X,{price}"


@pytest.fixture
def loaded(spark, tmp_path):
    """Three stored trades on two days, and the same tables after two files; the second one is faulty."""
    texts = [("a.txt", trade(2, 12, 20)), ("a.txt", trade(4, 12, 40)), ("b.txt", trade(1, 13, 99)), ("b.txt", trade(2, 13, 99)),
             ("b.txt", trade(3, 13, 99)), ("b.txt", trade(4, 12, 40)), ("b.txt", "junk")]
    lines = spark.createDataFrame([(i, DAY, "X", name, i, line) for i, (name, line) in enumerate(texts)], FEED_LINE_SCHEMA)
    stored = spark.createDataFrame(
        [("T", day, "SYMA", "X", dt.datetime.combine(day, AT.time()), seq, AT, Decimal(10)) for seq, day in ((1, DAY), (5, DAY), (1, NEXT))],
        "rec_type string, trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb long, "
        "arrival_tm timestamp_ntz, trade_pr decimal(18,6)")
    quotes = spark.createDataFrame([], StructType([EVENT_SCHEMA[c] for c in QUOTE_COLUMNS]))
    versions = history.stored_versions(stored, quotes)
    full = versions.unionByName(history.landed_versions(history.parse_feeds(lines, lines.limit(0))))
    paths = f"{tmp_path}/trades", f"{tmp_path}/quotes"
    replace_dates(latest_versions(full).select(*TRADE_COLUMNS), paths[0])
    replace_dates(quotes, paths[1])
    return versions, lines, lines.limit(0), paths, f"{tmp_path}/changes"


def prices(spark, path):
    return {(r.trade_dt, r.event_seq_nb): int(r.trade_pr) for r in read_dated(spark, path).collect()}


def test_withdrawal_stopped_and_repeated(spark, loaded, monkeypatch):
    versions, csv_lines, json_lines, paths, changes = loaded
    assert prices(spark, paths[0]) == {(DAY, 1): 99, (DAY, 2): 99, (DAY, 3): 99, (DAY, 4): 40, (DAY, 5): 10, (NEXT, 1): 10}

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(history, "replace_dates", stop)
        with pytest.raises(RuntimeError):
            history.job_withdraw_file(spark, versions, csv_lines, json_lines, FAULTY, *paths, changes)
    assert prices(spark, paths[0])[DAY, 1] == 99
    rewritten = []
    monkeypatch.setattr(history, "replace_dates", lambda df, path, dates: (rewritten.append(dates), replace_dates(df, path, dates)))
    for _ in range(2):
        history.job_withdraw_file(spark, versions, csv_lines, json_lines, FAULTY, *paths, changes)
        assert prices(spark, paths[0]) == {(DAY, 1): 10, (DAY, 2): 20, (DAY, 4): 40, (DAY, 5): 10, (NEXT, 1): 10}
        found = {(r.action, r.event_seq_nb, r.trade_pr) for r in spark.read.parquet(changes).collect()}
        assert found == {("restored", 1, 10), ("restored", 2, 20), ("removed", 3, None)}
    assert rewritten == [[DAY], [DAY]]


def test_unknown_file_changes_nothing(spark, loaded):
    versions, csv_lines, json_lines, _, _ = loaded
    assert history.withdrawn_records(versions, csv_lines, json_lines, FAULTY._replace(file_name="B.txt")).count() == 0


def test_feeds_are_parsed_before_versions_are_chosen(spark, sf):
    csv, json = (history.read_feed_lines(spark, sf, feed) for feed in (history.CSV, history.JSON))
    stored = history.stored_versions(read_trades(spark, sf), read_quotes(spark, sf))
    for found in (history.record_history(spark, sf), history.withdrawn_records(stored, csv, json, history.first_file(csv, json))):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "rec_type" in plan and "split(" not in plan and "json" not in plan.lower()
