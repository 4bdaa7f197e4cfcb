"""Jobs stopped between writing new rows and switching to them."""

import pytest
from pyspark.sql import functions as F

from ticktape.plans import eod
from ticktape.schema import TRADE
from ticktape.sources import dated_tables
from ticktape.sources.dated_tables import read_dated, replace_dates, stored_dates
from ticktape.sources.tables import read_landing, read_trades
from ticktape.streaming import jobs as streaming

from .conftest import rows_of


class Stopped(Exception):
    pass


def _stop(*_):
    raise Stopped


def test_a_stopped_merge_changes_nothing(spark, sf, tmp_path, monkeypatch):
    path, incoming = f"{tmp_path}/trades", eod.incoming_versions(read_landing(spark, sf), TRADE)
    replace_dates(read_trades(spark, sf), path)
    before = rows_of(read_dated(spark, path))
    with monkeypatch.context() as stop:
        stop.setattr(eod, "publish_run", _stop)
        with pytest.raises(Stopped):
            eod.merge_into_table(spark, path, incoming, TRADE)
    assert rows_of(read_dated(spark, path)) == before
    eod.merge_into_table(spark, path, incoming, TRADE)
    assert rows_of(read_dated(spark, path)) == rows_of(eod.merge_late_trade_corrections(spark, sf))


def test_a_stopped_first_write_of_a_stream(spark, sf, tmp_path, monkeypatch):
    def start():
        schema = read_landing(spark, sf).schema
        landing = streaming.parquet_stream(spark, f"{sf}/landing_events.parquet", schema, None)
        streaming.start_latest_versions(landing, f"{tmp_path}/t", f"{tmp_path}/q", f"{tmp_path}/c").awaitTermination()

    with monkeypatch.context() as stop:
        stop.setattr(dated_tables, "publish_run", _stop)
        with pytest.raises(Exception, match="Stopped"):
            start()
    assert not dated_tables.table_exists(spark, f"{tmp_path}/t")
    start()
    assert (rows_of(streaming._both_tables(spark, f"{tmp_path}/t", f"{tmp_path}/q"))
            == rows_of(streaming.stream_latest_versions(spark, sf)))


def test_a_date_gets_few_files_and_filters_select_folders(spark, sf, tmp_path):
    path = f"{tmp_path}/trades"
    replace_dates(read_trades(spark, sf).repartition(8), path)
    dates = stored_dates(spark, path)
    assert len(read_dated(spark, path).inputFiles()) <= 2 * len(dates)
    day = read_dated(spark, path).where(F.col("trade_dt") == min(dates))
    assert "PartitionFilters: [isnotnull(trade_dt" in day._jdf.queryExecution().executedPlan().toString()


def test_duplicate_key_in_an_untouched_date_stops_the_merge(spark, sf, tmp_path):
    path, trades = f"{tmp_path}/trades", read_trades(spark, sf)
    first = trades.select(F.min("trade_dt")).first()[0]
    good = eod.latest_versions(trades)
    replace_dates(good.unionByName(good.where(F.col("trade_dt") == first).limit(1)), path)
    incoming = eod.incoming_versions(read_landing(spark, sf), TRADE).where(F.col("trade_dt") > first)
    with pytest.raises(ValueError):
        eod.merge_into_table(spark, path, incoming, TRADE)
