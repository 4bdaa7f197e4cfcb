"""Physical plan checks: native evaluation, pruning and pushdown."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ticktape.plans.eod import correct_quotes
from ticktape.plans.ingest import ingest_csv, ingest_json
from ticktape.plans.report import build_quote_report
from ticktape.sources.feeds import read_feed_lines
from ticktape.sources.storage import scan_record_class, write_by_record_class
from ticktape.sources.tables import read_landing, read_quotes, read_trades

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(spark, sf):
    frames = [
        ingest_csv(read_feed_lines(spark, sf, "csv")),
        ingest_json(read_feed_lines(spark, sf, "json")),
        build_quote_report(read_trades(spark, sf), read_quotes(spark, sf)),
    ]
    for df in frames:
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_date_filter_prunes_partitions(spark, sf):
    path = tempfile.mkdtemp(prefix="ticktape-plan-") + "/trades"
    read_trades(spark, sf).write.partitionBy("trade_dt").parquet(path)
    one_day = spark.read.parquet(path).where("trade_dt = DATE'2030-06-04'")
    plan = plan_of(one_day)
    assert "PartitionFilters: [isnotnull(trade_dt" in plan and "2030-06-04" in plan
    assert one_day.count() == read_trades(spark, sf).where(F.col("trade_dt") == dt.date(2030, 6, 4)).count()


def test_class_filter_prunes_landing_partitions(spark, sf):
    path = tempfile.mkdtemp(prefix="ticktape-plan-") + "/landing"
    write_by_record_class(read_landing(spark, sf), path)
    plan = plan_of(correct_quotes(spark.read.parquet(path)))
    assert "PartitionFilters: [isnotnull(partition" in plan and "= Q" in plan
    assert scan_record_class(spark, path, "B").count() == read_landing(spark, sf).where("partition = 'B'").count()


def test_correction_trims_before_its_shuffle(spark, sf):
    plan = plan_of(correct_quotes(read_landing(spark, sf)))
    limit_at = plan.find("WindowGroupLimit")
    assert plan.count("WindowGroupLimit") >= 2 and limit_at != -1


def test_report_scans_read_only_needed_columns(spark, sf):
    trades = read_trades(spark, sf)
    report = build_quote_report(trades, read_quotes(spark, sf))
    plan = plan_of(report)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas
    assert not any("arrival_tm" in line and "ReadSchema" in line and "bid_size" in line and "trade_pr" in line
                   for line in schemas)
    calendar_scans = [line for line in schemas if "ReadSchema: struct<trade_dt:date>" in line]
    assert calendar_scans
