"""Round trips through the file layouts the jobs read and write."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from ticktape.plans.ingest import ingest_csv
from ticktape.sources.feeds import read_feed_lines, scan_feed_files
from ticktape.sources.dated_tables import read_dated, replace_dates
from ticktape.sources.storage import export_csv, publish_dataset, read_csv_export

from .conftest import rows_of


def test_text_feed_files_round_trip(spark, sf):
    root = tempfile.mkdtemp(prefix="ticktape-feeds-")
    lines = read_feed_lines(spark, sf, "csv")
    dates = [r.feed_dt for r in lines.select("feed_dt").distinct().collect()]
    for d in dates:
        (lines.where(F.col("feed_dt") == d).orderBy("line_no").select("line").coalesce(1)
         .write.text(f"{root}/csv/{d.isoformat()}/NYSE"))
    scanned = scan_feed_files(spark, root, "csv", "NYSE", dates)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        found = scan_feed_files(spark, root, "csv").orderBy("feed_dt", "line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # Files are split, and lines still have their places.
    places = [(r.feed_dt, r.line_no) for r in found]
    assert places == [(d, i + 1) for d in sorted(dates) for i in range(sum(r[0] == d for r in places))]
    assert Counter(r.line for r in scanned.collect()) == Counter(r.line for r in lines.collect())
    assert {r.feed_dt for r in scanned.select("feed_dt").distinct().collect()} == set(dates)
    parsed = ingest_csv(scanned).groupBy("partition").count().collect()
    expected = ingest_csv(lines).groupBy("partition").count().collect()
    assert sorted(parsed) == sorted(expected)


def test_date_partitions_replace_only_given_dates(spark, sf):
    path = tempfile.mkdtemp(prefix="ticktape-eod-") + "/trades"
    trades = spark.read.parquet(f"{sf}/trades_eod.parquet")
    replace_dates(trades, path)
    dates = sorted(r.trade_dt for r in trades.select("trade_dt").distinct().collect())
    first, second = dates[0], dates[1]
    # Reload the first date with its own rows and clear the second (no rows for it).
    replace_dates(trades.where(F.col("trade_dt") == first), path, [first, second])
    after = read_dated(spark, path)
    assert after.where(F.col("trade_dt") == second).count() == 0
    assert after.count() == trades.count() - trades.where(F.col("trade_dt") == second).count()
    assert after.where(F.col("trade_dt") == first).count() == trades.where(F.col("trade_dt") == first).count()


def test_publish_and_csv_export_round_trip(spark, sf):
    out = tempfile.mkdtemp(prefix="ticktape-copy-")
    trades = spark.read.parquet(f"{sf}/trades_eod.parquet")
    copied = publish_dataset(spark, f"{sf}/trades_eod.parquet", f"{out}/trades")
    assert rows_of(copied.select(*trades.columns)) == rows_of(trades)
    export_csv(trades, f"{out}/csv")
    back = read_csv_export(spark, f"{out}/csv", trades.schema)
    assert rows_of(back) == rows_of(trades)


def test_report_writer_refuses_an_existing_path(spark, sf):
    import pytest
    from pyspark.errors import AnalysisException

    from ticktape.sources.storage import write_report

    path = tempfile.mkdtemp(prefix="ticktape-report-") + "/report"
    df = spark.read.parquet(f"{sf}/trades_eod.parquet").limit(5)
    write_report(df, path)
    with pytest.raises(AnalysisException):
        write_report(df, path)
    write_report(df.limit(2), path, mode="overwrite")
    assert spark.read.parquet(path).count() == 2


def test_staging_table_is_replaced(spark, sf):
    from ticktape.sources.storage import save_staging_table

    out = tempfile.mkdtemp(prefix="ticktape-staging-")
    df = spark.read.parquet(f"{sf}/trades_eod.parquet")
    save_staging_table(df.limit(7), "ticktape_test_stage", f"{out}/a")
    again = save_staging_table(df.limit(3), "ticktape_test_stage", f"{out}/b")
    assert again.count() == 3 and spark.table("ticktape_test_stage").count() == 3
