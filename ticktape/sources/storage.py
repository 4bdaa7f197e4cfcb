"""Writers for the landing table, reports and exports, at any Hadoop-compatible URI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_by_record_class(events: DataFrame, path: str) -> None:
    """Replace the landing table at ``path``, partitioned into classes T, Q and B."""
    events.write.mode("overwrite").partitionBy("partition").parquet(path)


def scan_record_class(spark: SparkSession, path: str, record_class: str) -> DataFrame:
    """Rows of one class of a landing table; the class filter prunes directories."""
    return spark.read.parquet(path).where(F.col("partition") == record_class)


def write_report(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a report unpartitioned; by default fail if ``path`` exists."""
    report.write.mode(mode).parquet(path)


def save_staging_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Save ``df`` as the named table at ``path``, replacing any earlier one."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return spark.table(name)


# Line feeds within a quoted text stay; a quote in it is doubled. Nulls have a mark, so that empty texts stay empty.
CSV_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"', "nullValue": "\\N"}


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line; timestamps keep every microsecond, texts their white space and line breaks."""
    (df.write.mode("errorifexists").option("header", True).options(**CSV_TEXT)
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
       .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
       .option("dateFormat", "yyyy-MM-dd")
       .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("multiLine", True).options(**CSV_TEXT)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path))


def publish_dataset(spark: SparkSession, src: str, dst: str, partition_by: str = "trade_dt") -> DataFrame:
    """Copy a date-partitioned table to another store with a distributed read and write."""
    spark.read.parquet(src).write.mode("errorifexists").partitionBy(partition_by).parquet(dst)
    return spark.read.parquet(dst)
