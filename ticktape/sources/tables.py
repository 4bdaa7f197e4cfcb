"""Reading the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``;
each may be a single file or a (date-partitioned) directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticktape.schema import QUOTE_COLUMNS, TRADE_COLUMNS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_trades(spark: SparkSession, root: str, name: str = "trades_eod") -> DataFrame:
    """Stored trades, in the trade column order."""
    return read_table(spark, root, name).select(*TRADE_COLUMNS)


def read_quotes(spark: SparkSession, root: str, name: str = "quotes_eod") -> DataFrame:
    """Stored quotes, in the quote column order."""
    return read_table(spark, root, name).select(*QUOTE_COLUMNS)


def read_landing(spark: SparkSession, root: str, name: str = "landing_events") -> DataFrame:
    return read_table(spark, root, name)
