"""Stream sources over stored tables and feed line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ticktape.sources.tables import table_path


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files at ``path`` (a folder new files land in, or one file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # A file source takes a folder or a glob; a one-character class makes a
        # glob that matches exactly this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of a table of a data folder, with the schema of its stored files."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    return parquet_stream(spark, path, schema, max_files_per_trigger)
