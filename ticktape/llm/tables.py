"""Helpers shared by the operators: tables for one run, and distributed prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticktape.session import run_dir

#: Rows that one window or Python task holds at most, as a target for splitting.
ROWS_PER_PIECE = 20_000


class RunTables:
    """Intermediate Parquet tables of one run, in the folder all executors share.

    A written table cuts the lineage: when an executor is lost, its tasks read
    the table again instead of repeating everything before it. ``drop`` removes
    a table that this object wrote and that no later step reads.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_dir(spark, job)
        self.count = 0
        self.paths: dict[int, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count:03d}-{name}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(out)] = path
        return out

    def drop(self, df: DataFrame) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(df)))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def with_prefix_sums(df: DataFrame, group: list[str], piece: str, order: list[Column | str],
                     **values: Column) -> DataFrame:
    """Add, for every name in ``values``, the sum of its column over the earlier rows of ``group``.

    Rows are ordered by ``piece`` and then by ``order``. Each piece is summed by
    itself and the pieces' totals are carried over, so that a group of any size
    is spread over as many tasks as it has pieces. Group and piece columns must
    not be null.
    """
    keys = [*group, piece]
    totals = df.groupBy(*keys).agg(*[F.sum(v).alias(f"_{k}_total") for k, v in values.items()])
    before = Window.partitionBy(*group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, *[F.coalesce(F.sum(f"_{k}_total").over(before), F.lit(0)).alias(f"_{k}_before")
                                     for k in values])
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = df.select("*", *[(F.sum(v).over(inside) - v).alias(f"_{k}_inside") for k, v in values.items()])
    return summed.join(carried, keys).select(
        *df.columns, *[(F.col(f"_{k}_inside") + F.col(f"_{k}_before")).alias(k) for k in values])


def with_places(run: RunTables, df: DataFrame, group: str, order: list[Column | str]) -> DataFrame:
    """Add every row's ``place`` in its ``group`` by ``order``, from 0, and the ``size`` of the group.

    Rows are dealt out by range, so that a group of any size is spread over many
    tasks. ``group`` must not be null.
    """
    ranged = run.save(df.repartitionByRange(group, *order).withColumn("_piece", F.spark_partition_id()), "ranged")
    whole = Window.partitionBy(group)
    pieces = ranged.groupBy(group, "_piece").agg(F.count("*").alias("_n")).select(
        group, "_piece", F.sum("_n").over(whole).alias("size"),
        (F.sum("_n").over(whole.orderBy("_piece").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_ahead"))
    inside = Window.partitionBy(group, "_piece").orderBy(*order)
    return (ranged.withColumn("_nth", F.row_number().over(inside)).join(pieces, [group, "_piece"])
            .select(*df.columns, (F.col("_ahead") + F.col("_nth") - 1).alias("place"), "size"))
