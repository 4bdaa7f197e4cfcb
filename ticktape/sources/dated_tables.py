"""Tables kept by trade date, whose dates are replaced or added to safely.

Every write adds a folder ``run=<id>/trade_dt=<date>/`` and touches no earlier
one. A small list in ``_current`` then names the folders that hold each date,
and readers follow the latest list. A job stopped at any point therefore leaves
the table as it was, and its rerun starts from there. A table has one writer at
a time. Folders that the latest list doesn't name are no longer read by new jobs
and can be removed by the store's retention policy.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "trade_dt="


def _open_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, sorted; none if it doesn't exist."""
    p, fs = _open_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def _latest_list(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Number and content of the latest list; number 0 where the table doesn't exist yet."""
    numbers = [int(n) for n in names_in(spark, f"{path}/_current") if n.isdigit()]
    if not numbers:
        return 0, {"dates": {}}
    p, fs = _open_path(spark, f"{path}/_current/{max(numbers):012d}")
    stream = fs.open(p)
    try:
        return max(numbers), json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def table_exists(spark: SparkSession, path: str) -> bool:
    return _latest_list(spark, path)[0] > 0


def _dates(names: Iterable[str]) -> set[_dt.date]:
    values = (n.removeprefix(_PREFIX) for n in names)
    return {_dt.date.fromisoformat(v) for v in values if v[:1].isdigit()}


def stored_dates(spark: SparkSession, path: str) -> set[_dt.date]:
    """The trade dates that the table holds, read from its list alone."""
    return _dates(_latest_list(spark, path)[1]["dates"])


def written_once(spark: SparkSession, path: str) -> bool:
    """Whether every date of the table has rows of one write only."""
    return all(len(runs) == 1 for runs in _latest_list(spark, path)[1]["dates"].values())


def _read(spark: SparkSession, path: str, schema: dict, dates: dict[str, list[str]]) -> DataFrame:
    schema = T.StructType.fromJson(schema)
    if not dates:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/{run}/{date}" for date, runs in sorted(dates.items()) for run in runs]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(schema.names)


def read_dated(spark: SparkSession, path: str) -> DataFrame:
    """The table as its latest list has it; filters on ``trade_dt`` select folders."""
    number, current = _latest_list(spark, path)
    if not number:
        raise FileNotFoundError(f"no table at {path}")
    return _read(spark, path, current["schema"], current["dates"])


def write_run(df: DataFrame, path: str) -> str:
    """Write ``df`` beside the table's current rows; no reader sees it before :func:`publish_run`.

    Rows are gathered by date first, so that a date gets few files; a large
    date is still written by many tasks.
    """
    run = f"run={uuid.uuid4().hex}"
    df.hint("rebalance", "trade_dt").write.partitionBy("trade_dt").parquet(f"{path}/{run}")
    return run


def _run_dates(spark: SparkSession, path: str, run: str) -> list[str]:
    return [date for date in names_in(spark, f"{path}/{run}") if date.startswith(_PREFIX)]


def publish_run(df: DataFrame, path: str, run: str, dates: Iterable[_dt.date] = (),
                kept: dict[str, list[str]] | None = None) -> None:
    """Let ``run``, written from ``df``, replace the dates it holds; others of ``dates`` end up empty.

    ``kept`` names the runs of each date that stay beside it instead.
    """
    spark = df.sparkSession
    number, current = _latest_list(spark, path)
    written = _run_dates(spark, path, run)
    if kept is None:
        gone = {*written, *(f"{_PREFIX}{d.isoformat()}" for d in dates)}
        kept = {date: runs for date, runs in current["dates"].items() if date not in gone}
    live = kept | {date: [*kept.get(date, []), run] for date in written}
    text = json.dumps({"schema": df.schema.jsonValue(), "dates": {date: runs for date, runs in live.items() if runs}})
    draft, fs = _open_path(spark, f"{path}/_current/draft-{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.rename(draft, _open_path(spark, f"{path}/_current/{number + 1:012d}")[0]):
        raise RuntimeError(f"another job has changed {path}")


def replace_dates(df: DataFrame, path: str, dates: Iterable[_dt.date] = ()) -> None:
    """Replace the trade dates of ``df`` in the table at ``path``, made if need be.

    Those of ``dates`` without a row in ``df`` end up empty; other dates stay as they are.
    ``df`` may read the table itself.
    """
    publish_run(df, path, write_run(df, path), dates)


def add_rows(df: DataFrame, path: str) -> list[_dt.date]:
    """Add ``df`` to the table at ``path``, made if need be; returns the dates it has rows for.

    Only ``df`` is written.
    """
    spark, run = df.sparkSession, write_run(df, path)
    added = _run_dates(spark, path, run)
    if added:
        publish_run(df, path, run, (), _latest_list(spark, path)[1]["dates"])
    return sorted(_dates(added))
