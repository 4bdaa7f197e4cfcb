"""Connected components of a graph of any size, from its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ticktape.llm.tables import RunTables


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each row of ``a, b`` with ``least``, the smallest of ``a`` and all that it is linked to."""
    return links.join(links.groupBy("a").agg(F.min(F.least("a", "b")).alias("least")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in the first two columns of ``links``.

    The component is the smallest id that can be reached. Rounds of "large star,
    small star" hang every id under ever smaller ones until each hangs directly
    under its component; long chains halve with every round. No task ever holds
    all links of an id. Repeated links, links in both directions and links of an
    id to itself are fine; links with a null end are not links.
    """
    run = RunTables(links.sparkSession, "components")
    a, b = links.columns[:2]
    given = run.save(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                     .where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct(), "links")
    state, alone, before, number = given.where("a != b"), given.where("a = b"), None, 0
    while True:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_smallest(large).select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
        seen, number = Observation(), number + 1
        after = run.save(small.select("x.a", "x.b").where("a != b").distinct().observe(
            seen, F.count("*").alias("rows"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")),
            f"round-{number}")
        if number > 1:
            run.drop(state)
        state = after
        if seen.get == before:
            break
        before = seen.get
    tops = state.select(F.col("b").alias("id")).unionByName(alone.select(F.col("a").alias("id")))
    return state.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        tops.distinct().join(state.select(F.col("a").alias("id")), "id", "left_anti").select("id", F.col("id").alias("component")))
