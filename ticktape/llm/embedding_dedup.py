"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, connected components.

Each of several tables hashes a vector to the signs of its products with random
hyperplanes. Vectors that share a table's hash are compared exactly. The number
of hyperplanes follows the number of vectors, and the number of tables follows
from it and the wanted recall, so that buckets stay small at any size.
"""

from __future__ import annotations

from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.components import connected_components
from ticktape.llm.runs import apply_to_groups
from ticktape.llm.tables import RunTables, read

MIN_COSINE = 0.98
#: Chance at least that a pair of exactly the least cosine shares a bucket.
RECALL = 0.9999
#: Vectors of the largest label that a bucket holds on average, at most.
BUCKET = 128
#: Larger buckets are compared block by block.
BLOCK = 1024


def tables_needed(vectors: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Hyperplanes for each table, and tables, for so many vectors of one label."""
    planes = min(60, max(1, ceil(log2(max(vectors, 1) / BUCKET)) if vectors > BUCKET else 1))
    together = (1 - acos(min_cosine) / pi) ** planes
    return planes, max(1, ceil(log(1 - recall) / log(1 - together)))


def _linked(batch: pa.RecordBatch, min_cosine: float) -> pa.RecordBatch | None:
    """The links of one pair of blocks of a bucket, summed up for each vector."""
    if batch.num_rows < 2:
        return None
    ids = batch.column("id").to_numpy()
    x = np.stack(batch.column("embedding").to_numpy(zero_copy_only=False)).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
    i, j = np.nonzero(np.triu(x @ x.T >= min_cosine, 1))
    low, high = batch.column("low")[0].as_py(), batch.column("high")[0].as_py()
    if low != high:
        block = batch.column("block").to_numpy()
        across = block[i] != block[j]
        i, j = i[across], j[across]
    if not len(i):
        return None
    # A pair counts in the first table that finds it.
    table, hashes = batch.column("table")[0].as_py(), np.stack(batch.column("hashes").to_numpy(zero_copy_only=False))
    new = np.ones(len(i), bool)
    for t in range(table):
        new &= hashes[i, t] != hashes[j, t]
    i, j = i[new], j[new]
    copies, links, root = batch.column("copies").to_numpy(), np.zeros(len(ids), np.int64), ids.copy()
    np.add.at(links, i, copies[j])
    np.add.at(links, j, copies[i])
    while True:
        least = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, i, least)
        np.minimum.at(root, j, least)
        if (root == before).all():
            break
    own = links > 0
    return pa.record_batch({"id": ids[own], "links": links[own], "root": root[own]})


def near_duplicates(embeddings: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL,
                    seed: int = 11) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings`` (``vec_id, embedding, label``).

    Rows of one label whose vectors have at least the given cosine are linked.
    ``n_links`` counts a row's links and ``component_id`` is the smallest
    ``vec_id`` that it reaches, its own included. Equal vectors are compared
    once and count as often as they occur. Rows with a null label, or with a
    vector that is null, empty, zero or holds null or non-finite numbers, have
    no links; vectors of different lengths aren't linked.
    """
    spark = embeddings.sparkSession
    run = RunTables(spark, "embedding-dedup")
    values = F.col("embedding").cast("array<double>")
    sound = (F.col("label").isNotNull() & (F.size("embedding") > 0)
             & F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
             & F.exists(values, lambda v: v != 0))
    keys = ["label", "length", "hash1", "hash2"]
    rows = embeddings.select(
        "vec_id", "label", "embedding", F.coalesce(sound, F.lit(False)).alias("sound"), F.size("embedding").alias("length"),
        F.xxhash64("embedding").alias("hash1"), F.xxhash64(F.lit(1), "embedding").alias("hash2"))
    classes = run.save(rows.where("sound").groupBy(*keys).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "vectors")
    largest = classes.groupBy("label", "length").count().agg(F.max("count")).first()[0] or 0
    planes, tables = tables_needed(largest, min_cosine, recall)

    @F.pandas_udf("array<long>")
    def sign_hashes(vectors: pd.Series) -> pd.Series:
        out = np.empty((len(vectors), tables), np.int64)
        for n in {len(v) for v in vectors}:
            own = np.flatnonzero([len(v) == n for v in vectors])
            normals = np.random.default_rng([seed, n]).standard_normal((n, tables * planes))
            signs = np.stack(vectors.to_numpy()[own]).astype(np.float64) @ normals > 0
            out[own] = signs.reshape(-1, tables, planes) @ (1 << np.arange(planes, dtype=np.int64))
        return pd.Series(list(out))

    hashed = run.save(classes.select("label", "length", "id", "copies", "embedding", sign_hashes("embedding").alias("hashes")),
                      "hashes")
    placed = hashed.select("*", F.posexplode("hashes").alias("table", "hash"))
    bucket = ["label", "length", "table", "hash"]
    sizes = hashed.select("label", "length", F.posexplode("hashes").alias("table", "hash")).groupBy(*bucket).agg(
        F.count("*").alias("size")).where("size > 1").withColumn("blocks", F.ceil(F.col("size") / BLOCK))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    pairs = (placed.join(sizes, bucket).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(*bucket, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "id", "copies", "embedding", "hashes"))
    links = run.save(apply_to_groups(pairs, [*bucket, "low", "high"], lambda g: _linked(g, min_cosine),
                                     "id long, links long, root long"), "links")
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = (classes.select(*keys, "id", "copies").join(counted, "id", "left")
             .join(connected_components(links.select("id", "root")), "id", "left")
             .select(*keys, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id"), F.lit(True).alias("sound")))
    return rows.drop("embedding").join(known, [*keys, "sound"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at the standard cosine."""
    return near_duplicates(read(spark, folder, "embeddings"))
