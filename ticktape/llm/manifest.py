"""A Merkle manifest of a dataset: one hash for all of it, and proof that a single row belongs to it.

The rows of each source, in order, are the leaves of a tree in which every
``FAN_OUT`` neighbours have the hash of their digests as parent. The tops of these
trees, in the order of the sources, are the leaves of a last tree, and its top
stands for the dataset. A row is proved by its siblings and those of its parents.

Each level is one table. Lag and lead columns of fixed offsets fetch siblings
from the rows beside a node, and the first child of every parent hashes it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktape.llm.tables import RunTables, with_places

FAN_OUT = 16
#: Parents whose children one window partition holds.
BLOCK = 256
#: What is hashed of a document, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*fields: str) -> Column:
    """The hash of a row: of each field ``-`` if null, else its bytes in UTF-8, ``:`` and the value as text."""
    texts = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _siblings(keys: str) -> tuple[Column, Column]:
    """The joined digests of a node's siblings before and after it.

    ``keys`` are columns that group nodes so that siblings stay together. A node is
    at ``slot`` of its parent's ``run_length`` children.
    """
    beside = f"OVER (PARTITION BY {keys} ORDER BY place)"
    before = [f"if(slot >= {i}, lag(digest, {i}) {beside}, NULL)" for i in range(FAN_OUT - 1, 0, -1)]
    after = [f"if(slot + {i} < run_length, lead(digest, {i}) {beside}, NULL)" for i in range(1, FAN_OUT)]
    return F.expr(f"concat_ws('', {', '.join(before)})"), F.expr(f"concat_ws('', {', '.join(after)})")


def _in_runs(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr("*", f"place div {FAN_OUT} AS parent", f"place % {FAN_OUT} AS slot",
                            f"least({FAN_OUT}, size - (place - place % {FAN_OUT})) AS run_length",
                            f"place div {FAN_OUT * BLOCK} AS block")


def _levels(run: RunTables, leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees, leaves first: ``tree, place, size, digest``. A tree ends where its size is 1."""
    levels, most = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        nodes = _in_runs(levels[-1].where("size > 1"))
        parents = nodes.withColumn("after", _siblings("tree, block")[1]).where("slot = 0").selectExpr(
            "tree", "parent AS place", f"ceil(size / {FAN_OUT}) AS size", "sha2(concat(digest, after), 256) AS digest")
        levels.append(run.save(parents, f"level-{len(levels)}"))
        most = -(-most // FAN_OUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """``tree, level, digest`` of every tree's last node."""
    tops = [nodes.where("size = 1").select("tree", F.lit(i).alias("level"), "digest") for i, nodes in enumerate(levels)]
    out = tops[0]
    for top in tops[1:]:
        out = out.unionByName(top)
    return out


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``path``: the texts before and after the node in its parent's input, from the leaf's level up.

    ``tops`` has every tree's ``level`` and the ``path`` from there on; its other columns are passed down.
    """
    passed = [c for c in tops.columns if c not in ("tree", "level")]
    above = None
    for level in reversed(range(len(levels))):
        parents = tops.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("parent"), *passed)
        if above is not None:
            parents = parents.unionByName(above.select("tree", F.col("place").alias("parent"), *passed))
        before, after = _siblings("tree, parent")
        nodes = _in_runs(levels[level]).select("*", before.alias("before"), after.alias("after"))
        above = nodes.join(parents, ["tree", "parent"]).selectExpr(
            *levels[level].columns, "if(size = 1, path, concat(array(struct(before, after)), path)) AS path",
            *[c for c in passed if c != "path"])
    return above


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and the siblings on its path give."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


@dataclass
class Manifest:
    """The levels of the sources' trees and of the tree above them, as tables.

    The first of ``sources`` also has each row's ``doc_id``.
    """

    sources: list[DataFrame]
    dataset: list[DataFrame]


def build_manifest(docs: DataFrame) -> Manifest:
    """The manifest of ``docs``, which has the columns ``FIELDS``; others don't count.

    Rows without a source come first, as a source of their own. Rows with equal
    ``doc_id`` are leaves of their own, in the order of their digests. An empty
    table has a manifest without nodes.
    """
    run = RunTables(docs.sparkSession, "manifest")
    # Null first, then by bytes.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    leaves = run.save(docs.select("doc_id", tree, row_digest(*FIELDS).alias("digest")), "leaves")
    sources = _levels(run, run.save(with_places(run, leaves, "tree", ["doc_id", "digest"]), "level-0"))
    tops = _tops(sources).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    return Manifest(sources, _levels(run, run.save(with_places(run, tops, "tree", ["source"]), "sources")))


def check_copy(manifest: Manifest, copy: DataFrame) -> DataFrame:
    """Whether a copy of the dataset still has every row of the manifest.

    ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``, one row
    for each row that the manifest was built from: its digest, the tops of its source's
    tree and of all, the hash of all siblings on its path, the root that follows
    from the copy's row of the same ``doc_id``, and whether it is the manifest's.
    Where several rows of the copy have this ``doc_id``, an unchanged one counts. A
    row that the copy lacks has no ``folded_root`` and isn't verified.
    """
    none = F.array().cast("array<struct<before:string,after:string>>")
    root = _tops(manifest.dataset).select("tree", "level", none.alias("path"), F.col("digest").alias("root"))
    proofs = _with_paths(manifest.dataset, root)
    tops = _tops(manifest.sources).drop("digest")
    tops = tops.join(proofs.select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "path", "root"), "tree")

    received = RunTables(copy.sparkSession, "manifest-copy").save(
        copy.select(F.col("doc_id").alias("_id"), row_digest(*FIELDS).alias("_digest")).distinct(), "received")
    leaves, least = manifest.sources[0], received.groupBy("_id").agg(F.min("_digest").alias("_least"))
    same_id = F.col("doc_id").eqNullSafe(F.col("_id"))
    found = (leaves.join(least, same_id, "left").drop("_id")
             .join(received, same_id & (F.col("digest") == F.col("_digest")), "left")
             .select(*leaves.columns, F.coalesce("_digest", "_least").alias("received")))
    proved = _with_paths([found, *manifest.sources[1:]], tops)
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    return proved.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.col("received"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
