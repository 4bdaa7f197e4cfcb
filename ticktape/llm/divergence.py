"""How the sources of a corpus differ in their words, language by language.

The terms of a language are numbered, and a group of documents (those of one
source, or of all) counts each. The counts are the leaves of a segment tree over
these numbers whose nodes are named by what is below them, so that equal stretches
of counts are one node, however many groups and places have them. Two groups are
compared by walking both trees at once from the top: equal pairs of nodes are
walked, and priced, once, with the number of places where they meet. Stretches
that neither group has are not walked at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticktape.llm.shared_arrays import SortedFile, look_up, sorted_files
from ticktape.llm.tables import RunTables, read, with_places
from ticktape.llm.words import byte_hashes, mixed, pieces, text_bytes, word_hashes, word_places

#: Documents of a language that must have a term.
LEAST_DOCUMENTS = 10
#: Terms that each group reports.
TOP_TERMS = 10
#: Bytes of text that a worker takes at a time, and terms that one file holds.
PIECE, PER_FILE = 8 << 20, 2_000_000
#: Parts into which a group's terms are dealt.
SALTS = 64
#: Children of a node.
FAN_OUT = 16
#: What the shares of all terms add up to, about.
UNIT = 1_000_000_000
#: Bits for the number of a source within one task.
SOURCE_BITS = 24
SOURCES = (1 << SOURCE_BITS) - 1
COUNT_COLUMNS = ["source", "key", "n", "lang", "term"]
LOWER = {c: c + 32 for c in range(65, 91)}


def _in_terms(data: np.ndarray) -> np.ndarray:
    """Terms are made of letters and of everything beyond ASCII."""
    return ((data | 32) - 97 < 26) | (data >= 128)


def _occurrences(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a piece of text, and of all terms: the first byte, the end, the row, and a hash of term and language."""
    data, starts = text_bytes(part.column("text"))
    row, begin, end = word_places(data, starts, _in_terms)
    lang = part.column("lang").dictionary_encode()
    names, at = text_bytes(lang.dictionary)
    named = byte_hashes(names)(at[:-1], np.diff(at))
    return data, begin, end, row, mixed(word_hashes(data, begin, end) + named[lang.indices.to_numpy()[row]]).view(np.int64)


def frequent_terms(run: RunTables, docs: DataFrame, least: int) -> list[SortedFile]:
    """Hashes of the terms that at least so many documents of their language have, in files for all workers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, size=PIECE):
                _, _, _, row, hashes = _occurrences(part)
                order = np.argsort(hashes, kind="stable")
                hashes, row = hashes[order], row[order]
                new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])])[: len(row)]
                term, documents = np.unique(hashes[new], return_counts=True)
                yield pa.record_batch({"term": term, "documents": documents})

    found = docs.select("lang", "text").mapInArrow(count, "term long, documents long")
    found = found.groupBy("term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least)
    return sorted_files(run.save(found, "frequent"), "term", "documents", f"{run.root}/frequent-terms", PER_FILE)


def count_terms(docs: DataFrame, wanted: list[SortedFile]) -> DataFrame:
    """``source, key, n, lang, term``: how often each of the ``wanted`` terms occurs, in partial counts to be added up.

    A term of a language is known by its ``key``, its rank in ``wanted``. Each task
    names the ``lang`` and ``term`` of a key once. A-Z counts as a-z.
    """
    size = sum(f.count for f in wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named, sources, codes, counts = np.zeros(size, bool), {}, [], []

        def summed() -> pa.RecordBatch:
            code, at = np.unique(np.concatenate(codes), return_inverse=True)
            n = np.bincount(at, np.concatenate(counts)).astype(np.int64)
            source = pa.array(list(sources), pa.string()).take(pa.array(code & SOURCES))
            codes.clear(), counts.clear()
            none = pa.nulls(len(n), pa.string())
            return pa.record_batch([source, pa.array(code >> SOURCE_BITS), pa.array(n), none, none], COUNT_COLUMNS)

        for batch in batches:
            for part in pieces(batch, size=PIECE):
                data, begin, end, row, hashes = _occurrences(part)
                own, first, at = np.unique(hashes, return_index=True, return_inverse=True)
                key = np.full(len(own), -1)
                for file, some, place, _ in look_up(wanted, own):
                    key[some] = np.where(place < 0, -1, place + file.rank)
                new = np.flatnonzero(key >= 0)
                new = new[~named[key[new]]]
                if len(new):
                    named[key[new]] = True
                    text, spans = data.tobytes(), zip(begin[first[new]].tolist(), end[first[new]].tolist())
                    yield pa.record_batch([
                        pa.nulls(len(new), pa.string()), pa.array(key[new]), pa.array(np.zeros(len(new), np.int64)),
                        part.column("lang").take(pa.array(row[first[new]])),
                        pa.array([text[a:b].decode().translate(LOWER) for a, b in spans], pa.string())], COUNT_COLUMNS)
                source = part.column("source").dictionary_encode()
                numbers = np.array([sources.setdefault(s, len(sources)) for s in source.dictionary.to_pylist()], np.int64)
                key = key[at]
                code = (key << SOURCE_BITS | numbers[source.indices.to_numpy()[row]])[key >= 0]
                for out, values in zip((codes, counts), np.unique(code, return_counts=True)):
                    out.append(values)
                if sum(map(len, codes)) > PER_FILE:
                    yield summed()
        if codes:
            yield summed()

    return docs.select("lang", "source", "text").mapInArrow(run, "source string, key long, n long, lang string, term string")


def share(n: str, total: str, kept: str) -> Column:
    """A term's smoothed share of a group's ``total`` words over ``kept`` terms, of ``UNIT``, as a whole number."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(20, 0)) * {UNIT}BD) div cast({total} + 2 * {kept} as decimal(20, 0))")


def difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _trees(run: RunTables, counts: DataFrame, depth: int) -> tuple[list[DataFrame], DataFrame]:
    """The segment trees over ``lang, source, id, n``: the nodes of each level, lowest first, and every group's root.

    Nodes are ``node, children``. The lowest ones have counts as children, the others
    nodes; what has no counts is null. Equal subtrees are one row.
    """
    level, nodes = counts.select("lang", "source", "id", F.col("n").alias("name")), []
    for i in range(depth):
        # A node's name is the digest of its children, so that equal ones need no table to find each other.
        slots = [F.max(F.when(F.col("id") % FAN_OUT == k, F.col("name"))) for k in range(FAN_OUT)]
        built = level.groupBy("lang", "source", F.floor(F.col("id") / FAN_OUT).alias("id")).agg(F.array(*slots).alias("children"))
        built = run.save(built.withColumn("name", F.md5(F.array_join(F.col("children").cast("array<string>"), ",", "-"))), f"tree-{i}")
        level = built.select("lang", "source", "id", "name")
        nodes.append(run.save(built.select(F.col("name").alias("node"), "children").dropDuplicates(["node"]), f"nodes-{i}"))
    return nodes, level.select("lang", "source", F.col("name").alias("root"))


def _meetings(run: RunTables, levels: list[DataFrame], pairs: DataFrame) -> DataFrame:
    """``pair, node, other_node, times``: how often a count of one group meets one of the other at a term.

    ``pairs`` has the number of each ``pair`` of groups, and their roots as ``node,
    other_node``. Terms that neither group has are left out.
    """
    front = pairs.withColumn("times", F.lit(1).cast("long"))
    for i in reversed(range(len(levels))):
        own = levels[i].select(F.col("node").alias("key"), "children")
        other = own.select(F.col("key").alias("other_key"), F.col("children").alias("other_children"))
        none = F.array_repeat(F.lit(None), FAN_OUT).cast(own.schema["children"].dataType)
        children = F.explode(F.arrays_zip(F.coalesce("children", none).alias("node"), F.coalesce("other_children", none).alias("other_node")))
        # Missing nodes have no row; keys of their own keep them from meeting in one task.
        front = front.select("*", F.coalesce("node", F.concat(F.lit("-"), "other_node")).alias("key"),
                             F.coalesce("other_node", F.concat(F.lit("-"), "node")).alias("other_key"))
        front = (front.join(own, "key", "left").join(other, "other_key", "left").select("pair", "times", children.alias("x"))
                 .select("pair", "x.node", "x.other_node", "times").where("node is not null or other_node is not null")
                 .groupBy("pair", "node", "other_node").agg(F.sum("times").alias("times")))
        front = run.save(front, f"front-{i}")
    return front


def compare_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs from others in the words of a language.

    A language's terms are those in at least ``least_documents`` of its documents.
    Rows of part ``pair`` have the distance to every other source with documents in
    this language; those of part ``term`` the terms that the source uses more than
    the language as a whole, at most ``top``. Ranks go from 1 by descending value, then by
    item. Null texts, languages and sources count as empty. An empty table gives no rows.
    """
    run = RunTables(docs.sparkSession, "divergence")
    given = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    groups = run.save(given.select("lang", "source").distinct(), "groups")
    partial = run.save(count_terms(given, frequent_terms(run, given, least_documents)), "terms")
    found = run.save(partial.where("source is not null").groupBy("source", "key").agg(F.sum("n").alias("n")), "by-source")
    names = partial.where("term is not null").select("key", "lang", "term").distinct()
    kept = run.save(names.join(found.groupBy("key").agg(F.sum("n").alias("lang_n")), "key"), "kept")
    # Frequent terms first, so that the rare ones of many groups form equal stretches.
    terms = run.save(with_places(run, kept, "lang", [F.col("lang_n").desc(), "term"])
                     .withColumnsRenamed({"place": "id", "size": "kept"}), "numbered")
    counts = run.save(found.join(terms, "key").drop("key"), "counts")
    totals = run.save(groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(
        terms.groupBy("lang").agg(F.max("kept").alias("kept"), F.sum("lang_n").alias("lang_total")), "lang", "left").select(
        "lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "kept", "lang_total")]), "totals")

    depth, most = 1, totals.agg(F.max("kept")).first()[0] or 0
    while FAN_OUT ** depth < most:
        depth += 1
    nodes, roots = _trees(run, counts, depth)
    rooted = run.save(totals.drop("lang_total").join(roots, ["lang", "source"], "left"), "rooted")
    other = rooted.select("lang", F.col("source").alias("other"), F.col("total").alias("other_total"), F.col("root").alias("other_node"))
    pairs = run.save(rooted.withColumnRenamed("root", "node").join(other, "lang").where("source < other")
                     .withColumn("pair", F.monotonically_increasing_id()), "pairs")
    met = _meetings(run, nodes, pairs.select("pair", "node", "other_node")).select(
        "pair", *[F.coalesce(c, F.lit(0)).alias(n) for c, n in (("node", "n"), ("other_node", "m"))], "times")
    # At all other terms, both groups have none.
    neither = pairs.join(met.groupBy("pair").agg(F.sum("times").alias("met")), "pair", "left").select(
        "pair", *[F.lit(0).cast("long").alias(c) for c in "nm"], (F.col("kept") - F.coalesce("met", F.lit(0))).alias("times"))
    priced = (met.unionByName(neither).where("times > 0").join(pairs.select("pair", "kept", "total", "other_total"), "pair")
              .select("pair", "times", share("n", "total", "kept").alias("p"), share("m", "other_total", "kept").alias("q")))
    sums = priced.groupBy("pair").agg(F.sum(F.col("times") * difference("p", "q")).alias("value"))
    both = pairs.select("pair", "lang", "source", "other").join(sums, "pair", "left").select(
        "lang", F.explode(F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item")))).alias("x"),
        F.coalesce("value", F.lit(0)).alias("value")).select("lang", "x.source", F.lit("pair").alias("part"), "x.item", "value")

    # A large group's terms are dealt out over many tasks to meet its totals.
    salt = F.pmod(F.col("id"), F.lit(SALTS)).alias("salt")
    salted = totals.select("lang", "source", "total", "lang_total", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt"))
    used = (counts.select("*", salt).join(salted, ["lang", "source", "salt"])
            .select("lang", "source", "term", share("n", "total", "kept").alias("p"), share("lang_n", "lang_total", "kept").alias("q"))
            .where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference("p", "q").alias("value")))
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return (both.withColumn("rank", F.row_number().over(ranked)).unionByName(
        used.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The sources of all documents compared within each language."""
    return compare_sources(read(spark, folder, "documents"))
