"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equally many words. Slot ``k`` goes to the
source in whose share of the unit interval the point ``k * golden ratio mod 1``
falls, so that every stretch of the mix holds the sources in nearly their target
proportions. A source's documents are shuffled, laid end to end and cut into
blocks of one slot each; the source's n-th slot takes its n-th block, starting
again from the first document when a source is to be repeated.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticktape.llm.tables import ROWS_PER_PIECE, RunTables, read, with_prefix_sums

GOLDEN = 0.6180339887498949
WORD = r"[^\x20\x09-\x0D]+"
#: Cells of the unit interval by which points find their source.
CELLS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Add ``source_no`` (from 0) and ``target`` to ``source, source_size``, one row per source.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the sum of all sizes. No target exceeds ``max_repeats`` times its source's
    size; what is above goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sizes.select("*", (F.row_number().over(by_name) - 1).alias("source_no"))
    rows = rows.select("*", F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1)
                       .cast("double").alias("weight"), (F.col("source_size") * max_repeats).alias("most"))
    # From the source that is full first: each one's level if all before it are full.
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.select("*", (left / weight_left).alias("level"))
    full = F.col("level") * F.col("weight") >= F.col("most")
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    return rows.select("source", "source_size", F.col("source_no").cast("int").alias("source_no"),
                       F.when(full, F.col("most").cast("double")).otherwise(level * F.col("weight")).alias("target"))


def slot_schedule(spark: SparkSession, sources: DataFrame, slot_words: int) -> DataFrame:
    """``slot, source_no, nth``: the source of every slot, and which of its blocks the slot takes.

    Every source gets exactly the slots that its target fills: points beyond
    that are skipped, and the few that the points left out follow at the end.
    """
    share = F.sum("target").over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("target").over(Window.partitionBy())
    shares = sources.where("target > 0").select(
        "source_no", F.ceil(F.round("target") / slot_words).alias("needed"),
        ((share - F.col("target")) / total).alias("low"), (share / total).alias("high"))
    slots = int(ceil((sources.agg(F.sum("target")).first()[0] or 0) / slot_words))
    cells = shares.select("*", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))).alias("cell"))
    points = spark.range(slots).select(F.col("id").alias("slot"), ((F.col("id") * GOLDEN) % 1).alias("point"))
    # Rounding may leave the last source's share just short of 1.
    inside = (F.col("point") >= F.col("low")) & ((F.col("point") < F.col("high")) | (F.col("high") > 1 - 1e-9))
    drawn = (points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell").where(inside)
             .select("slot", "source_no", "needed", F.floor(F.col("slot") / ROWS_PER_PIECE).alias("piece")))
    ranked = with_prefix_sums(drawn, ["source_no"], "piece", ["slot"], nth=F.lit(1))
    got = drawn.groupBy("source_no").agg(F.count("*").alias("got"))
    missing = (shares.join(got, "source_no", "left").withColumn("got", F.coalesce("got", F.lit(0)))
               .where("got < needed")
               .select("source_no", F.explode(F.sequence(F.col("got"), F.col("needed") - 1)).alias("nth")))
    last = Window.orderBy("nth", "source_no")
    return ranked.where("nth < needed").select("slot", "source_no", "nth").unionByName(
        missing.select((F.row_number().over(last) - 1 + slots).alias("slot"), "source_no", "nth"))


def mix_sources(docs: DataFrame, size: Column, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
                slot_words: int = 1024, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` (``doc_id``, ``source``), as two tables.

    * documents: every row's ``doc_id, source, size, source_size, target`` and
      ``row_no``, which is unique within the source;
    * pieces: ``slot, source, row_no, doc_id, first_word, words``, the parts of
      documents that each slot of the mix takes.

    ``size`` counts a row's words; rows without words are in no slot. Rows with
    the same ``doc_id`` count as documents of their own. The same input and seed
    give the same mix.
    """
    spark = docs.sparkSession
    run = RunTables(spark, "mixing")
    rows = run.save(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("_key")),
                    "sizes")
    by_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = run.save(source_targets(by_source.drop("rows"), weights, max_repeats), "sources")
    pieces = rows.count() // ROWS_PER_PIECE + 1
    known = sources.select("*", F.col("source").alias("_source")).drop("source")
    placed = (rows.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("_piece", F.pmod(F.col("_key"), F.lit(pieces))))
    placed = run.save(with_prefix_sums(placed, ["source_no"], "_piece", ["_key", "doc_id", "size"],
                                       row_no=F.lit(1), start=F.col("size")).drop("_key", "_piece"), "documents")

    stop = F.round("target").cast("long")
    rounds = (placed.where("size > 0 and target >= 0.5")
              .select("*", F.explode(F.sequence(F.lit(0), F.floor((stop - 1) / F.col("source_size")))).alias("round"))
              .withColumn("start", F.col("start") + F.col("round") * F.col("source_size"))
              .withColumn("end", F.least(F.col("start") + F.col("size"), stop)).where("start < end"))
    cut = rounds.select("*", F.explode(F.sequence(
        F.floor(F.col("start") / slot_words), F.floor((F.col("end") - 1) / slot_words))).alias("nth"))
    first = F.greatest(F.col("start"), F.col("nth") * slot_words)
    blocks = cut.select("source_no", "nth", "source", "row_no", "doc_id", (first - F.col("start")).alias("first_word"),
                        (F.least(F.col("end"), (F.col("nth") + 1) * slot_words) - first).alias("words"))
    mixed = (slot_schedule(spark, sources, slot_words).join(blocks, ["source_no", "nth"])
             .select("slot", "source", "source_no", "row_no", "doc_id", "first_word", "words"))
    return placed.drop("start"), mixed


def words_taken(placed: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents of a mix with ``taken``: how many words the mix takes of each, repeats counted."""
    taken = mixed.groupBy("source_no", "row_no").agg(F.sum("words").alias("taken"))
    return placed.join(taken, ["source_no", "row_no"], "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the standard mix takes."""
    docs = read(spark, folder, "documents")
    return words_taken(*mix_sources(docs, word_count(F.col("text")))).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
