"""Put documents into equally large shards so that linked documents share one.

Balanced label propagation: documents start in a hashed shard. Large groups of
linked documents are placed first, each where it fits best. The others go where
most of their members are, as far as there is room, and then to any shard with
room, until no group fits anywhere. What members leave behind counts as room.
Documents without links then fill the shards up to equal counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.tables import ROWS_PER_PIECE, RunTables, read, with_prefix_sums

#: A group is large if it takes more than this share of a shard.
LARGE = 0.01
#: Bytes that a document takes besides its text.
ROW_BYTES = 16


def _nth(values: list[int], i: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), i.cast("int") + 1)


def propagate_shards(members: DataFrame, shards: int, capacity: int) -> DataFrame:
    """The shard of every group that fits one: ``group, shard``.

    ``members`` has ``group``, ``start`` (their shard so far) and ``n`` (how many
    members of the group start there), one row for each pair, so that the work
    follows the number of groups and not of documents. Shards never get more than
    ``capacity`` members. Large groups, of which a shard holds a set number at
    most, are placed on the driver.
    """
    spark = members.sparkSession
    run = RunTables(spark, "sharding-rounds")
    groups = run.save(members.groupBy("group").agg(F.sum("n").alias("size"), F.max_by("start", F.struct("n", F.xxhash64("group", "start"))).alias("home")),
                      "groups")
    room, placed = [capacity] * shards, []
    for group, size in sorted(groups.where(F.col("size") > LARGE * capacity).select("group", "size").collect(), key=lambda r: (-r[1], r[0])):
        fitting = [(free, s) for s, free in enumerate(room) if free >= size]
        if fitting:
            shard = min(fitting)[1]
            room[shard] -= size
            placed.append((group, shard))
    out = spark.createDataFrame(placed, "group long, shard int")
    left = groups.where(F.col("size") <= LARGE * capacity)
    pieces, i = left.count() // (shards * ROWS_PER_PIECE) + 1, 0
    while True:
        # The shards with most room first, so that those with enough for a group are the first ones.
        order = sorted(range(shards), key=lambda s: -room[s])
        enough = F.size(F.filter(F.array(*[F.lit(v).cast("long") for v in room]), lambda x: x >= F.col("size")))
        to = _nth(order, F.pmod(F.xxhash64("group", F.lit(i)), F.col("enough"))) if i else F.col("home")
        wish = (left.withColumn("enough", enough).where("enough > 0").select("group", "size", to.cast("int").alias("shard"))
                .withColumn("piece", F.pmod(F.xxhash64("group", F.lit("piece")), F.lit(pieces))))
        granted = run.save(with_prefix_sums(wish, ["shard"], "piece", ["group"], ahead=F.col("size"))
                           .where(F.col("ahead") + F.col("size") <= _nth(room, F.col("shard"))).select("group", "shard", "size"), f"round-{i}")
        taken = granted.groupBy("shard").agg(F.sum("size")).collect()
        if i and not taken:
            return out
        for shard, size in taken:
            room[shard] -= size
        out = out.unionByName(granted.select("group", "shard"))
        left, i = run.save(left.join(granted, "group", "left_anti"), f"left-{i}"), i + 1


def shard_documents(docs: DataFrame, group: list[Column], shards: int = 40) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in its shard) to ``docs``.

    Rows with equal values in ``group`` are linked. Shard sizes differ by one row
    at most. A group larger than a shard is linked in parts that fit one.
    Repeated rows are documents of their own. ``docs`` needs ``doc_id`` and should
    hold only narrow columns, as its rows are shuffled. Columns named like a result
    column are replaced by it.
    """
    spark = docs.sparkSession
    run = RunTables(spark, "sharding")
    # The caller's columns go by their position until the end, so that no name clashes.
    own = {f"own_{i}": c for i, c in enumerate(docs.columns)}
    doc_id = f"own_{docs.columns.index('doc_id')}"
    rows = run.save(docs.select(*[docs[i].alias(o) for i, o in enumerate(own)], F.xxhash64(*group).alias("_group"),
                                F.xxhash64("doc_id", F.lit("shard")).alias("_key")), "rows")
    count = rows.count()
    low, more = divmod(count, shards)
    pieces = count // (shards * ROWS_PER_PIECE) + 1
    start = F.pmod(F.col("_key"), F.lit(shards)).cast("int")

    sizes = rows.groupBy("_group").agg(F.count("*").alias("_size")).where("_size > 1")
    part = F.when(F.col("_size") <= low, 0).otherwise(F.pmod(F.shiftright("_key", 20), F.ceil(F.col("_size") / max(1, low // 2))))
    linked = run.save(rows.join(sizes, "_group", "left").select(
        *rows.columns, F.when(F.col("_size") > 1, F.xxhash64("_group", part)).alias("_part"), start.alias("_start")), "linked")
    members = (linked.where("_part is not null").groupBy(F.col("_part").alias("group"), F.col("_start").alias("start"))
               .agg(F.count("*").alias("n")))
    members = run.save(members, "members")
    moves = members.join(propagate_shards(members, shards, low), "group").select(
        F.col("group").alias("_part"), F.col("start").alias("_start"), F.col("shard").alias("_to"))
    # Groups that fit nowhere and then free documents come last in their shard, so that they are the ones to make room.
    piece = F.when(F.col("_part").isNull(), 2 * pieces).when(F.col("_to").isNull(), pieces).otherwise(0) + F.pmod(F.shiftright("_key", 8), F.lit(pieces))
    placed = linked.join(moves, ["_part", "_start"], "left").select(
        *rows.columns, F.coalesce("_to", "_start").alias("_shard"), piece.alias("_piece"))
    numbered = run.save(with_prefix_sums(placed, ["_shard"], "_piece", ["_key", doc_id], _slot=F.lit(1)), "numbered")

    # One number for each shard reaches the driver.
    held = {r[0]: r[1] for r in numbered.groupBy("_shard").count().collect()}
    over, free, overs, frees = [0], [0], [], []
    for s in range(shards):
        quota = low + (s < more)
        overs.append(over[-1] - quota)
        frees.append(min(held.get(s, 0), quota) - free[-1])
        over.append(over[-1] + max(0, held.get(s, 0) - quota))
        free.append(free[-1] + max(0, quota - held.get(s, 0)))
    at = lambda values, i: F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), i + 1)
    quota = F.lit(low) + (F.col("_shard") < more).cast("int")
    moved = numbered.select("*", F.when(F.col("_slot") >= quota, F.col("_slot") + at(overs, F.col("_shard"))).alias("_over"))
    new = F.size(F.filter(F.array(*[F.lit(v).cast("long") for v in free[1:]]), lambda x: x <= F.col("_over")))
    moved = moved.select("*", F.when(F.col("_over").isNotNull(), new).otherwise(F.col("_shard")).alias("_to"))
    return moved.select(*[F.col(o).alias(c) for o, c in own.items() if c not in ("shard", "slot")], F.col("_to").cast("int").alias("shard"),
                        F.when(F.col("_over").isNull(), F.col("_slot"))
                        .otherwise(F.col("_over") + at(frees, F.col("_to"))).cast("long").alias("slot"))


def shard_texts(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Every document's shard, with equal texts linked: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    A null text has no bytes and counts as equal to an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_text"))
    return shard_documents(narrow, [F.col("_text"), F.col("text_crc32"), F.col("size")], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equally many rows, equal texts together."""
    return shard_texts(read(spark, folder, "documents"))
