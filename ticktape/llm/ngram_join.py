"""Documents whose sets of word n-grams are similar, found exactly.

Two documents link when the n-grams they share are at least 75 % of the n-grams
of both. Then at most a quarter of either's n-grams are missing from the other,
and that bound removes nearly all work, step by step:

1. Equal sets are one. Of every set, the n-grams in one half of the hash range
   are gathered by range, packed, and each set learns which of them occur
   elsewhere and how often. If too many don't, the set links with nothing.
2. In any fixed order of all n-grams, linked sets share one of their first
   quarter. Taken rarest first, few unlinked sets do; the sets that do are the
   closed groups in which all further comparison happens.
3. The texts of a group come together. Overlaps are counted as a product of the
   sparse matrix of documents by n-grams with its transpose, in blocks, and pairs
   whose overlap is below the bound that their sizes set are discarded.

What is exchanged has a set amount of bytes for each n-gram, however many ranges
there are: a piece of the input has one packed row for each range, in which a set
is a place in the piece.

A group of near copies may be very large. Its most typical set is compared with
all others first; only what doesn't link to it is compared further.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.components import connected_components
from ticktape.llm.id_filters import batch_filter, id_slot
from ticktape.llm.runs import apply_to_groups
from ticktape.llm.tables import RunTables, read
from ticktape.llm.words import mixed, pieces, shingles, text_bytes

WORDS = 5
#: N-grams of one hash range, about; a task holds them in memory. There are ``2**LEAST_BITS`` ranges at least, to use more cores.
PER_RANGE, LEAST_BITS = 4_000_000, 4
#: Sets that are compared with each other at a time.
BLOCK = 1024


def _sets(batch: pa.RecordBatch, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of all rows, each row's start in them and each set's hash."""
    found, starts = shingles(*text_bytes(batch.column("text")), count)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(found), dtype=np.uint64)])
    sizes = np.diff(starts)
    return found, starts, mixed(total[starts[1:]] - total[starts[:-1]] + sizes.astype(np.uint64)).view(np.int64)


def set_sizes(docs: DataFrame, count: int = WORDS) -> DataFrame:
    """``doc_id, set, n``: every document's set and its size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                _, starts, sets = _sets(part, count)
                yield pa.record_batch([part.column("doc_id"), pa.array(sets), pa.array(np.diff(starts))], ["doc_id", "set", "n"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, set long, n long")


#: N-grams of one piece in one range. The row with the range ``-1 - piece`` tells of the piece's sets instead.
PACKED = "range long, piece long, owners binary, codes binary, numbers binary"


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["range", "piece", "owners", "codes", "numbers"])


def _runs(keys: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each key of a sorted array with its first place and its end."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else keys
    return zip(keys[first].tolist(), first.tolist(), [*first[1:].tolist(), len(keys)])


def _exchanged(docs: DataFrame, first: DataFrame, bits: int, count: int) -> DataFrame:
    """The n-grams of the sets of the documents in ``first``, packed by piece and range.

    Those below ``2**63`` come in ``2**bits`` ranges. If they are no more than a
    quarter of a set, which happens to small ones, all of its n-grams are sent.
    """
    let_through = batch_filter(docs, first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId() << 24
        for batch in batches:
            for part in pieces(let_through(batch)):
                found, starts, sets = _sets(part, count)
                sizes, lower = np.diff(starts), found < np.uint64(1 << 63)
                half = np.diff(np.concatenate([[0], np.cumsum(lower)])[starts])
                once = np.zeros(len(sets), bool)
                once[np.unique(sets, return_index=True)[1]] = True
                row = np.repeat(np.arange(len(sets)), sizes)
                own = (lower | (half <= sizes // 4)[row]) & once[row]
                grams, row = found[own], row[own].astype(np.uint16)
                ranges = (grams >> np.uint64(63 - bits)).astype(np.int64)
                order = np.argsort(ranges, kind="stable")
                codes, row = (grams >> np.uint64(31 - bits)).astype(np.uint32)[order], row[order]
                yield _packed([(-1 - piece, piece, sets.tobytes(), sizes.astype(np.int64).tobytes(), half.astype(np.int64).tobytes()),
                               *((r, piece, row[a:b].tobytes(), codes[a:b].tobytes(), b"") for r, a, b in _runs(ranges[order]))])
                piece += 1

    return docs.select("text", id_slot()).mapInArrow(run, PACKED)


def _several(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Of one range: row, owner and code of the n-grams that several sets have, sorted by code, and how many have each."""
    owners, codes = ([np.frombuffer(x, t) for x in batch.column(k).to_pylist()] for k, t in (("owners", np.uint16), ("codes", np.uint32)))
    row = np.repeat(np.arange(len(owners)), [len(o) for o in owners])
    owners, codes = np.concatenate(owners), np.concatenate(codes)
    order = np.argsort(codes)
    counts = np.diff(np.flatnonzero(np.concatenate([[True], np.diff(codes[order]) != 0, [True]])))
    number = np.repeat(counts, counts)
    order, number = order[number > 1], number[number > 1]
    return row[order], owners[order], codes[order], number


def _spread(batch: pa.RecordBatch) -> pa.RecordBatch | None:
    """Of one range: each piece's n-grams that other sets have too, with how widespread each is."""
    number, names = batch.column("range")[0].as_py(), batch.column("piece").to_pylist()
    if number < 0:
        return _packed([tuple(r.values()) for r in batch.to_pylist()])
    row, owners, codes, counts = _several(batch)
    order = np.argsort(row, kind="stable")
    owners, codes, levels = owners[order], codes[order], np.round(8 * np.log2(counts)).astype(np.uint8)[order]
    found = [(number, names[i], owners[a:b].tobytes(), codes[a:b].tobytes(), levels[a:b].tobytes()) for i, a, b in _runs(row[order])]
    return _packed(found) if found else None


def _rarest(batch: pa.RecordBatch, bits: int) -> pa.RecordBatch | None:
    """Of one piece: those n-grams of its sets of which a linked set has one at least.

    The order is that of n-grams below ``2**63`` first, and the rarest of these first.
    """
    ranges, piece = batch.column("range").to_numpy(), batch.column("piece")[0].as_py()
    columns = [batch.column(k).to_pylist() for k in ("owners", "codes", "numbers")]
    sets, sizes, half = (np.frombuffer(c[int(ranges.argmin())], np.int64) for c in columns)
    rest = np.flatnonzero(ranges >= 0)
    if not len(rest):
        return None
    owners, codes, levels = (np.concatenate([np.frombuffer(c[i], t) for i in rest]) for c, t in zip(columns, (np.uint16, np.uint32, np.uint8)))
    ranges = np.repeat(ranges[rest], [len(columns[2][i]) for i in rest])
    order = np.lexsort((codes, ranges, levels, ranges >> bits, owners))
    owners, codes, levels, ranges = owners[order], codes[order], levels[order], ranges[order]
    lower = np.bincount(owners[ranges >> bits == 0], minlength=len(sets))
    both = np.bincount(owners, minlength=len(sets))
    # N-grams that no other set has come before all others of their half.
    place = np.arange(len(owners)) - (np.cumsum(both) - both)[owners] + (half - lower)[owners]
    place += np.where(ranges >> bits, (sizes - half - both + lower)[owners], 0)
    own = place < (sizes // 4 + 1)[owners]
    if not own.any():
        return None
    typical = np.bincount(owners, levels, len(sets)) / np.maximum(np.where(half > sizes // 4, half, sizes), 1)
    present = np.unique(owners[own])
    order = np.argsort(ranges[own], kind="stable")
    owners, codes, ranges = (x[own][order] for x in (owners, codes, ranges))
    return _packed([(-1 - piece, piece, present.tobytes(), sets[present].tobytes(), typical[present].tobytes()),
                    *((r, piece, owners[a:b].tobytes(), codes[a:b].tobytes(), b"") for r, a, b in _runs(ranges))])


def _meeting(batch: pa.RecordBatch) -> pa.RecordBatch | None:
    """Of one range: each place with the first place that has one of its n-grams too; of a piece: the set at each place."""
    names = batch.column("piece").to_numpy() << 16
    if batch.column("range")[0].as_py() < 0:
        owners, sets, typical = (np.frombuffer(batch.column(k)[0].as_py(), t) for k, t in (
            ("owners", np.uint16), ("codes", np.int64), ("numbers", np.float64)))
        return pa.record_batch({"place": names[0] + owners, "other": sets, "typical": pa.array(typical)})
    row, owners, codes, counts = _several(batch)
    if not len(row):
        return None
    places = names[row] + owners
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    tops = np.repeat(np.minimum.reduceat(places, starts), counts[starts])
    order = np.lexsort((tops, places))
    places, tops = places[order], tops[order]
    own = np.concatenate([[True], (np.diff(places) != 0) | (np.diff(tops) != 0)]) & (places != tops)
    return pa.record_batch({"place": places[own], "other": tops[own], "typical": pa.nulls(int(own.sum()), pa.float64())})


def _overlapping(batch: pa.RecordBatch, count: int) -> pa.RecordBatch | None:
    """Which sets of a block link, as each set's smallest one in reach."""
    ids, first = np.unique(batch.column("set").to_numpy(), return_index=True)
    if len(ids) < 2:
        return None
    grams, begin = shingles(*text_bytes(batch.column("text").take(pa.array(first))), count)
    sizes = np.diff(begin)
    row = np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(grams, kind="stable")
    grams, row = grams[order], row[order]
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    counts, overlap = np.diff(np.append(starts, len(grams))), np.zeros((len(ids), len(ids)), np.float32)
    pairs = [np.zeros(0, np.int64)]
    for number in range(2, 17):  # columns with few rows: pair by pair
        if len(at := starts[counts == number]):
            pairs += [row[at + i] * len(ids) + row[at + j] for i in range(number) for j in range(i + 1, number)]
    overlap += np.bincount(np.concatenate(pairs), minlength=overlap.size).reshape(overlap.shape)
    full = np.flatnonzero(counts > 16)
    for a in range(0, len(full), 4096):  # the others: as dense blocks
        own = full[a : a + 4096]
        block = np.zeros((len(own), len(ids)), np.float32)
        at = np.repeat(np.arange(len(own)), counts[own])
        block[at, row[np.arange(len(at)) + np.repeat(starts[own] - np.cumsum(counts[own]) + counts[own], counts[own])]] = 1
        overlap += np.triu(block.T @ block, 1)
    i, j = np.nonzero(7 * overlap >= 3 * (sizes[:, None] + sizes))
    i, j = i[i != j], j[i != j]
    root = ids.copy()
    while len(i):
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
        if (root == before).all():
            break
    own = root != ids
    return pa.record_batch({"set": ids[own], "root": root[own]})


def _with_texts(docs: DataFrame, members: DataFrame, count: int) -> DataFrame:
    """``members`` (``set, doc_id`` and more) with the ``text`` of each set; a set may come more than once."""
    let_through = batch_filter(docs, members)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(let_through(batch)):
                yield pa.record_batch([pa.array(_sets(part, count)[2]), part.column("text")], ["set", "text"])

    return docs.select("text", id_slot()).mapInArrow(run, "set long, text string").join(members.drop("doc_id"), "set")


def _linked_to_leader(texts: DataFrame, count: int) -> DataFrame:
    """``texts`` without ``leader_text``, and whether each set links to its leader."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                _, first, at = np.unique(part.column("leader").to_numpy(), return_index=True, return_inverse=True)
                own, starts = shingles(*text_bytes(part.column("text")), count)
                led, begin = shingles(*text_bytes(part.column("leader_text").take(pa.array(first))), count)
                linked = []
                for i, k in enumerate(at.tolist()):
                    a, b = own[starts[i] : starts[i + 1]], led[begin[k] : begin[k + 1]]
                    linked.append(7 * len(np.intersect1d(a, b, assume_unique=True)) >= 3 * (len(a) + len(b)))
                kept = part.select([c for c in part.schema.names if c != "leader_text"])
                yield pa.record_batch([*kept.columns, pa.array(linked, pa.bool_())], [*kept.schema.names, "linked"])

    return texts.mapInArrow(run, "component long, size long, leader long, set long, text string, linked boolean")


def _large_groups(docs: DataFrame, members: DataFrame, run: RunTables, count: int) -> DataFrame:
    """``set, root``: links within groups of more than ``BLOCK`` sets."""
    # The most typical set of each group against all others.
    texts = run.save(_with_texts(docs, members, count), "large-groups")
    leaders = members.groupBy("component").agg(F.max(F.struct("typical", "set"))["set"].alias("leader"))
    led = leaders.join(texts.groupBy(F.col("set").alias("leader")).agg(F.first("text").alias("leader_text")), "leader")
    compared = run.save(_linked_to_leader(texts.join(led, "component").select(
        "component", "size", "leader", "set", "text", "leader_text"), count), "compared")
    run.drop(texts)

    # What doesn't link to it, against the whole group, in blocks.
    left = compared.where("not linked").groupBy("component").agg(F.count("*").alias("left"))
    rows = (compared.join(left, "component").withColumn("blocks", F.ceil(F.col("size") / BLOCK))
            .withColumn("left_blocks", F.ceil(F.col("left") / BLOCK)))
    block, left_block = F.pmod("set", F.col("blocks")), F.pmod("set", F.col("left_blocks"))
    as_any = F.transform(F.sequence(F.lit(0), F.col("left_blocks") - 1), lambda i: F.struct(i.alias("i"), block.alias("j")))
    as_left = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(left_block.alias("i"), j.alias("j")))
    tasks = rows.select("component", "set", "text", F.explode(
        F.when(F.col("linked"), as_any).otherwise(F.array_union(as_any, as_left))).alias("x"))
    found = apply_to_groups(tasks.select("component", "x.i", "x.j", "set", "text"), ["component", "i", "j"],
                            partial(_overlapping, count=count), "set long, root long")
    return compared.where("linked and set != leader").select("set", F.col("leader").alias("root")).unionByName(found)


def linked_sets(docs: DataFrame, sizes: DataFrame, run: RunTables, count: int = WORDS) -> DataFrame:
    """``set, component`` of all sets that link with another; ``sizes`` is what ``set_sizes`` gives."""
    first = run.save(sizes.where("n > 0").groupBy("set", "n").agg(F.min("doc_id").alias("doc_id")), "first")
    bits = max(LEAST_BITS, int((first.agg(F.sum("n")).first()[0] or 0) // 2 // PER_RANGE).bit_length())
    spread = apply_to_groups(_exchanged(docs, first, bits, count), ["range"], _spread, PACKED)
    rarest = apply_to_groups(spread, ["piece"], partial(_rarest, bits=bits), PACKED)
    met = run.save(apply_to_groups(rarest, ["range"], _meeting, "place long, other long, typical double"), "met")
    places = met.where("typical is not null").select("place", F.col("other").alias("set"), "typical")
    groups = run.save(connected_components(met.where("typical is null").select("place", "other")).withColumnRenamed("id", "place")
                      .join(places, "place").groupBy("set", "component").agg(F.max("typical").alias("typical")), "groups")
    members = run.save(groups.join(groups.groupBy("component").agg(F.count("*").alias("size")), "component")
                       .join(first.select("set", "doc_id"), "set"), "members")

    small = _with_texts(docs, members.where(F.col("size") <= BLOCK).select("set", "doc_id", "component"), count)
    links = apply_to_groups(small.select("component", "set", "text"), ["component"], partial(_overlapping, count=count), "set long, root long")
    large = members.where(F.col("size") > BLOCK)
    if not large.isEmpty():
        links = links.unionByName(_large_groups(docs, large, run, count))
    return connected_components(run.save(links, "linked")).withColumnRenamed("id", "set")


def similar_documents(docs: DataFrame, count: int = WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Words are runs of characters other than space and \\t to \\r, A-Z like a-z. A
    text of fewer than ``count`` words has one n-gram, all of it; a text without
    words, or a null text, has none and links with nothing. ``component_id`` is
    the smallest ``doc_id`` that can be reached by links, the row's own included.
    """
    run = RunTables(docs.sparkSession, "ngram-join")
    sizes = run.save(set_sizes(docs, count), "sizes")
    components = linked_sets(docs, sizes, run, count)
    sets = sizes.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("first")).join(components, "set", "left")
    group = F.coalesce("component", "set")
    least = sets.groupBy(group.alias("component")).agg(F.min("first").alias("component_id"))
    known = run.save(sets.select("set", group.alias("component")).join(least, "component").select("set", "component_id"), "known")
    return sizes.join(known, "set", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of similar documents of the whole table."""
    return similar_documents(read(spark, folder, "documents"))
