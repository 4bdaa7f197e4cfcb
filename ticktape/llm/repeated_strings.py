"""Remove every stretch of text that repeats, byte for byte, anywhere else.

A text loses each byte that lies in a string of ``LENGTH`` bytes that also starts
somewhere else, in another text or in the same one. Every such string, a window,
has a landmark: its 32 bytes with the smallest hash. Equal windows have equal
landmarks in the same place, so

1. windows with one landmark form a segment, and equal segments repeat as a whole;
2. windows can only be equal if their segments have the same core, the bytes that
   all windows around the landmark share. Segments with the same core but
   different edges are compared in a suffix array of their edges, in which the
   core is a single symbol. Equal windows are neighbours there.

Only hashes, positions and the edges of such segments are exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.runs import apply_to_groups
from ticktape.llm.suffix_array import suffix_array
from ticktape.llm.tables import RunTables, read
from ticktape.llm.words import byte_hashes, mixed, pieces, text_bytes

LENGTH, MARK = 400, 32
#: Bytes of text that are worked on at a time; longer texts are cut, with an overlap of a window.
PIECE = 1 << 20
#: Segments of one core that a suffix array holds at most, about.
SEGMENTS = 400
#: Bits of the table of cores that some segments share.
CORE_BITS = 1 << 26


def _segments(data: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """The segments of all rows: row, core, hash, first window, last window, and the core's place."""
    count = len(data) - LENGTH + 1
    empty = np.zeros(0, np.int64)
    if count <= 0:
        return dict.fromkeys(("row", "core", "segment", "first", "last", "begin", "end"), empty)
    hashed = byte_hashes(data)
    marks = (hashed(np.arange(len(data) - MARK + 1), MARK) & ~np.uint64((1 << 24) - 1)) | np.arange(
        len(data) - MARK + 1, dtype=np.uint64)
    width = LENGTH - MARK + 1  # the smallest of so many in a row, from the smallest up to and from each block's end
    blocks = np.full(-(-len(marks) // width) * width, np.iinfo(np.uint64).max)
    blocks[: len(marks)] = marks
    blocks = blocks.reshape(-1, width)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    mark = (np.minimum(back[:count], np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 : width - 1 + count])
            & np.uint64((1 << 24) - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    at = np.flatnonzero(row[:count] == row[LENGTH - 1 :])
    if not len(at):
        return dict.fromkeys(("row", "core", "segment", "first", "last", "begin", "end"), empty)
    half = width // 2
    mark, before = mark[at], mark[at] - at >= half
    new = np.flatnonzero(np.concatenate([[True], (mark[1:] != mark[:-1]) | (before[1:] != before[:-1]) | (at[1:] != at[:-1] + 1)]))
    first, last = at[new], at[np.append(new[1:], len(at)) - 1]
    mark, before = mark[new], before[new]
    begin = np.where(before, mark - half, mark)
    end = np.where(before, mark + MARK, mark - half + 1 + LENGTH)
    core = mixed(hashed(begin, end - begin) + before.astype(np.uint64))
    segment = mixed(hashed(first, last + LENGTH - first) + (begin - first).astype(np.uint64))
    return {"row": row[first], "core": core.view(np.int64), "segment": segment.view(np.int64),
            "first": first, "last": last, "begin": begin, "end": end}


def _cut(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, row starts, each row's number in the batch and the place of its first byte in the text."""
    done = 0
    for part in pieces(batch, size=PIECE):
        data, starts = text_bytes(part.column("text"))
        rows = np.arange(done, done + part.num_rows)
        if len(data) <= 2 * PIECE:
            yield data, starts, rows, np.zeros(len(rows), np.int64)
        else:  # a single long text
            for a in range(0, len(data) - LENGTH + 1, PIECE):
                own = data[a : a + PIECE + LENGTH - 1]
                yield own, np.array([0, len(own)]), rows[-1:], np.array([a])
        done += part.num_rows


def segments(docs: DataFrame) -> DataFrame:
    """``doc_id, core, segment, first, last`` for all windows of all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for data, starts, rows, shift in _cut(batch):
                s = _segments(data, starts)
                place = shift[s["row"]] - starts[s["row"]]
                yield pa.record_batch({"doc_id": ids[rows[s["row"]]], "core": s["core"], "segment": s["segment"],
                                       "first": s["first"] + place, "last": s["last"] + place})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, core long, segment long, first long, last long")


def _edges(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """The bytes before and after the core of all segments whose core's bit is set in ``table``."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, starts, _, _ in _cut(batch):
                s = _segments(data, starts)
                slot = s["core"] & (CORE_BITS - 1)
                own = np.flatnonzero(shared.value[slot >> 5] >> (slot & 31).astype(np.uint32) & 1)
                own = own[np.unique(s["segment"][own], return_index=True)[1]]
                text, cut = data.tobytes(), [s[k][own].tolist() for k in ("first", "begin", "end", "last")]
                yield pa.record_batch([
                    pa.array(s["core"][own]), pa.array(s["segment"][own]),
                    pa.array([text[a:b] for a, b in zip(*cut[:2])], pa.binary()),
                    pa.array([text[a : b + LENGTH] for a, b in zip(*cut[2:])], pa.binary()),
                    pa.array(s["end"][own] - s["begin"][own])], ["core", "segment", "before", "after", "size"])

    return docs.select("text").mapInArrow(run, "core long, segment long, before binary, after binary, size long")


def _equal_windows(batch: pa.RecordBatch) -> pa.RecordBatch | None:
    """Of segments with one core: the windows that several of them have, as hash, segment and place.

    If there are more segments with this core than these, all windows.
    """
    before, after = batch.column("before").to_pylist(), batch.column("after").to_pylist()
    needed = LENGTH + 1 - batch.column("size")[0].as_py()
    parts, owner, offset = [], [], []
    for i, (b, a) in enumerate(zip(before, after)):
        parts += [np.frombuffer(b, np.uint8).astype(np.int64) + 2, [258], np.frombuffer(a, np.uint8).astype(np.int64) + 2, [1]]
        size = len(b) + len(a) + 2
        owner.append(np.full(size, i))
        offset.append(np.arange(size))
    text, owner, offset = np.concatenate(parts).astype(np.int64), np.concatenate(owner), np.concatenate(offset)
    order = suffix_array(text)
    # A window is all that starts before or at the core and is still within its segment at its end.
    lengths = np.array([len(b) + len(a) + 1 for b, a in zip(before, after)])
    core_at = np.array([len(b) for b in before])
    order = order[(offset[order] <= core_at[owner[order]]) & (offset[order] + needed <= lengths[owner[order]])]
    if not len(order):
        return None
    window = byte_hashes(text)(order, needed)
    new = np.concatenate([[True], window[1:] != window[:-1]])
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(order)))
    several = np.repeat(sizes > 1, sizes)
    keys = batch.column("segment").to_numpy()
    own = several | batch.column("parted")[0].as_py()
    order, window, several = order[own], window[own], several[own]
    return pa.record_batch({"core": np.full(len(order), batch.column("core")[0].as_py()), "window": window.view(np.int64),
                            "segment": keys[owner[order]], "offset": offset[order], "repeats": several,
                            "parted": np.full(len(order), batch.column("parted")[0].as_py())})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end``: bytes of ``docs`` (``doc_id, text``) that lie in repeated windows; spans may overlap."""
    run = RunTables(docs.sparkSession, "repeated-strings")
    found = run.save(segments(docs), "segments")
    # Hot cores are summed up before they meet.
    cores = run.save(found.groupBy("core").agg(F.min("segment").alias("low"), F.max("segment").alias("high"), F.count("*").alias("n"))
                     .where("n > 1"), "cores")
    near = run.save(found.join(cores.select("core", (F.col("low") != F.col("high")).alias("mixed")), "core"), "shared")
    counted = near.groupBy("core", "segment", "mixed").agg(F.count("*").alias("n"))
    classes = run.save(counted.where("mixed or n > 1"), "classes")

    slot = F.col("core").bitwiseAND(F.lit(CORE_BITS - 1)).alias("slot")
    differing = classes.where("mixed").groupBy("core").agg(F.count("*").alias("segments"))
    bits = (differing.select(slot).groupBy(F.shiftright("slot", 5).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(slot & 31)))").alias("bits")).toPandas())
    table = np.zeros(CORE_BITS // 32, np.uint32)
    table[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    parts = F.ceil(F.col("segments") / SEGMENTS)
    edges = (_edges(docs, table).dropDuplicates(["core", "segment"]).join(differing, "core")
             .select("core", F.pmod("segment", parts).alias("part"), (parts > 1).alias("parted"), "segment", "before", "after", "size"))
    windows = run.save(apply_to_groups(edges, ["core", "part"], _equal_windows,
                                       "core long, window long, segment long, offset long, repeats boolean, parted boolean"),
                       "windows")
    # Cores with more segments than one suffix array holds: windows that other parts have too.
    elsewhere = windows.where("parted").groupBy("core", "window").agg(F.count("*").alias("n")).where("n > 1")
    matched = windows.where("repeats").select("core", "segment", "offset").unionByName(
        windows.where("parted and not repeats").join(elsewhere, ["core", "window"], "left_semi").select("core", "segment", "offset"))
    whole = classes.where("n > 1").select("core", "segment", F.lit(None).cast("array<long>").alias("offsets"))
    partly = (matched.join(classes.where("n > 1"), ["core", "segment"], "left_anti")
              .groupBy("core", "segment").agg(F.collect_set("offset").alias("offsets")))
    hits = near.join(whole.unionByName(partly), ["core", "segment"])
    at = F.explode(F.when(F.col("offsets").isNull(), F.array(F.struct(F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))))
                   .otherwise(F.transform("offsets", lambda o: F.struct((F.col("first") + o).alias("start"),
                                                                        (F.col("first") + o + LENGTH).alias("end")))))
    return hits.select("doc_id", at.alias("x")).select("doc_id", "x.start", "x.end")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs`` (``doc_id, text``).

    ``kept`` holds the bytes that are left, in order, and ``n_spans`` is the number
    of stretches taken out. A null text is empty; a text shorter than a window
    stays as it is. ``doc_id`` must be unique.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                data, starts = text_bytes(part.column("text"))
                removed = np.zeros(len(data) + 1, np.int32)
                spans = part.column("spans")
                number = np.diff(spans.offsets.to_numpy())
                flat = spans.flatten()
                if len(flat):
                    base = np.repeat(starts[:-1][spans.is_valid().to_numpy(zero_copy_only=False)],
                                     number[spans.is_valid().to_numpy(zero_copy_only=False)])
                    np.add.at(removed, base + flat.field("start").to_numpy(), 1)
                    np.add.at(removed, base + flat.field("end").to_numpy(), -1)
                gone = np.cumsum(removed[:-1]) > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                rows = starts[:-1][np.diff(starts) > 0]
                begins[rows] = gone[rows]
                total = np.concatenate([[0], np.cumsum(gone)])[starts]
                first = np.concatenate([[0], np.cumsum(begins)])[starts]
                offsets = starts - total
                kept = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(offsets.astype(np.int32)),
                                                                          pa.py_buffer(data[~gone])])
                yield pa.record_batch([part.column("doc_id"), pa.array(np.diff(starts)), pa.array(np.diff(total)),
                                       pa.array(np.diff(first)), kept], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document, as a digest and as ``text``.

    Where a cut leaves part of a character, ``text`` has a replacement character; the digest is of the bytes.
    """
    return without_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
