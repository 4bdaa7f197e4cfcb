"""Find benchmark questions in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, names and units become placeholders of
their type, all other words are lower-cased and lose their punctuation. Five
words in a row are a window, longer where placeholders leave fewer than three
other words in it, and a document's windows are joined with the benchmark's by
hash. A question counts as found where a document has at least 75 % of its
windows close together, and these have the same words, or the same placeholder
values stand for each other throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.passages import chains
from ticktape.llm.runs import apply_to_groups
from ticktape.llm.tables import RunTables, read
from ticktape.llm.words import mixed, pieces, run_hashes, text_bytes, word_hashes, word_places

WORDS, SIMILARITY = 5, 0.75
#: Words other than placeholders that a window needs; a window with fewer is lengthened.
LITERAL = 3
#: Benchmark windows that documents are held against in one pass.
WINDOWS_PER_PASS = 2_000_000

# Units that may follow a number.
UNITS = """mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms ton tons ounce
ounces pound pounds l ml liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week
weeks month months year years cent cents dollar dollars euro euros percent degree degrees watt watts volt volts mph kmh
""".split()


def _unit_hashes() -> np.ndarray:
    data, starts = text_bytes(pa.array(UNITS))
    return np.sort(word_hashes(data, starts[:-1], starts[1:]))


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's row, its hash, and its placeholder's type (1 number, 2 name, 3 unit, 0 none) in two readings.

    A capital at the start of a sentence doesn't make a name in the first reading, and does in the second.
    """
    data, starts = text_bytes(texts)
    row, begin, end = word_places(data, starts)
    digit, upper = (data >= 48) & (data <= 57), (data >= 65) & (data <= 90)
    upper[:-1] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)  # capitals with accents
    kept = digit | upper | ((data >= 97) & (data <= 122)) | (data >= 128)
    count = lambda mask: np.concatenate([[0], np.cumsum(mask)])
    letters, digits, breaks = count(kept), count(digit), count(data == 10)
    own = letters[end] > letters[begin]  # marks that stand alone are no words
    row, begin, end = row[own], begin[own], end[own]
    hashes = word_hashes(data[kept], letters[begin], letters[end])
    after = np.ones(len(row), bool)  # at the start of a sentence
    after[1:] = (row[1:] != row[:-1]) | np.isin(data[end[:-1] - 1], [33, 46, 58, 63]) | (breaks[begin[1:]] > breaks[end[:-1]])
    number, unit = digits[end] > digits[begin], np.zeros(len(row), bool)
    unit[1:] = number[:-1] & (row[1:] == row[:-1])
    unit &= np.isin(hashes, _unit_hashes())
    return row, hashes, *(np.where(unit, 3, np.where(number, 1, np.where(name, 2, 0))) for name in (upper[begin] & ~after, upper[begin]))


def _forms(row: np.ndarray, hashes: np.ndarray, readings: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window's place and hash in all its forms, and the hash of the five words from each place.

    A window matches another if they have a form in common: its words as they are, or
    its template in either reading. With too few words besides placeholders, the template
    goes on until it has enough, once to the right and once to the left.
    """
    at = np.arange(len(row) - WORDS + 1)
    at_rows = np.searchsorted(row, np.arange(row[-1] + 2))
    first, last = at_rows[row[at]], at_rows[row[at] + 1]
    words = run_hashes(hashes, at, at + WORDS)
    places, found = [at], [words]
    before = np.zeros_like(row)
    for kind in readings:
        tokens = np.where(kind > 0, mixed(kind.astype(np.uint64)), hashes)
        count = np.concatenate([[0], np.cumsum(kind == 0)])
        other = np.concatenate([[0], np.cumsum(kind != before)])
        literal = np.concatenate([np.full(LITERAL, -1), np.flatnonzero(kind == 0), np.full(LITERAL, len(row))])
        right = np.maximum(at + WORDS, literal[count[at] + 2 * LITERAL - 1] + 1)
        left = np.minimum(at, literal[count[at + WORDS]])
        few = count[at + WORDS] - count[at] < LITERAL
        # Only what differs from the form before is a form of its own.
        on = np.flatnonzero(right <= last)
        on = on[other[right[on]] > other[on]]
        back = np.flatnonzero(few & (left >= first))
        back = back[other[back + WORDS] > other[left[back]]]
        places += [on, back]
        found += [run_hashes(tokens, on, right[on]), mixed(run_hashes(tokens, left[back], back + WORDS) + np.uint64(1))]
        before = kind
    places, found = np.concatenate(places), np.concatenate(found)
    own = row[places] == row[places + WORDS - 1]
    return places[own], found[own], words


def windows(texts: DataFrame, key: str, wanted: np.ndarray | None = None) -> DataFrame:
    """``key, place, window, words, slots`` of all windows of ``texts`` (``key, text``), or of those in the sorted ``wanted``.

    A place has a row for each form of its window. ``words`` is a hash of the five words
    there, and ``slots`` has a hash of each, negative if the word can be a placeholder.
    """
    shared = None if wanted is None else texts.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                row, hashes, *readings = templates(part.column("text"))
                if len(row) < WORDS:
                    continue
                at, window, words = _forms(row, hashes, readings)
                if shared is not None and len(shared.value):
                    found = np.minimum(np.searchsorted(shared.value, window), len(shared.value) - 1)
                    own = shared.value[found] == window
                    at, window = at[own], window[own]
                values = (hashes >> np.uint64(1)).view(np.int64)
                slots = np.where(readings[-1] > 0, ~values, values)[at[:, None] + np.arange(WORDS)]
                first = np.searchsorted(row, np.arange(part.num_rows))
                yield pa.record_batch([
                    part.column(key).take(pa.array(row[at])), pa.array(at - first[row[at]]), pa.array(window.view(np.int64)),
                    pa.array(words[at].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * WORDS), pa.array(slots.ravel()))],
                    [key, "place", "window", "words", "slots"])

    return texts.select(key, "text").mapInArrow(run, f"{key} long, place long, window long, words long, slots array<long>")


def _consistent(similarity: float) -> Callable[[pa.RecordBatch], pa.RecordBatch | None]:
    """Whether each value of a question stands for one other in a stretch of text, and no two for the same.

    A question can repeat its windows. Each place is therefore compared with one
    other only, that of the longest chain of matches that it is in.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        x, y = batch.column("item_place").to_numpy(), batch.column("place").to_numpy()
        one = np.unique(np.stack([x, y]), axis=1, return_index=True)[1]
        taken, others, chosen = set(), set(), []
        for chain in chains(x[one], y[one]) if len(one) > 1 else [np.arange(1)]:
            for i in one[chain].tolist():
                if x[i] not in taken and y[i] not in others:
                    taken.add(x[i])
                    others.add(y[i])
                    chosen.append(i)
        a, b = (np.array(batch.column(k).take(pa.array(chosen, pa.int64())).to_pylist(), np.int64).ravel() for k in ("item_slots", "slots"))
        pairs = np.unique(np.stack([a, np.where(b < 0, ~b, b)])[:, a < 0], axis=1)
        if min(len(np.unique(side)) for side in pairs) < similarity * pairs.shape[1]:
            return None
        return batch.slice(0, 1).select(["doc_id", "item_id", "similarity"])

    return run


def find_benchmark(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, item_id, similarity, exact`` for every benchmark item that a document holds.

    ``similarity`` is the share of the item's windows that the document has, and
    ``exact`` tells whether all placeholder values are the same too. Items of fewer
    than five words, and null texts, are found nowhere. A benchmark of any size
    is looked up in passes of a bounded number of windows.
    """
    run = RunTables(docs.sparkSession, "decontamination")
    items = run.save(windows(benchmark, "item_id"), "items")
    sizes = items.groupBy("item_id").agg(F.countDistinct("words").alias("size"), (F.max("place") + 1).alias("length"))
    known = items.select("window").distinct()
    passes = known.count() // WINDOWS_PER_PASS + 1
    hits = None
    for i in range(passes):
        wanted = known.where(F.pmod("window", F.lit(passes)) == i).toPandas()["window"].to_numpy(np.int64)
        found = windows(docs, "doc_id", np.sort(wanted.view(np.uint64))) if len(wanted) else windows(docs.limit(0), "doc_id")
        hits = found if hits is None else hits.unionByName(found)
    pairs = (run.save(hits, "hits").join(items.withColumnsRenamed({"place": "item_place", "words": "item_words", "slots": "item_slots"}), "window")
             .join(sizes, "item_id")
             .withColumn("diagonal", (F.col("place") - F.col("item_place")) / F.greatest(F.col("length") / 2, F.lit(4)))
             # Half overlapping stretches, so that a question lies within one of them wherever it starts.
             .withColumn("stretch", F.explode(F.array(2 * F.floor("diagonal"), 2 * F.floor(F.col("diagonal") + 0.5) + 1))))
    keys = ["doc_id", "item_id", "stretch"]
    near = run.save(pairs.groupBy(*keys, "size", "item_words").agg(F.max((F.col("words") == F.col("item_words")).cast("int")).alias("same"))
                    .groupBy(*keys, "size").agg((F.count("*") / F.col("size")).alias("similarity"), (F.sum("same") / F.col("size")).alias("same"))
                    .where(F.col("similarity") >= similarity), "near")
    other = pairs.join(near.where(F.col("same") < similarity).select(*keys, "similarity"), keys).select(
        *keys, "similarity", "place", "item_place", "slots", "item_slots")
    other = apply_to_groups(other, keys, _consistent(similarity), "doc_id long, item_id long, similarity double")
    found = near.where(F.col("same") >= similarity).select("doc_id", "item_id", "similarity", (F.col("same") == F.col("similarity")).alias("exact"))
    return (found.unionByName(other.withColumn("exact", F.lit(False))).groupBy("doc_id", "item_id")
            .agg(F.max("similarity").alias("similarity"), F.max("exact").alias("exact")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All benchmark items found in the documents."""
    return find_benchmark(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
