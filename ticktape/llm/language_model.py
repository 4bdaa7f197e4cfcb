"""A language model of word pairs with interpolated modified Kneser-Ney smoothing.

Spark counts words and pairs of words. Both are kept as sorted arrays of hashes or
keys with their counts, in files of the folder that all executors share, and the
workers that score texts map these files into memory.

A word after another has the probability

    (count of the pair - discount) / count of the first + weight * base

where the discount depends on whether the pair occurs once, twice or more often, the
weight is what the discounts leave over, and the base is in how many different pairs
the word comes second, smoothed in the same way with an equal share for every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.runs import apply_to_groups
from ticktape.llm.shared_arrays import SortedFile, look_up, read_arrays, sorted_files, write_arrays
from ticktape.llm.tables import RunTables, read
from ticktape.llm.words import mixed, pieces, text_bytes, word_hashes, word_places

#: The hash of the end of a text, which counts as a word, and the rank of the place before its first word.
END = np.int64(-0x61C8864680B583EB)
START = np.uint64(0xFFFFFFFF)
#: Bytes of text that a worker counts or scores at a time; more make fewer passes over the model.
PIECE = 8 << 20
#: Pairs of words in a text, and words, that one file of the model is for, about.
PER_FILE, WORDS_PER_FILE = 2_000_000, 1 << 17
#: What the simple model that scores are compared with adds to every count.
ADDED = 0.1


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, an end after each row's, and each row's start among them with the end of the last."""
    data, starts = text_bytes(part.column("text"))
    row, begin, end = word_places(data, starts)
    first = np.searchsorted(row, np.arange(part.num_rows + 1))
    return np.insert(word_hashes(data, begin, end).view(np.int64), first[1:], END), first + np.arange(part.num_rows + 1)


def _discounts(n: list[int]) -> list[float]:
    """What is taken off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    if min(n) > 0:
        y = n[0] / (n[0] + 2 * n[1])
        found = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
        if all(0 < d <= k for k, d in enumerate(found, 1)):
            return [0.0, *found]
    return [0.0, 0.5, 1.0, 1.5]  # too few texts to estimate them


@dataclass
class LanguageModel:
    """Where the model's files are, and the numbers that hold for all words."""

    words: list[SortedFile]
    start: str
    pairs: list[tuple[str, int]]
    tokens: int
    discounts: list[float]
    base_discounts: list[float]
    base_total: int
    base_left: float

    @property
    def size(self) -> int:
        """How many different words there are, the end of a text included."""
        return sum(f.count for f in self.words)

    def base(self, pairs: np.ndarray) -> np.ndarray:
        """The probability of words that come second in so many different pairs, 0 for unknown ones."""
        if not self.base_total:
            return np.ones(len(pairs))
        rest = self.base_left / (self.size + 1)
        return (pairs - np.array(self.base_discounts)[np.minimum(pairs, 3)] + rest) / self.base_total


def _ids(words: list[SortedFile], tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every token's rank among the model's words, -1 if it isn't one, and its count."""
    own, at = np.unique(tokens, return_inverse=True)
    ids, counts = np.full(len(own), -1), np.zeros(len(own), np.int64)
    for file, part, place, (n,) in look_up(words, own, np.int64):
        ids[part] = np.where(place < 0, -1, place + file.rank)
        counts[part] = np.where(place < 0, 0, n[place])
    return ids[at], counts[at]


def _pairs(ids: np.ndarray, counts: np.ndarray, starts: np.ndarray, tokens: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word with the one before it, and the part of the model where the pair belongs.

    A word's pairs are in one part, but those of very frequent words are in all.
    """
    before = np.roll(ids, 1).astype(np.uint64)
    before[starts[:-1]] = START
    spread = np.roll(counts, 1) > tokens // (8 * parts)
    spread[starts[:-1]] = True
    keys = (before << np.uint64(32)) | ids.astype(np.uint32)
    return keys, mixed(np.where(spread, keys, before) + np.uint64(1)) % np.uint64(parts)


def _planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones, and so on: sorted numbers are easier to compress that way."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[new], np.add.reduceat(values[order], new, axis=0) if len(keys) else values


def _count_pairs(texts: DataFrame, words: list[SortedFile], tokens: int, parts: int) -> DataFrame:
    """``part, keys, counts``: the word pairs of each piece of text, packed, for every part of the model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, size=PIECE):
                found, starts = _tokens(piece)
                keys, part = _pairs(*_ids(words, found), starts, tokens, parts)
                order = np.lexsort((keys, part))
                keys, part = keys[order], part[order]
                new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                n, keys, part = np.diff(np.append(new, len(keys))).astype(np.uint32), keys[new], part[new]
                cut = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])).tolist()
                yield pa.record_batch([pa.array(part[cut[:-1]].astype(np.int64)),
                                       pa.array([_planes(keys[a:b]) for a, b in zip(cut, cut[1:])], pa.binary()),
                                       pa.array([_planes(n[a:b]) for a, b in zip(cut, cut[1:])], pa.binary())], ["part", "keys", "counts"])

    return texts.select("text").mapInArrow(run, "part long, keys binary, counts binary")


def _pair_files(run: RunTables, packed: DataFrame, words: list[SortedFile], folder: str) -> DataFrame:
    """Write each part of the pairs, sorted. A row for each file, and packed rows for the words in it, by their file.

    The latter have the words' places there and, for first words, their count and
    their pairs that occur once, twice and more often; for ``second`` words, their pairs.
    """
    ranks = np.array([f.rank for f in words])

    def merge(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = [[_from_planes(x.as_py(), t) for x in batch.column(k)] for k, t in (("keys", np.uint64), ("counts", np.uint32))]
        keys, counts = _summed(np.concatenate(parts[0]), np.concatenate(parts[1]).astype(np.int64))
        first, second = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
        sums = [np.add.reduceat(x, new, dtype=np.int64) for x in (counts, counts == 1, counts == 2, counts > 2)]
        other, pairs = np.unique(second, return_counts=True)
        rows = []
        for is_second, ids, stats in ((False, first[new], np.stack(sums)), (True, other, pairs[None])):
            # Words are in order, and so are their files; the start of a text comes last.
            file = np.where(ids == int(START), -1, np.searchsorted(ranks, ids, "right") - 1)
            cut = np.flatnonzero(np.concatenate([[True], file[1:] != file[:-1], [True]])).tolist()
            for a, b in zip(cut, cut[1:]):
                place = ids[a:b] - (ranks[file[a]] if file[a] >= 0 else int(START))
                rows.append((int(file[a]), is_second, _planes(place.astype(np.uint32)),
                             _planes(stats[:, a:b].ravel()), None, None, None, None))
        rows.append((None, None, None, None, write_arrays(folder, keys, counts.astype(np.uint32)), len(keys), batch.column("part")[0].as_py(),
                     [int((counts == k).sum()) for k in (1, 2, 3, 4)]))
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
            pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64())))],
            ["file", "second", "ids", "stats", "path", "count", "part", "once_to_four"])

    return run.save(apply_to_groups(packed, ["part"], merge, "file long, second boolean, ids binary, stats binary, path string, count long, part long, "
                                    "once_to_four array<long>"), "pairs")


def _follower_files(merged: DataFrame, words: list[SortedFile], discounts: list[float], folder: str) -> DataFrame:
    """``file, path, once_to_four, total``: for each file of words, one with its words' count and weight as first words
    and their pairs as second ones. File -1 is for the start of a text."""
    sizes = {i: f.count for i, f in enumerate(words)} | {-1: 1}

    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        file = batch.column("file")[0].as_py()
        total = np.zeros((sizes[file], 5), np.int64)
        for second, ids, stats in zip(*[batch.column(k) for k in ("second", "ids", "stats")]):
            at, columns = _from_planes(ids.as_py(), np.uint32), [4] if second.as_py() else [0, 1, 2, 3]
            for column, values in zip(columns, _from_planes(stats.as_py(), np.int64).reshape(len(columns), -1)):
                total[at, column] += values
        weight = total[:, 1:4] @ np.array(discounts[1:]) / np.maximum(total[:, 0], 1)
        path = write_arrays(folder, total[:, 0], weight, total[:, 4])
        return pa.record_batch({"file": [file], "path": [path], "once_to_four": [[int((total[:, 4] == k).sum()) for k in (1, 2, 3, 4)]],
                                "second": [int((total[:, 4] > 2).sum())], "total": [int(total[:, 4].sum())]})

    return apply_to_groups(merged.where("file is not null").select("file", "second", "ids", "stats"), ["file"], add,
                           "file long, path string, once_to_four array<long>, second long, total long")


def train(texts: DataFrame) -> LanguageModel:
    """The model of all ``texts`` (column ``text``); a null text is empty, and every text ends with a word of its own.

    Of the model, only the names of its files and a few sums are gathered on the driver.
    """
    run = RunTables(texts.sparkSession, "language-model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, size=PIECE):
                word, n = np.unique(_tokens(piece)[0], return_counts=True)
                yield pa.record_batch({"word": word, "n": n})

    counts = run.save(texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    tokens = counts.agg(F.sum("n")).first()[0] or 0
    words = sorted_files(counts, "word", "n", f"{run.root}/word-files", WORDS_PER_FILE)
    parts = max(1, -(-tokens // PER_FILE))
    merged = _pair_files(run, _count_pairs(texts, words, tokens, parts), words, f"{run.root}/pair-files")
    # A row for each file reaches the driver.
    files = merged.where("path is not null").select("path", "count", "part", "once_to_four").collect()
    discounts = _discounts([sum(r.once_to_four[k] for r in files) for k in range(4)])
    followers = {r.file: r for r in _follower_files(merged, words, discounts, f"{run.root}/follower-files").collect()}
    n = [sum(r.once_to_four[k] for r in followers.values()) for k in range(4)]
    base, total = _discounts(n), sum(r.total for r in followers.values())
    left = base[1] * n[0] + base[2] * n[1] + base[3] * sum(r.second for r in followers.values())
    for i, f in enumerate(words):
        f.more = followers[i].path
    pairs = {r.part: (r.path, r["count"]) for r in files}
    return LanguageModel(words, followers[-1].path if words else "", [pairs.get(i, ("", 0)) for i in range(parts)],
                         tokens, discounts, base, total, left)


def _log_probabilities(model: LanguageModel, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The decimal logarithm of each word's probability after the one before it, and the word's count in training."""
    own, at = np.unique(tokens, return_inverse=True)
    ids, counts, total, pairs = (np.zeros(len(own), np.int64) for _ in range(4))
    weight = np.ones(len(own))
    for file, part, place, (n,) in look_up(model.words, own, np.int64):
        known, place = np.flatnonzero(place >= 0) + part.start, place[place >= 0]
        as_first, left, as_second = read_arrays(file.more, file.count, np.int64, np.float64, np.int64)
        ids[known], counts[known] = place + file.rank, n[place]
        total[known], weight[known], pairs[known] = as_first[place], left[place], as_second[place]
    base, counts = model.base(pairs)[at], counts[at]
    total, weight = np.roll(total[at], 1), np.roll(weight[at], 1)
    if model.start:
        first, left, _ = read_arrays(model.start, 1, np.int64, np.float64, np.int64)
        total[starts[:-1]], weight[starts[:-1]] = first[0], left[0]
    keys, part = _pairs(ids[at], counts, starts, model.tokens, len(model.pairs))
    seen = np.flatnonzero((counts > 0) & (total > 0))
    seen = seen[np.lexsort((keys[seen], part[seen]))]
    bounds, n = np.searchsorted(part[seen], np.arange(len(model.pairs) + 1)), np.zeros(len(tokens), np.int64)
    for (path, count), a, b in zip(model.pairs, bounds.tolist(), bounds[1:].tolist()):
        if b > a and count:
            stored, times = read_arrays(path, count, np.uint64, np.uint32)
            place = np.minimum(np.searchsorted(stored, keys[seen[a:b]]), count - 1)
            n[seen[a:b]] = np.where(stored[place] == keys[seen[a:b]], times[place], 0)
    pair = (n - np.array(model.discounts)[np.minimum(n, 3)]) / np.maximum(total, 1)
    return np.log10(np.where(total > 0, pair + weight * base, base)), counts


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs`` (``doc_id, text``).

    ``score`` is the decimal logarithm of the text's probability, and ``base_score``
    that by a model of single words. ``n_tokens`` counts the words and the end of the
    text, ``n_known`` those that the model was trained on. A null text is empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowest = np.log10(model.tokens + ADDED * (model.size + 1))
        for batch in batches:
            for piece in pieces(batch, size=PIECE):
                tokens, starts = _tokens(piece)
                score, counts = _log_probabilities(model, tokens, starts)
                sums = [np.add.reduceat(x, starts[:-1]) for x in ((counts > 0).astype(np.int64), np.log10(counts + ADDED) - lowest, score)]
                yield pa.record_batch([piece.column("doc_id"), pa.array(np.diff(starts)), pa.array(sums[0]),
                                       pa.array(np.full(len(sums[0]), model.tokens)), pa.array(sums[1]), pa.array(sums[2])],
                                      ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out() -> Column:
    """A tenth of all documents, by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % 10 == 0


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """All documents scored by a model of nine tenths of them, with the perplexity of each."""
    docs = read(spark, folder, "documents")
    return score_texts(docs, train(docs.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
