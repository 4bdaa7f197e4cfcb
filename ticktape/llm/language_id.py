"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row are
bound into one vector: the product of their vectors, each rotated by its place.
The sum of these is a text's profile; the sum of a language's profiles is its
prototype. A text has the language whose prototype has the largest cosine with
its profile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.tables import read
from ticktape.llm.words import release_memory

WIDTH = 1024
UNKNOWN = "und"
#: Training documents of each language, about, at most.
SAMPLE = 3000
#: Characters and texts that are worked on at a time; longer texts are added up piece by piece.
PIECE, TEXTS = 1 << 18, 256
#: Three-letter vectors that are made at a time.
GRAMS = 8192


@lru_cache(maxsize=20_000)
def letter_vector(code: int) -> np.ndarray:
    """Of a code point; 0 stands for all that is between words."""
    return np.random.Generator(np.random.Philox(key=code)).integers(0, 2, WIDTH, dtype=np.int8) * 2 - 1


def _add_profiles(texts: list[str], owners: list[int], out: np.ndarray) -> None:
    """Add each text's three-letter vectors to its owner's row of ``out``."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    found, number = np.unique(codes, return_inverse=True)
    letter = np.array([chr(c).isalpha() for c in found.tolist()])
    kept = letter[number]
    kept[1:] |= kept[:-1] | (owner[1:] != owner[:-1])  # of what is between two words, one place stays
    kept[:1] = True
    found, number, owner = np.where(letter, found, 0), np.where(letter[number], number, -1)[kept], owner[kept]
    if len(number) < 3:
        return
    size = len(found) + 1
    grams = ((number[:-2] + 1) * size + number[1:-1] + 1) * size + number[2:] + 1
    whole = (owner[:-2] == owner[2:]) & (number[1:-1] >= 0)
    grams, gram = np.unique(grams[whole], return_inverse=True)
    vectors = np.stack([letter_vector(0), *map(letter_vector, found.tolist())])
    parts = [np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors]
    # How often each text has each of its own grams, in the order of grams: most texts lack most of them.
    cells, counts = np.unique(gram * len(texts) + owner[:-2][whole], return_counts=True)
    gram, owner = np.divmod(cells, len(texts))
    for a in range(0, len(grams), GRAMS):
        g = grams[a : a + GRAMS]
        own = slice(*np.searchsorted(gram, [a, a + GRAMS]))
        # Damped, so that a line repeated many times doesn't outweigh the rest.
        often = np.zeros((len(texts), len(g)), np.float32)
        often[owner[own], gram[own] - a] = np.log1p(counts[own], dtype=np.float32)
        bound = parts[0][g // size**2].astype(np.float32)
        bound *= parts[1][g // size % size]
        bound *= parts[2][g % size]
        np.add.at(out, owners, often @ bound)
        del bound  # else there are two while the next is made


def _in_parts(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The rows of ``profiles``, some hundred at a time."""
    out, row = np.zeros((TEXTS, WIDTH), np.float32), 0
    pieces, owners, size = [], [], 0

    def finished() -> np.ndarray:
        length = np.linalg.norm(out[:row], axis=1, keepdims=True)
        return out[:row] / np.where(length > 0, length, 1)

    for text in texts:
        if row == len(out):
            out = np.concatenate([out, np.zeros_like(out)])
        text = f"\0{text or ''}\0"  # the first and the last word have an end on both sides too
        for a in range(0, len(text), PIECE):
            pieces.append(text[max(0, a - 2) : a + PIECE].lower())
            owners.append(row)
            size += len(pieces[-1])
            if size >= PIECE or len(pieces) >= TEXTS:
                _add_profiles(pieces, owners, out)
                pieces, owners, size = [], [], 0
        row += 1
        if not pieces:
            yield finished()
            out, row = np.zeros((TEXTS, WIDTH), np.float32), 0
    if pieces:
        _add_profiles(pieces, owners, out)
        yield finished()


def profiles(texts: Iterable[str | None]) -> np.ndarray:
    """One row of length 1 for every text; zeros for a null text or one without letters."""
    return np.concatenate([np.zeros((0, WIDTH), np.float32), *_in_parts(texts)])


def learn_prototypes(docs: DataFrame, sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """A prototype for every non-null ``lang`` of ``docs`` (``doc_id, text, lang``).

    Of each language, about ``sample`` documents are used, chosen by a hash of
    their id, or all if it has fewer. One count and one vector for each language
    reach the driver.
    """
    docs = docs.where("lang is not null and text is not null")
    counts = dict(docs.groupBy("lang").count().collect())
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, sample / n)])
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / float(1 << 30)
                        < F.element_at(share, F.col("lang")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch.column("lang").unique():
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                for found in _in_parts(x.as_py() for x in own.column("text")):
                    # Whole numbers add up to the same in any order.
                    sums[lang.as_py()] = sums.get(lang.as_py(), 0) + np.rint(found * 1e6).astype(np.int64).sum(axis=0)
            release_memory()
        if sums:
            yield pa.record_batch([pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.int64()))], ["lang", "profile"])

    rows = (chosen.select("lang", "text").mapInArrow(add_up, "lang string, profile array<long>")
            .select("lang", F.posexplode("profile").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("profile"))
            .select("lang", "profile.value").orderBy("lang").collect())
    found = {lang: np.array(values, np.float64) for lang, values in rows}
    return {lang: v / np.linalg.norm(v) for lang, v in found.items() if v.any()}


def language_of(text: Column | str, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang`` and ``score``, the cosine with that language's prototype (0 at least).

    Null texts and texts without letters are ``und`` with score 0. If no language
    was learned, all others have a null ``lang`` and score 0. Of equal scores, the
    first language by name wins.
    """
    names = np.array(sorted(prototypes) or [None], object)
    matrix = np.stack([prototypes.get(n, np.zeros(WIDTH)) for n in names]).astype(np.float32)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            langs, scores = [], []
            for known in _in_parts(x.as_py() for x in texts):
                score, lettered = known @ matrix.T, known.any(axis=1)
                langs += np.where(lettered, names[score.argmax(axis=1)], UNKNOWN).tolist()
                scores.append(np.where(lettered, np.clip(score.max(axis=1), 0, 1), 0).astype(np.float64))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate([*scores, np.zeros(0)]))], ["lang", "score"])
            release_memory()

    return predict(text)


def held_out() -> Column:
    """Whether a document is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document: ``doc_id, held_out, lang_pred, score``."""
    docs = read(spark, folder, "documents")
    found = language_of("text", learn_prototypes(docs.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
