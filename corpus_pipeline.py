"""From raw documents to training shards, in stages that are written and read again.

Each stage takes the documents that the one before it kept. All but the last
return documents; the last one says where each goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.decontamination import find_benchmark
from ticktape.llm.id_filters import without_ids
from ticktape.llm.language_id import UNKNOWN, held_out, language_of, learn_prototypes
from ticktape.llm.mixing import mix_sources, word_count, words_taken
from ticktape.llm.ngram_join import similar_documents
from ticktape.llm.sharding import shard_texts
from ticktape.llm.tables import RunTables, read


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter in them; all others stay, also if no language could be learned."""
    found = language_of("text", learn_prototypes(docs.where(~held_out())))
    return docs.where(~found["lang"].eqNullSafe(UNKNOWN))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of similar documents, keep the one with the smallest id."""
    dropped = similar_documents(docs).where("component_id != doc_id").select("doc_id")
    return without_ids(docs, dropped)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    leaks = find_benchmark(docs, read(spark, folder, "benchmark")).select("doc_id").distinct()
    return without_ids(docs, leaks)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents until each source has its share of words.

    A document comes as often as the mix takes its words, rounded.
    """
    taken = words_taken(*mix_sources(docs, word_count(F.col("text")))).where("size > 0")
    copies = taken.groupBy("doc_id").agg(F.round(F.max(F.col("taken") / F.col("size"))).cast("int").alias("copies"))
    often = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return docs.join(copies.where("copies > 0").select("doc_id", often.alias("_copy_no")), "doc_id").select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shard and slot of every document, equal texts together."""
    return shard_texts(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    tables, docs = RunTables(spark, "corpus"), read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = tables.save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
