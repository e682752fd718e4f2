"""Prepare a text corpus for training: five stages, each over all that the one before kept.

1. ``language``: documents in no recognisable language go.
2. ``lines``: lines that many documents share stay in one of them.
3. ``near_duplicates``: of documents with nearly the same words, one stays.
4. ``benchmark``: documents that hold a passage of the benchmark go.
5. ``tokens``: the texts become token ids.

A stage takes the session, the documents and the folder of the corpus tables,
and returns documents with the same columns; the last one puts tokens in place
of the text. Each
stage's result is written to the folder that all executors share, so a lost
executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import bpe_tree, decontaminate, jaccard_join, language_gru, line_dedup
from storelens.llm.texts import free_name, read_table, stored
from storelens.session import apply_settings

#: Probability that a document's language must reach; even a guess between five languages is above it.
LEAST_SURE = 0.3
#: Near duplicates share this percentage of their runs of so many words, or more; a copy with a fifth of new text is one.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that the language network cannot place."""
    apply_settings(spark)
    labelled = language_gru.label_languages(docs, language_gru.fit_network(docs))
    found = F.col(free_name(docs, "language"))
    placed = (found["lang_pred"] != language_gru.UNDETERMINED) & (found["score"] >= LEAST_SURE)
    return labelled.filter(placed).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that many documents share out of all but one."""
    apply_settings(spark)
    return line_dedup.dedup_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    apply_settings(spark)
    return jaccard_join.one_of_each(docs, NEAR_WORDS, NEAR_PERCENT)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    apply_settings(spark)
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's other columns, its number of tokens, and their ids as little-endian unsigned 32-bit integers."""
    apply_settings(spark)
    others = [c for c in docs.columns if c != "text"]
    packed = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"))
    encoded = bpe_tree.encode_documents(packed, bpe_tree.vocabulary_path(), others=("row",))
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias(free_name(docs, "n_tokens"))
    return encoded.select(*(F.col("row")[c].alias(c) for c in others), n_tokens, F.col("ids").alias(free_name(docs, "ids")))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_texts),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the corpus in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
