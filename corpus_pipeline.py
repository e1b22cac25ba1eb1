"""A training corpus from raw documents, in five stages.

Documents without letters go, repeated lines and near-duplicates go, the
sources are mixed to their weights in training order, and the texts become
token ids. Each stage works on all that the one before it kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import language, lines, mixing, queries, shingles, tokens
from cinerank.session import checkpoint_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language can be told; all with letters if none has a label to learn from."""
    return language.keep_identified(docs, language.learn(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that one with a smaller id also holds.

    Those left without a word go, and so do those of which a fifth or less is left:
    they are near copies, down to what tells them apart, and look like nothing else.
    """
    found = lines.deduplicate(docs.withColumn("_before", F.length("text")))
    kept = found.where(F.col("text").rlike(r"[^\x20\x09-\x0D]") & (F.length("text") * 5 > F.col("_before"))).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    classes = shingles.components(docs)
    return docs.join(classes.where("component_id = doc_id"), "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents in training order, as often as the mix takes them."""
    sizes = mixing.measure(docs).checkpoint()
    planned = mixing.plan(sizes, queries.source_schedules(sizes.select("source").distinct()))
    return mixing.arrange(docs, planned, whole=True).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each text as packed token ids."""
    return tokens.encode(docs, tokens.read_model(tokens.default_model()))


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
