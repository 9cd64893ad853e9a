"""Prepares documents for training: from raw rows to token ids.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, corpus_dir)`` and
works on all rows the step before it kept; all but the last return the columns of
``documents``.  ``run`` writes every step's rows to the shared folder and reads
them again for the next one, so a lost executor or a restart costs one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bag_minhash, byte_bpe, content_sort, rank_profiles, source_mix
from marketlens.session import shared_dir

MIN_LANGUAGE_SCORE = 0.2  # running text of a learned language scores above 0.35, random letters below 0.2 (long) to 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drops documents without letters and those that resemble none of the languages in ``lang``."""
    profiles = rank_profiles.learn(docs)
    found = rank_profiles.predict(docs.select("text", F.struct("*").alias("row")), profiles)
    return found.where((F.col("lang_pred") != rank_profiles.UNKNOWN) & (F.col("lang_score") >= MIN_LANGUAGE_SCORE)) \
        .select("row.*")


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keeps the largest id of each group of equal texts."""
    return content_sort.drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keeps the smallest id of each group of near copies."""
    return bag_minhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Repeats or leaves out documents until sources have their target sizes."""
    return source_mix.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Token ids of every document, with a digest of the text they decode to."""
    return byte_bpe.encode_checked(docs.select("doc_id", "lang", "source", "text"), byte_bpe.default_rank_file()) \
        .drop("text")


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", keep_one_exact_copy),
    ("near dedup", keep_one_near_copy),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """All stages over ``documents`` of a corpus folder; returns what the last one made."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{corpus_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, corpus_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
