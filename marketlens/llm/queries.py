"""The corpus operators applied to the tables of a corpus folder.

Each function takes ``(spark, corpus_dir)`` and returns a DataFrame; the folder
holds ``documents``, ``embeddings`` and ``pages`` as Parquet.
"""

from __future__ import annotations

import os
import uuid
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (bag_minhash, byte_bpe, collocations, content_sort, line_spread, main_text, quality_cascade,
                             quantised_links, rank_profiles, source_mix, token_files)
from marketlens.session import shared_dir


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def clean_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Documents without lines shared by ten or more sources."""
    return line_spread.drop_shared_lines(table(spark, corpus_dir, "documents"))


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document with its group of equal texts."""
    return content_sort.exact_groups(table(spark, corpus_dir, "documents"))


def exact_copies_sql() -> str:
    """DuckDB SQL that states what :func:`exact_copies` returns."""
    return resources.files(__package__).joinpath("exact_copies.sql").read_text(encoding="utf-8")


def source_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mixed = source_mix.mix_copies(table(spark, corpus_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    Documents whose CRC-32 of the id leaves 2 when divided by 4 are held out of learning.
    """
    docs = table(spark, corpus_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = rank_profiles.learn(docs.where(~held_out))
    return rank_profiles.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles,
                                 score_col="score").drop("text")


def byte_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text they decode to."""
    return byte_bpe.round_trip(table(spark, corpus_dir, "documents"), byte_bpe.default_rank_file())


def token_index(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Writes the token files of all documents and lists what they hold."""
    path = f"{shared_dir(spark)}/token-files-{uuid.uuid4().hex}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(table(spark, corpus_dir, "documents"), path, tokenizer)
    return token_files.read_token_files(spark, path, with_ids=False)


def near_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return bag_minhash.near_groups(table(spark, corpus_dir, "documents"))


def similar_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every embedding with its links of cosine 0.9 or more and their component."""
    return quantised_links.similar_vectors(table(spark, corpus_dir, "embeddings"))


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, corpus_dir, "pages")
    texts = main_text.extract_main_text(pages.select("page_id", "url", "html"), main_text.train())
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def phrases(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations.mine_collocations(table(spark, corpus_dir, "documents"))


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it passes the quality rules."""
    judged = quality_cascade.judge(table(spark, corpus_dir, "documents").select("doc_id", "text"))
    return judged.select("row.doc_id", *quality_cascade.MEASURES, "base_failed", "kept")
