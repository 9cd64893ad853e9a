"""Exact dedup by sorting contents.

Texts are compared after lower-casing A-Z only.  Spark samples splitters from
the leading bytes, range-partitions the texts by them and sorts every
partition (spilling to disk when needed), so equal texts end up next to each
other; the window over the sorted rows compares each whole text with its
neighbour and so finds the groups without hashing decisions.

A text repeated very often would fill one partition.  Such texts are found by
a count over 8-byte hashes first (at most ``1 / hot_share`` of them can
exist), their rows are dealt over several sort groups, and only the groups'
leaders meet again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPLITTER_CHARS = 32


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is; NULL becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def _grouped(docs: DataFrame, id_col: str, text_col: str, hot_share: float) -> DataFrame:
    """``row, keep_id, group_size, kept, text_sha256``; ``row`` holds the whole input row.

    Rows are shuffled once, with their texts as they are.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = normalised(F.col("row")[text_col])
    doc_id = F.col("row")[id_col]
    rows = row.withColumn("_hash", F.xxhash64(text)).withColumn("_lead", F.substring(text, 1, SPLITTER_CHARS))

    limit = docs.select((F.count(F.lit(1)) * F.lit(hot_share)).alias("limit")).scalar()
    hot = (rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
           .where((F.col("_n") > 1) & (F.col("_n") > limit))
           .select("_hash", F.ceil(F.col("_n") / F.greatest(limit, F.lit(1.0))).alias("_split")))
    # No more than 1 / hot_share texts can each hold more than hot_share of the rows.
    keys = ["_lead", "_hash", "_salt"]
    ordered = rows.join(F.broadcast(hot), "_hash", "left").withColumn(
        "_salt", F.when(F.col("_split").isNull(), F.lit(-1))
        .otherwise(F.pmod(F.xxhash64(doc_id), F.col("_split"))).cast("long")) \
        .select(*keys, "row").repartitionByRange(*keys).withColumn("_text", text)

    neighbours = Window.partitionBy(*keys, "_text").orderBy(doc_id.desc_nulls_last())
    whole = neighbours.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    groups = ordered.select(
        "row", "_salt", "_text",
        F.row_number().over(neighbours).alias("_place"),
        F.first(doc_id).over(whole).alias("_keep"),
        F.count(F.lit(1)).over(whole).alias("_size"),
    ).withColumn("text_sha256", F.sha2("_text", 256)).drop("_text")

    leaders = groups.where((F.col("_salt") >= 0) & (F.col("_place") == 1)) \
        .groupBy("text_sha256").agg(F.max("_keep").alias("_all_keep"), F.sum("_size").alias("_all_size"))
    joined = groups.join(F.broadcast(leaders), "text_sha256", "left")
    keep = F.when(F.col("_all_size").isNotNull(), F.col("_all_keep")).otherwise(F.col("_keep"))
    return joined.select(
        "row", keep.alias("keep_id"), F.coalesce("_all_size", "_size").alias("group_size"),
        ((F.col("_place") == 1) & doc_id.eqNullSafe(keep)).alias("kept"), "text_sha256")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 hot_share: float = 1e-4) -> DataFrame:
    """One row per input row: its group of equal texts and whether it stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Of equal texts
    the row of the largest id stays; every other row names it in ``keep_id``.

    * NULL and empty texts are equal to each other.
    * Rows that repeat an id with an equal text count separately and one of them
      stays; a NULL id loses to any other.
    * An empty table gives an empty result; other columns are ignored.
    """
    found = _grouped(docs.select(id_col, text_col), id_col, text_col, hot_share)
    return found.select(F.col("row")[id_col].alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      hot_share: float = 1e-4) -> DataFrame:
    """The rows that :func:`exact_groups` keeps, one per text, columns unchanged."""
    kept = _grouped(docs, id_col, text_col, hot_share).where("kept")
    return kept.select(*[F.col("row")[c].alias(c) for c in docs.columns])
