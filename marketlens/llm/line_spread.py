"""Removal of lines that many sites share.

Each distinct line gets a HyperLogLog sketch of the sites it occurs on; the
sketches merge by aggregation, so a line found everywhere travels as one small
sketch per task.  Lines whose estimate lies near the threshold are counted
exactly before anything is removed.

Documents then learn the places of their shared lines, so cleaning one takes time in
proportion to its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir

SKETCH_BITS = 10
NEAR = 0.15  # over four standard errors of a sketch with 2^10 registers
HOT_SHARE = 1e-3  # a line with more than this share of all occurrences is dealt over several tasks


def bare(line: Column) -> Column:
    """The line without ASCII white space around it."""
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def _hashed(*values: Column) -> Column:
    """128 bits that stand for some values."""
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def _lines(rows: DataFrame) -> DataFrame:
    """``_doc, _site, _place, _key`` of every line that is not blank."""
    split = rows.select("_doc", "_site", F.posexplode(F.split("_text", "\n")).alias("_place", "_line"))
    return split.withColumn("_line", bare(F.col("_line"))).where("_line <> ''") \
        .select("_doc", "_site", "_place", _hashed(F.col("_line")).alias("_key"))


def _occurrences(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lines whose key is in ``wanted`` (``_key, _n``), where ``_n`` tells how often it occurs.

    No more than ``1 / HOT_SHARE`` lines can each hold more than that share; their
    occurrences meet their key in several tasks.
    """
    limit = wanted.select((F.sum("_n") * F.lit(HOT_SHARE)).alias("limit")).scalar()
    hot = wanted.where(F.col("_n") > limit).select("_key", F.ceil(F.col("_n") / limit).alias("_parts"))
    part = F.when(F.col("_parts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("_doc", "_place"), F.col("_parts")))
    parts = F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1)
    dealt = lines.join(F.broadcast(hot), "_key", "left").withColumn("_part", part.cast("long")).drop("_parts")
    return dealt.join(wanted.join(F.broadcast(hot), "_key", "left").select("_key", F.explode(parts).alias("_part")),
                      ["_key", "_part"])


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``_key, _n`` of the lines that occur on at least ``min_sites`` distinct sites, ``_n`` times in all."""
    spread = lines.groupBy("_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_site", F.lit(SKETCH_BITS))).alias("_sites"), F.count(F.lit(1)).alias("_n"))
    candidates = spread.where(F.col("_sites") >= min_sites * (1 - NEAR)).checkpoint()
    near = candidates.where(F.col("_sites") <= min_sites * (1 + NEAR)).select("_key", "_n")
    enough = _occurrences(lines, near).select("_key", "_site").distinct() \
        .groupBy("_key").count().where(F.col("count") >= min_sites).select("_key")
    return candidates.where(F.col("_sites") > min_sites * (1 + NEAR)).select("_key", "_n") \
        .unionByName(near.join(enough, "_key")).checkpoint()


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      site_col: str = "source", min_sites: int = 10) -> DataFrame:
    """Documents without the lines found on ``min_sites`` or more distinct sites.

    Returns the input columns with the cleaned text, plus ``lines_removed``.
    Lines are compared without their outer white space; remaining lines keep
    their order and their white space.  Copies of whole documents spread their
    lines too, so drop exact copies first where these should stay.

    * A NULL text stays NULL and an empty one empty, with 0 lines removed;
      blank lines are never removed.
    * NULL sites together count as one site.
    * Repeated rows, also rows that share an id, are all kept and cleaned.
    * An empty table gives an empty result.  Other columns may have any name; one
      named ``lines_removed`` is replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    row = docs.select(F.struct("*").alias("row"))
    text, site = F.col("row")[text_col], F.coalesce(F.col("row")[site_col].cast("string"), F.lit(""))
    # Rows of equal id and text have equal lines, so they may share one entry.
    rows = row.select("row", _hashed(F.col("row")[id_col], text).alias("_doc"), site.alias("_site"), text.alias("_text"))
    lines = _lines(rows)
    hits = _occurrences(lines, shared_lines(lines, min_sites)).groupBy("_doc") \
        .agg(F.array_sort(F.collect_set("_place")).alias("_hits"))

    # One flag per line up to the last shared one: NULL keeps the line, true removes it.
    before = F.concat(F.array(F.lit(-1)), F.col("_hits"))
    gaps = F.zip_with("_hits", F.slice(before, 1, F.size("_hits")), lambda hit, last: hit - last - 1)
    flags = F.flatten(F.transform(gaps, lambda gap: F.concat(
        F.array_repeat(F.lit(None).cast("boolean"), gap), F.array(F.lit(True)))))
    left = F.array_join(F.filter(F.zip_with(F.split("_text", "\n"), flags, lambda line, gone: F.when(gone.isNull(), line)),
                                 lambda line: line.isNotNull()), "\n")
    cleaned = rows.join(hits, "_doc", "left").select(
        "row", F.when(F.col("_hits").isNull(), F.col("_text")).otherwise(left).alias("_text"),
        F.coalesce(F.size("_hits"), F.lit(0)).cast("long").alias("_removed"))
    columns = [(F.col("_text") if c == text_col else F.col("row")[c]).alias(c)
               for c in docs.columns if c.lower() != "lines_removed"]
    return cleaned.select(*columns, F.when(F.col("_removed") > 0, F.col("_removed")).otherwise(0).alias("lines_removed"))
