"""Mixing of sources to target weights by systematic sampling.

Every source has a target number of words.  Each of its documents is expected
``target / source size`` times; these expected copies are summed in order of
document size, one offset drawn per source is added, and a document is emitted
once for every integer its sum crosses.  Because neighbours in that order are
alike in size, the words taken stay within about one document of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
LOCAL_BITS = 33  # monotonically_increasing_id has the row's place in its partition in the low bits


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   max_repeat: float = 3.0) -> DataFrame:
    """Target size of each source from ``source, source_size``, one row per source.

    Sources in code point order, NULL last, get the weights in turn and share the
    sum of all sizes by weight.  A target stops at ``max_repeat`` times its
    source's size and the rest is shared again by weight.  Filling sources in the
    order in which they reach their stop gives the outcome of that resharing at
    once: with the first k stopped, the others all get the same share per weight.
    """
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])[(F.row_number().over(listed) - 1) % len(weights)]
    stops = sizes.select("source", "source_size", turn.alias("_weight")) \
        .withColumn("_stop", F.col("source_size") * F.lit(float(max_repeat)))
    order = Window.orderBy(F.col("_stop") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spare = F.sum("source_size").over(everything) - F.coalesce(F.sum("_stop").over(before), F.lit(0.0))
    open_weight = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    shares = stops.withColumn("_share", spare / open_weight)
    fits = F.col("_share") * F.col("_weight") <= F.col("_stop")
    level = F.first(F.when(fits, F.col("_share")), ignorenulls=True).over(everything)
    target = F.least(F.col("_stop"), F.coalesce(level * F.col("_weight"), F.col("_stop")))
    return shares.select("source", "source_size", target.alias("target"))


def mix_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               weights: tuple[float, ...] = (5, 2, 1), max_repeat: float = 3.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, source_size, target, copies``, one row per
    input row.  The places of documents within their source come from a range
    partitioning of narrow rows, so a source of any size is spread over many
    tasks; those rows are checkpointed because places must not change between
    reads.  Equal inputs give equal mixes for any partitioning.

    * NULL and empty texts have size 0; a source of size 0 has target 0 and is
      taken no time.  NULL sources form one source.
    * Repeated rows are separate documents and may differ in copies.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                         word_count(F.col(text_col)).alias("size"))
    keys = ["source", "size", "doc_id"]
    placed = (narrow.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftrightunsigned("_place", LOCAL_BITS)
    # One row per source and partition that holds some of it: no more than both counts together.
    pieces = placed.groupBy("source", part.alias("_part")).agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"), F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first"))
    sizes = pieces.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeat)
    pieces = pieces.select(F.col("source").alias("_source"), "_part", "_offset")
    targets = targets.withColumnRenamed("source", "_of")
    plan = pieces.join(targets, F.col("_source").eqNullSafe(F.col("_of"))).drop("_of")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.coalesce(F.col("source"), F.lit(""))), F.lit(1024)) / 1024
    place = F.col("_place") + F.col("_offset")
    joined = placed.withColumn("_of_part", part).join(
        plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_of_part") == F.col("_part")))
    copies = F.floor((place + 1) * rate + draw) - F.floor(place * rate + draw)
    return joined.select("doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = (5, 2, 1), max_repeat: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixed corpus: every document as often as :func:`mix_copies` takes it, columns unchanged.

    Rows that repeat an id, source and size are taken equally often.  An empty table
    gives an empty mix; other columns may have any name.
    """
    copies = mix_copies(docs, id_col, text_col, source_col, weights, max_repeat, seed) \
        .groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size")) \
        .agg(F.max("copies").alias("_copies")).where("_copies > 0")
    row = docs.select(F.struct("*").alias("row"))
    sized = row.withColumn("_words", word_count(F.col("row")[text_col]))
    joined = sized.join(copies, F.col("row")[id_col].eqNullSafe(F.col("_id"))
                        & F.col("row")[source_col].eqNullSafe(F.col("_source")) & (F.col("_words") == F.col("_size")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("row.*")
