"""A Merkle manifest: digests that prove which rows a dataset holds.

Every row is a leaf.  The leaves of a group, in id order, are hashed in pairs, the
results again in pairs, and so on up to the group's root; the roots of all groups
lead to the root of the dataset in the same way.  A row is proved by its path: the
neighbours with which it and its parents are hashed.

Levels are kept as text.  256 consecutive nodes form a block, and one string holds
a level of the block: all its 64-digit digests one after the other.  Substrings of
128 digits are hashed into the next level, and the substrings that flank a node are
the segments of its path.  The blocks' roots are the nodes of the next round, so
rounds shrink the data 256-fold until one block is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir

DIGITS = 64                                 # of a SHA-256 digest in hexadecimal
STEPS = [1, 2, 4, 8, 16, 32, 64, 128]       # a tree has a level above each of these that its nodes outnumber
BLOCK = 256
LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the low 33 bits


def leaf_hash(*values: Column) -> Column:
    """Digest of a row's values: each as its length in UTF-8 bytes, a colon and its text, or ``-`` for NULL."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def path_hash(path: Column) -> Column:
    """One digest of all neighbours on a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _digest(level: Column, index: Column, count: int = 1) -> Column:
    """``count`` digests of a level from ``index * count`` on; fewer at its end."""
    return F.substring(level, (index * (DIGITS * count) + 1).cast("int"), F.lit(DIGITS * count))


def _parents(level: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.ceil(F.length(level) / (2 * DIGITS)).cast("int") - 1)
    return F.array_join(F.transform(pairs, lambda i: F.sha2(_digest(level, i, 2), 256)), "")


def _segments(levels: Column, index: Column) -> Column:
    """The neighbours of a node and of its parents, one of ``left`` and ``right`` on each level below the last."""
    def flanks(level: Column, height: Column) -> Column:
        own = F.floor(index / F.pow(F.lit(2), height)).cast("int")
        odd = own % 2 == 1
        return F.struct(F.when(odd, _digest(level, own - 1)).otherwise("").alias("left"),
                        F.when(odd, F.lit("")).otherwise(_digest(level, own + 1)).alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), flanks)


def placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds each node's ``place`` in its tree, from 0, and the tree's number of nodes ``n``.

    Partitions hold ranges of the sorted nodes, so a tree of any size is dealt over many tasks.
    """
    sort = ["tree", *order]
    rows = (nodes.repartitionByRange(*sort).sortWithinPartitions(*sort)
            .withColumn("at", F.monotonically_increasing_id()).checkpoint()
            .withColumn("part", F.shiftrightunsigned("at", LOCAL_BITS)))
    spans = rows.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("rows").over(tree).alias("n"))
    return rows.join(spans, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _climb(nodes: DataFrame) -> DataFrame:
    """``tree, place, hash, row, path, top`` of nodes given as ``tree, n, place, hash, row``."""
    steps = F.filter(F.array(*[F.lit(s) for s in STEPS]), lambda s: s < F.col("n"))
    blocks = (nodes.groupBy("tree", "n", F.floor(F.col("place") / BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "hash", "row"))).alias("members"))
              .withColumn("levels", F.aggregate(
                  steps, F.array(F.array_join("members.hash", "")),
                  lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1))))))
              .checkpoint())
    root = F.element_at("levels", -1)
    if blocks.where(F.col("n") > BLOCK).isEmpty():
        found = blocks.withColumn("upper", F.array().cast("array<struct<left:string,right:string>>")).withColumn("top", root)
    else:
        roots = _climb(blocks.select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("place"),
                                     root.alias("hash"), F.lit(None).cast("int").alias("row")))
        found = blocks.join(roots.select("tree", F.col("place").alias("block"), F.col("path").alias("upper"), "top"),
                            ["tree", "block"])
    member = found.select("tree", "levels", "upper", "top", F.explode("members").alias("m"))
    return member.select("tree", "m.*", F.concat(_segments(F.col("levels"), F.col("m.place") % BLOCK), "upper").alias("path"),
                         "top")


def manifest(docs: DataFrame, columns: list[str], group_col: str = "lang", id_col: str = "doc_id",
             extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per input row with its place in the dataset's Merkle tree.

    ``columns`` are the values that a leaf covers.  Returns the id under its own
    name, the columns ``extra`` computes from the input row, and ``leaf, subroot,
    root`` and ``path``, from which :func:`fold` computes the root again.  Groups
    are ordered by their value, NULL first.

    * The last pair of a level may be a single node, which is hashed alone.
    * Rows with equal ids are ordered by their leaves; a NULL id comes first.
    * An empty table gives no rows; columns not listed are ignored, whatever their names.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    row = F.struct(F.col(id_col).alias("id"), *[value.alias(f"x_{name}") for name, value in (extra or {}).items()])
    # Texts are read and hashed once; from here on only digests move.
    leaves = docs.select(F.struct(F.col(group_col).alias("of")).alias("tree"), row.alias("row"),
                         leaf_hash(*[F.col(c) for c in columns]).alias("hash")).checkpoint()
    groups = _climb(placed(leaves, ["row.id", "hash"]))
    tops = groups.groupBy("tree").agg(F.first("top").alias("hash")) \
        .select(F.struct(F.lit(None).cast("int").alias("of")).alias("tree"), F.col("tree").alias("row"), "hash")
    whole = _climb(placed(tops, ["row"])).select(F.col("row").alias("tree"), F.col("path").alias("over"),
                                                  F.col("top").alias("root"))
    return groups.join(whole, "tree").select(
        F.col("row.id").alias(id_col), *[F.col(f"row.x_{name}").alias(name) for name in extra or {}],
        F.col("hash").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("path", "over").alias("path"))
