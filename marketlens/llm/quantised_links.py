"""Links between embeddings of high cosine similarity.

All pairs of vectors are looked at in tiles.  Unit vectors are rounded to int8
with one scale each, and the length of what rounding lost is kept with the
vector.  For x = sx*qx + ex and y = sy*qy + ey of length 1,
``|x.y - sx*sy*(qx.qy)| <= |ex| + (1 + |ex|)*|ey|``, so a product of int8 tiles
rules out, with certainty, nearly all pairs; only the rest is recomputed in
double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.merkle_manifest import placed
from marketlens.session import ensure_checkpoint_dir

TILE = 4096
STRIP = 512
SLACK = 1e-5  # far above the rounding of single-precision scaling
TILE_SCHEMA = "number long, dim int, ids binary, copies binary, vectors binary"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: neither NULL, empty nor zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 rows, their scales and the lengths of the rounding errors."""
    scale = np.abs(unit).max(axis=1) / 127
    rounded = np.rint(unit / scale[:, None]).astype(np.int8)
    return rounded, scale, np.linalg.norm(unit - rounded * scale[:, None], axis=1)


def linked_blocks(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of ``a``, rows of ``b`` and a matrix of which of these are linked, strip by strip."""
    (qa, sa, ea), (qb, sb, eb) = quantise(a), quantise(b)
    # Products of int8 sum to less than 2^24 over 1,040 components, so single precision is exact there.
    kind = np.float32 if a.shape[1] <= 1040 else np.float64
    right = np.ascontiguousarray(qb.astype(kind).T)
    least = (threshold - ea - (1 + ea) * eb.max() - SLACK) / sa
    for start in range(0, len(a), STRIP):
        rows = slice(start, start + STRIP)
        product = qa[rows].astype(kind) @ right
        product *= sb.astype(kind)
        i, j = np.nonzero(product >= least[rows, None].astype(kind))
        if len(i):
            i, j = np.unique(i) + start, np.unique(j)
            yield i, j, a[i] @ b[j].T >= threshold


def compare_tiles(a: tuple, b: tuple | None, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, numbers of linked vectors and smallest connected ids within two tiles, or within one.

    A tile is ``(ids, copies, unit vectors)`` in ascending id order, tile ``a`` first.
    """
    ids = a[0] if b is None else np.concatenate([a[0], b[0]])
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    other, shift = (a, 0) if b is None else (b, len(a[0]))
    for i, j, linked in linked_blocks(a[2], other[2], threshold):
        if b is None:
            linked &= i[:, None] != j
        links[i] += linked @ other[1][j]
        if b is not None:
            links[j + shift] += a[1][i] @ linked
        for row in np.flatnonzero(linked.any(axis=1)):
            group = np.unique(root[np.append(j[linked[row]] + shift, i[row])])
            if len(group) > 1:
                root[np.isin(root, group)] = group[0]
    found = np.flatnonzero(links)
    return ids[found], links[found], ids[root[found]]


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs the vectors of each tile, which come one tile after the other, into one row."""
    held: list[tuple] = []

    def close() -> pa.RecordBatch:
        vectors = np.stack([v for *_, v in held])
        row = (held[0][0], vectors.shape[1], np.array([i for _, i, _, _ in held], np.int64).tobytes(),
               np.array([n for _, _, n, _ in held], np.int64).tobytes(), vectors.tobytes())
        kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds, strict=True)],
                                          names=["number", "dim", "ids", "copies", "vectors"])

    for batch in batches:
        lists = batch["vector"]
        flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lists.value_lengths().to_numpy())
        vectors = np.split(flat, ends[:-1])
        for row in zip(batch["number"].to_pylist(), batch["node"].to_pylist(), batch["copies"].to_pylist(), vectors, strict=True):
            if held and (held[0][0] != row[0] or len(held[0][3]) != len(row[3])):
                yield close()
                held = []
            held.append(row)
    if held:
        yield close()


def pack_tiles(nodes: DataFrame) -> DataFrame:
    """Tiles of at most 4,096 vectors of one dimension, in id order, from ``node, copies, vector``.

    Vectors are numbered across partitions, so the number of tiles depends on them alone.
    """
    numbers = placed(nodes.select(F.struct(F.size("vector").alias("dim")).alias("tree"), "node", "copies", "vector"), ["node"])
    order = ["tree", "number", "node"]
    return (numbers.withColumn("number", F.floor(F.col("place") / TILE)).select(*order, "copies", "vector")
            .repartition("tree", "number").sortWithinPartitions(*order).drop("tree").mapInArrow(_tiles, TILE_SCHEMA))


def _unpack(ids: bytes, copies: bytes, vectors: bytes, dim: int, kind: str) -> tuple:
    unit = np.frombuffer(vectors, kind).reshape(-1, dim).astype(np.float64)
    unit /= np.abs(unit).max(axis=1, keepdims=True)  # lengths of huge and tiny vectors stay in range
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    return np.frombuffer(ids, np.int64), np.frombuffer(copies, np.int64), unit


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    threshold: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    ``n_links`` counts the other vectors with a cosine of ``threshold`` or more,
    ``component_id`` is the smallest id that links reach, and that vector is kept.
    Equal vectors are compared once and counted with their number.  A pair of
    tiles returns one row per linked vector, never its pairs.  Every vector meets
    every other of its dimension, so the work is quadratic, in blocks.

    * NULL, empty and zero vectors and those with NULL or non-finite components
      are linked with nothing, as are vectors of different dimensions.
    * Repeated rows are vectors of their own; rows that share an id share its
      links.  A vector without an id is linked with nothing and kept.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vector = F.when(F.col(id_col).isNotNull() & usable(F.col(vector_col)), F.col(vector_col))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")) \
        .withColumn("key", F.when(F.col("vector").isNotNull(), F.struct(
            F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))))
    nodes = rows.where("vector IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")).checkpoint()
    kind = "f4" if "float" in vectors.schema[vector_col].dataType.simpleString() else "f8"
    element = "float" if kind == "f4" else "double"

    tiles = pack_tiles(nodes.select("node", "copies", F.col("vector").cast(f"array<{element}>"))).checkpoint()
    # One row per tile: the number of vectors over 4,096.
    numbered = tiles.select("number", "dim", F.row_number().over(Window.orderBy("dim", "number")).alias("tile"))
    n_tiles = numbered.count()
    partners = numbered.select("dim", F.col("tile").alias("i"), F.explode(F.sequence("tile", F.lit(max(n_tiles, 1)))).alias("j"))
    indexed = tiles.join(numbered, ["dim", "number"]).drop("number").checkpoint()
    left = indexed.select("dim", F.col("tile").alias("i"), *[F.col(c).alias(f"{c}_a") for c in ("ids", "copies", "vectors")])
    right = indexed.select("dim", F.col("tile").alias("j"), *[F.col(c).alias(f"{c}_b") for c in ("ids", "copies", "vectors")])
    pairs = partners.repartition(max(1, n_tiles * (n_tiles + 1) // 4), "i", "j") \
        .join(left.hint("shuffle_hash"), ["dim", "i"]).join(right.hint("shuffle_hash"), ["dim", "j"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                row = {c: batch[c][r].as_py() for c in batch.schema.names}
                a, b = (_unpack(row[f"ids_{x}"], row[f"copies_{x}"], row[f"vectors_{x}"], row["dim"], kind) for x in "ab")
                found = compare_tiles(a, None if row["i"] == row["j"] else b, threshold)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["node", "links", "root"])

    found = pairs.mapInArrow(compare, "node long, links long, root long").checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("node", "root"))
    summary = nodes.select("key", "node", "copies").join(links, "node", "left").join(components, "node", "left") \
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", "key").join(summary, "key", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
