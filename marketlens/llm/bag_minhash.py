"""Near-duplicate documents by weighted minhash.

A document is the multiset of its five-word shingles.  Its signature follows
BagMinHash: the weights of a shingle are split into a hierarchy of intervals
(0,1], (1,2], (2,4], (4,8], ... and each interval has its own Poisson process of
points, the same in every document.  A document sees the points below its
weight; each register keeps the earliest.  Two signatures then agree in a
register with a chance equal to the weighted Jaccard similarity.  Points come in
order of time, so a process stops as soon as it cannot win a register any more.

Signatures are cut into bands.  Documents that share a band are compared by
their real multisets, so the result depends on the similarity alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.session import ensure_checkpoint_dir, shared_dir

SHINGLE = 5
BANDS, ROWS = 25, 5  # finds a pair of similarity 0.8 with a chance of 0.99995
REGISTERS = BANDS * ROWS
MAX_POINTS = 64
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x100000001B3
WORDS_AT_ONCE = 1 << 16
BLOCK_ELEMENTS = 2_000_000
SETS = "node long, elements binary, size long"

_word_byte = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_turns = np.array([pow(0x2545F4914F6CDD1D, i + 1, 1 << 64) for i in range(SHINGLE)], np.uint64)


def mix(z: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all 64-bit values (the finaliser of SplitMix64)."""
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    base = np.full(1 << bits, BASE, np.uint64)
    inverse = np.full(1 << bits, pow(BASE, -1, 1 << 64), np.uint64)
    base[0] = inverse[0] = 1
    return np.multiply.accumulate(base), np.multiply.accumulate(inverse)


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word; words are runs of letters and digits, case ignored."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _word_byte[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    out = [np.empty(0, np.uint64)]
    for i in range(0, len(starts), WORDS_AT_ONCE):
        first, last = starts[i:i + WORDS_AT_ONCE], ends[i:i + WORDS_AT_ONCE]
        piece = data[first[0]:last[-1]]
        power, inverse = _powers(max(16, len(piece).bit_length()))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece + np.uint64(1)) * power[:len(piece)], out=sums[1:])
        lo, hi = first - first[0], last - first[0]
        out.append(mix((sums[hi] - sums[lo]) * inverse[lo]))
    return np.concatenate(out)


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text and how often each occurs.

    A text of one to four words has one shingle; one without words has none.
    """
    words = word_hashes(text or "")
    n = len(words) - SHINGLE + 1
    if len(words) and n < 1:
        found = (words * _turns[:len(words)]).sum(keepdims=True)
    else:
        found = np.zeros(max(n, 0), np.uint64)
        for i in range(SHINGLE if n > 0 else 0):
            found += words[i:i + n] * _turns[i]
    return np.unique(found, return_counts=True)


def signature(values: np.ndarray, weights: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """Time of the earliest point in each register."""
    intervals = np.ceil(np.log2(weights)).astype(np.int64) + 1
    at = np.repeat(np.arange(len(values)), intervals)
    level = np.arange(len(at)) - np.repeat(np.cumsum(intervals) - intervals, intervals)
    low = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    width = np.maximum(low, 1)
    weight = weights[at]
    seed = mix(values[at] + GOLDEN * (level.astype(np.uint64) + np.uint64(1)))
    time = np.zeros(len(at))
    best = np.full(registers, np.inf)
    drawn = 0
    while len(seed):
        k = max(1, min(MAX_POINTS, 2 * registers // len(seed)))
        step = np.arange(drawn, drawn + k, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        drawn += k
        wait = mix(seed[:, None] + GOLDEN * step)
        place = mix(seed[:, None] + GOLDEN * (step + np.uint64(1)))
        times = -np.log(((wait >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / width[:, None]
        times[:, 0] += time
        times = np.cumsum(times, axis=1)
        seen = low[:, None] + ((place >> np.uint64(32)).astype(np.int64) & (width[:, None] - 1)) < weight[:, None]
        register = ((place & np.uint64(0xFFFFFFFF)) * np.uint64(registers)) >> np.uint64(32)
        np.minimum.at(best, register[seen].astype(np.int64), times[seen])
        time = times[:, -1]
        on = time < best.max()
        seed, time, low, width, weight = seed[on], time[on], low[on], width[on], weight[on]
    return best


def bands(best: np.ndarray) -> np.ndarray:
    """One hash per band of the signature."""
    rows = best.view(np.uint64).reshape(BANDS, ROWS)
    out = np.arange(1, BANDS + 1, dtype=np.uint64) * GOLDEN
    for i in range(ROWS):
        out = mix(out + rows[:, i])
    return out.view(np.int64)


def elements(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The multiset as a sorted set, in which the second copy of a shingle differs from the first."""
    copy = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
    return np.sort(mix(np.repeat(values, weights) + GOLDEN * copy.astype(np.uint64)))


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets, given as their elements."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def links_between(components: np.ndarray, sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Pairs of places that link different components, one for each two components and place.

    Every set outside the most frequent component is compared with all others at
    once, by counting who else holds its elements.
    """
    sizes = np.array([len(x) for x in sets])
    ends = np.cumsum(sizes)
    _, at, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(at, kind="stable")]
    first = np.cumsum(n) - n
    names, many = np.unique(components, return_counts=True)
    found = []
    for x in np.flatnonzero(components != names[np.argmax(many)]):
        own = at[ends[x] - sizes[x]:ends[x]]
        length = n[own]
        places = np.arange(length.sum()) + np.repeat(first[own] - np.cumsum(length) + length, length)
        shared = np.bincount(holders[places], minlength=len(sets))
        near = np.flatnonzero((shared >= threshold * (sizes[x] + sizes - shared)) & (components != components[x]))
        found += [(x, near[i]) for i in np.unique(components[near], return_index=True)[1]]
    return found


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, found = [], []
        for text in batch["text"].to_pylist():
            values, weights = shingles(text)
            digests.append(blake2b(values.tobytes() + weights.tobytes(), digest_size=16).digest() if len(values) else None)
            found.append(bands(signature(values, weights)) if len(values) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(digests, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
            names=["doc_id", "digest", "bands"])


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [elements(*shingles(text)).tobytes() for text in batch["text"].to_pylist()]
        sizes = pa.array([len(x) // 8 for x in found], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary()), sizes],
                                         names=["node", "elements", "size"])


def _compare_pairs(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["set_a"].to_pylist(), batch["set_b"].to_pylist(), strict=True)
            keep = [overlap(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) >= threshold for a, b in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _compare_blocks(threshold: float):
    """Links of each block; rows of a block follow each other."""
    def links(rows: list[tuple]) -> pa.RecordBatch:
        nodes, components, sets = zip(*rows, strict=True)
        found = links_between(np.array(components), [np.frombuffer(x, np.uint64) for x in sets], threshold)
        return pa.RecordBatch.from_arrays([pa.array([components[x] for x, _ in found], pa.int64()),
                                           pa.array([components[y] for _, y in found], pa.int64())], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows = None, []
        for batch in batches:
            keys = zip(*(batch[c].to_pylist() for c in ("band", "i", "j")), strict=True)
            values = zip(*(batch[c].to_pylist() for c in ("node", "component", "elements")), strict=True)
            for key, row in zip(keys, values, strict=True):
                if key != block and rows:
                    yield links(rows)
                    rows = []
                block = key
                rows.append(row)
        if rows:
            yield links(rows)
    return run


def _written(ids: DataFrame, path: str) -> DataFrame:
    """The ids as a stored table: its known size lets Spark choose how to join them with texts."""
    ids.write.parquet(path)
    return ids.sparkSession.read.schema(ids.schema).parquet(path)


def _open_buckets(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """``band, node, component, n`` of the buckets that hold more than one component."""
    labelled = buckets.join(labels, "node")
    mixed = labelled.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                         F.count(F.lit(1)).alias("n")).where("lo <> hi").select("band", "n")
    return labelled.join(mixed, "band").select("band", "node", "component", "n").checkpoint()


def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels after joining the components that ``links`` names in pairs."""
    merged = connected_components(links).toDF("component", "_to")
    return labels.join(merged, "component", "left") \
        .select("node", F.coalesce("_to", "component").alias("component")).checkpoint()


def _star_links(rows: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links between components found by comparing each bucket with its most central document.

    A document is central if it shares many bands with many others.
    """
    central = rows.groupBy("node").agg(F.sum("n").alias("weight"))
    best = rows.join(central, "node").groupBy("band") \
        .agg(F.max_by(F.struct("node", "component"), F.struct("weight", "node")).alias("best")) \
        .select("band", F.col("best.node").alias("a"), F.col("best.component").alias("of_a"))
    pairs = rows.select("band", F.col("node").alias("b"), F.col("component").alias("of_b")).join(best, "band") \
        .where("of_a <> of_b").select("a", "b", "of_a", "of_b").distinct()
    found = (pairs.join(sets.select(F.col("node").alias("a"), F.col("elements").alias("set_a")), "a")
             .join(sets.select(F.col("node").alias("b"), F.col("elements").alias("set_b")), "b").select("a", "b", "set_a", "set_b")
             .mapInArrow(_compare_pairs(threshold), "a long, b long"))
    components = rows.select("node", "component").distinct()
    return found.join(components.toDF("a", "of_a"), "a").join(components.toDF("b", "of_b"), "b").select("of_a", "of_b")


def _block_links(rows: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """All links between the components of each bucket.

    A bucket is one block unless its sets exceed ``BLOCK_ELEMENTS``; then its rows are
    dealt into parts, and every two parts meet in a block.
    """
    sized = rows.join(sets.select("node", "size"), "node")
    parts = sized.groupBy("band").agg(F.ceil(F.sum("size") / BLOCK_ELEMENTS).alias("parts"))
    dealt = sized.join(parts, "band").withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    keys = ["band", "i", "j"]
    # The sets join last, so that they are dealt out once.
    return (dealt.select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                         "node", "component").join(sets.select("node", "elements"), "node")
            .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare_blocks(threshold), "a long, b long").distinct())


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """``doc_id, component_id, kept``: the group of near copies of every document.

    Two documents are linked when their multisets of five-word shingles have a
    weighted Jaccard similarity of ``threshold`` or more; ``component_id`` is the
    smallest id that links reach, and that document is kept.

    Documents with equal multisets are one node of the graph.  Two rounds compare
    the documents of a band's bucket with its most central one only, which settles
    most groups with one comparison per document.  Buckets that still hold several
    components are then compared in full, block by block, so that no pair is left
    out that could join two groups; pairs are counted inside a block and never
    become rows.

    * NULL, empty and wordless texts are linked with nothing.
    * Rows that repeat an id count as one document; rows without an id are linked
      with nothing, kept, and have a NULL component.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = texts.mapInArrow(_sign, "doc_id long, digest binary, bands array<long>").checkpoint()
    nodes = signed.where("digest IS NOT NULL AND doc_id IS NOT NULL") \
        .groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    entries = nodes.select("node", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    buckets = entries.join(shared, "band").select("band", "node").checkpoint()

    # Multisets of documents that share a band with another; read again in every round.
    path = f"{shared_dir(spark)}/near-copies-{uuid.uuid4().hex}"
    suspects = _written(buckets.select(F.col("node").alias("doc_id")).distinct(), f"{path}-ids")
    texts.join(suspects, "doc_id", "left_semi").dropDuplicates(["doc_id"]) \
        .mapInArrow(_elements, SETS).write.parquet(path)
    sets = spark.read.schema(SETS).parquet(path)

    labels = buckets.select("node", F.col("node").alias("component")).distinct().checkpoint()
    for find_links in (_star_links, _star_links, _block_links):
        rows = _open_buckets(buckets, labels)
        labels = _merge(labels, find_links(rows, sets, threshold))

    named = nodes.select("digest", "node").join(labels, "node", "left") \
        .select("digest", F.coalesce("component", "node").alias("_component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id"))
    return signed.select("doc_id", "digest").join(named, "digest", "left").select(
        "doc_id", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     threshold: float = 0.8) -> DataFrame:
    """The rows whose documents :func:`near_groups` keeps, columns unchanged.

    Rows that repeat the id of a kept document and rows without an id all stay.  An
    empty table gives an empty result; other columns may have any name.
    """
    lost = near_groups(docs, id_col, text_col, threshold).where("NOT kept").select(F.col("doc_id").alias("_lost"))
    lost = _written(lost.distinct(), f"{shared_dir(docs.sparkSession)}/near-copies-{uuid.uuid4().hex}")
    return docs.join(lost, docs[id_col] == lost["_lost"], "left_anti")
