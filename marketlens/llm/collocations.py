"""Collocations: phrases whose words occur together far more often than their parts suggest.

Long corpora repeat themselves, so phrases are not counted in the running text.
Prefix-free parsing cuts it into chunks: a new chunk starts at every window of
four words whose content has a certain hash, and each chunk runs on to the end
of the next such window.  Equal passages are cut alike wherever they stand, so
most of them share their chunks.  Phrases are then counted inside the distinct
chunks, weighted by how often each chunk occurs.  Neighbouring chunks overlap by
four words; a phrase belongs to the chunk in which it starts before the overlap,
and so every phrase of up to five words lies in exactly one chunk.

Longer phrases are only looked for where all their shorter parts are frequent
enough.  A bitmap of fixed size tells that inside the tasks.  It never misses a
frequent part, and what it lets through by mistake is counted and dropped later,
so the counts are exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir, shared_dir

LONGEST = 5                 # words of the longest phrase
OVERLAP = LONGEST - 1       # words that neighbouring chunks share, and words of a trigger window
TRIGGER = 16                # one window in so many starts a chunk
UNKNOWN = "und"

PIECE_END = b".,;:!?\n\x0b\x0c\r"
FOLD = bytes.maketrans(PIECE_END + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t",
                       b"\n" * len(PIECE_END) + b"abcdefghijklmnopqrstuvwxyz ")
SLICE = 1 << 20             # bytes of text that are parsed at a time, or one longer text

BITS = 28                   # the bitmap of frequent phrases takes 32 MB
BITMAP_BYTES = 4096         # bytes of one row of bitmap_construct_agg
MIX = np.uint64(0x9E3779B97F4A7C15)

# A random number for every byte; spaces weigh nothing.
BYTE_WEIGHT = np.random.default_rng(11).integers(1, 1 << 32, 256, np.uint32)
BYTE_WEIGHT[ord(" ")] = 0


def parse(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Chunks of some texts: their words joined by spaces, the text each comes from, and how
    many words start in it before the overlap (all of them in the last chunk of a piece)."""
    folded = [text.translate(FOLD) for text in texts]
    data = b"\n".join(folded)
    raw = np.frombuffer(data, np.uint8)
    inside = (raw != 32) & (raw != 10)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    n = len(starts)
    if not n:
        return [], np.empty(0, np.int64), np.empty(0, np.int64)
    piece = np.searchsorted(np.flatnonzero(raw == 10), starts)
    first = np.diff(piece, prepend=-1) != 0

    total = np.concatenate([[0], np.cumsum(BYTE_WEIGHT[raw], dtype=np.uint32)]).astype(np.uint32)
    trigger = np.zeros(n, bool)
    if n >= OVERLAP:
        window = total[ends[OVERLAP - 1:]] - total[starts[:n - OVERLAP + 1]]
        whole = piece[OVERLAP - 1:] == piece[:n - OVERLAP + 1]
        drawn = (window * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(TRIGGER) == 0
        trigger[:n - OVERLAP + 1] = whole & drawn
    begin = np.flatnonzero(first | trigger)
    after = np.append(begin[1:], n)
    final = np.append(first[after[:-1]], True)
    last_word = np.where(final, after, after + OVERLAP) - 1
    source = np.searchsorted(np.cumsum([len(text) + 1 for text in folded]), starts[begin], side="right")
    chunks = [data[a:b] for a, b in zip(starts[begin].tolist(), ends[last_word].tolist(), strict=True)]
    if b"  " in data:
        chunks = [b" ".join(chunk.split()) if b"  " in chunk else chunk for chunk in chunks]
    return chunks, source, after - begin


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, at = batch["text"], 0
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        while at < len(texts):
            upto = max(at + 1, at + int(np.searchsorted(np.cumsum(sizes[at:]), SLICE)))
            found, source, words = parse([text or b"" for text in texts[at:upto].to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].take(pa.array(source + at)), pa.array(found, pa.string()),
                 pa.array(words.astype(np.int64))], names=["lang", "chunk", "words"])
            at = upto


def chunk_dictionary(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, chunk, words, n``: each distinct chunk of a language and how often it occurs."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"),
                        F.col(text_col).cast("binary").alias("text"))
    return (texts.mapInArrow(_chunks, "lang string, chunk string, words long")
            .groupBy("lang", "chunk", "words").agg(F.count(F.lit(1)).alias("n")))


def text_hashes(texts: pa.Array) -> np.ndarray:
    """64-bit hashes that are the same in every process."""
    return pd.util.hash_array(texts.to_numpy(zero_copy_only=False), categorize=False)


def buckets(langs: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """Place in the bitmap of phrases given by the hashes of their language and words."""
    mixed = langs.copy()
    for word in words:
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + word
    return (mixed ^ (mixed >> np.uint64(32))) * MIX >> np.uint64(64 - BITS)


def _bitmap(places: DataFrame) -> Broadcast:
    """Marks all values of ``place``; 32 MB however many there are."""
    rows = places.groupBy(F.floor(F.col("place") / (8 * BITMAP_BYTES)).alias("row")) \
        .agg(F.bitmap_construct_agg(F.col("place") % (8 * BITMAP_BYTES)).alias("bits"))
    bitmap = np.zeros((1 << BITS) // 8, np.uint8)
    for row in rows.toLocalIterator():
        bitmap[row["row"] * BITMAP_BYTES:(row["row"] + 1) * BITMAP_BYTES] = np.frombuffer(row["bits"], np.uint8)
    return places.sparkSession.sparkContext.broadcast(bitmap)


def marked(bitmap: np.ndarray, spots: np.ndarray) -> np.ndarray:
    # bitmap_construct_agg fills each byte from its lowest bit.
    return (bitmap[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8)) & 1 == 1


class _Words:
    """The words of a batch of chunks, one after the other, and where phrases may start."""

    def __init__(self, batch: pa.RecordBatch):
        lists = pc.split_pattern(batch["chunk"], " ")
        lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        self.batch, self.words, ends = batch, lists.flatten(), np.cumsum(lengths)
        self.chunk, place = np.repeat(np.arange(len(lengths)), lengths), np.arange(len(self.words))
        self.own = place - (ends - lengths)[self.chunk] < batch["words"].to_numpy(zero_copy_only=False)[self.chunk]
        self.room = ends[self.chunk] - place

    def starts(self, size: int) -> np.ndarray:
        """Places at which a phrase of ``size`` words starts that belongs to its chunk."""
        return self.own & (self.room >= size)

    def spots(self, size: int) -> np.ndarray:
        """Places in the bitmap of the phrases of ``size`` words from each word on."""
        coded, langs = self.words.dictionary_encode(), self.batch["lang"].dictionary_encode()
        hashes = text_hashes(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]
        langs = text_hashes(langs.dictionary)[langs.indices.to_numpy(zero_copy_only=False)][self.chunk]
        return buckets(langs, [np.roll(hashes, -i) for i in range(size)])


def _word_bitmap(words: DataFrame) -> Broadcast:
    """Marks the given frequent words."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = buckets(text_hashes(batch["lang"]), [text_hashes(batch["phrase"])])
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64))], names=["place"])

    return _bitmap(words.select("lang", "phrase").mapInArrow(places, "place long"))


def _pair_bitmap(chunks: DataFrame, least: int, frequent: Broadcast) -> Broadcast:
    """Marks all pairs of frequent words that may occur ``least`` times.

    Pairs are counted by their place in the bitmap, so a few bytes are moved for
    each instead of its text.  Pairs that share a place share its count, which can
    only let too many through.
    """
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _Words(batch)
            if not len(own.words):
                continue
            known = marked(frequent.value, own.spots(1))
            at = np.flatnonzero(own.starts(2) & known & np.roll(known, -1))
            found, which = np.unique(own.spots(2)[at].astype(np.int64), return_inverse=True)
            counts = np.zeros(len(found), np.int64)
            np.add.at(counts, which, batch["n"].to_numpy(zero_copy_only=False)[own.chunk[at]])
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], names=["place", "n"])

    return _bitmap(chunks.select("lang", "chunk", "words", "n").mapInArrow(places, "place long, n long")
                   .groupBy("place").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _count(chunks: DataFrame, sizes: range, least: int, pairs: Broadcast | None = None) -> DataFrame:
    """``lang, phrase, size, f`` of phrases of the given sizes that occur ``least`` times or more.

    With ``pairs``, phrases count only where all their neighbouring words are marked as a pair.
    """
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _Words(batch)
            known = marked(pairs.value, own.spots(2)) if pairs is not None and len(own.words) else None
            for size in sizes:
                here = own.starts(size)
                for i in range(size - 1 if known is not None else 0):
                    here &= np.roll(known, -i)
                at = np.flatnonzero(here)
                if not len(at):
                    continue
                parts = [own.words.take(pa.array(at + i)) for i in range(size)]
                joined = pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0]
                chunk = pa.array(own.chunk[at])
                table = pa.table({"lang": batch["lang"].take(chunk), "phrase": joined, "f": batch["n"].take(chunk)})
                table = table.group_by(["lang", "phrase"]).aggregate([("f", "sum")]).combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [table["lang"].combine_chunks(), table["phrase"].combine_chunks(),
                     pa.array(np.full(len(table), size, np.int32)), table["f_sum"].combine_chunks()],
                    names=["lang", "phrase", "size", "f"])

    return (chunks.select("lang", "chunk", "words", "n").mapInArrow(phrases, "lang string, phrase string, size int, f long")
            .groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where(F.col("f") >= least))


def frequent_phrases(chunks: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, size, f`` of all phrases of one to five words that occur ``least`` times or more."""
    words = _count(chunks, range(1, 2), least).checkpoint()
    pairs = _pair_bitmap(chunks, least, _word_bitmap(words))
    return words.unionByName(_count(chunks, range(2, LONGEST + 1), least, pairs)).checkpoint()


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("parts", start, length), " ")


def _scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase of two or more words with its lowest-scoring cut: ``k, l, r, score``."""
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = phrases.where("size > 1").select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("parts"),
                                            "size", cut) \
        .select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("head"),
                _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")}
    # a * n and l * r may pass 64 bits; the quotient is at most 1,000 * n.
    score = F.expr("(1000 * a_ * n_) div (l_ * r_)")
    return (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
            .select("lang", "phrase", "a", "k", "l", "r", "n", *[c.alias(f"{name}_") for name, c in whole.items()])
            .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def _covered(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, a`` of phrases that never occur outside some longer frequent phrase.

    One more word is enough to look at: a phrase as frequent as a part of it is as
    frequent as everything between the two.
    """
    longer = phrases.where("size > 2").select("lang", F.col("f").alias("a"), F.split("phrase", " ").alias("parts"), "size")
    parts = F.explode(F.array(_part(1, F.col("size") - 1), _part(2, F.col("size") - 1))).alias("phrase")
    return longer.select("lang", parts, "a").distinct()


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100,
                      top: int = 2000) -> DataFrame:
    """The strongest phrases of two to five words in every language.

    Texts are compared with A-Z in lower case.  ``.,;:!?`` and line ends separate
    pieces, which no phrase crosses; spaces and tabs separate words.  A phrase that
    occurs ``a >= least`` times is cut into two parts that occur ``l`` and ``r``
    times; with ``n`` words in the language its score is ``1000*a*n / (l*r)``, rounded
    down, for the cut where that is lowest (the earliest of equals).  Phrases that
    occur only inside one longer phrase are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score`` for the first ``top`` phrases by
    score, then ``a``, then phrase.

    * A NULL language counts as ``und``, a NULL text as empty; an empty table gives no rows.
    * Repeated rows count as often as they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    # Read three times; as a file the chunks take about a third of a checkpoint's room.
    folder = f"{shared_dir(spark)}/chunks-{uuid.uuid4().hex}"
    chunk_dictionary(docs, text_col, lang_col).write.option("compression", "zstd").parquet(folder)
    chunks = spark.read.schema("lang string, chunk string, words long, n long").parquet(folder)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("words") * F.col("n")).alias("n"))
    phrases = frequent_phrases(chunks, least)
    found = _scored(phrases, totals).join(_covered(phrases), ["lang", "phrase", "a"], "left_anti")
    best = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return found.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
