"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent n-grams (one to three letters, words padded
with spaces) of a language by rank.  A text is ranked the same way and gets the
language whose profile is nearest by the out-of-place measure: the sum over the
text's n-grams of how many ranks apart they stand in the two lists, where an
n-gram missing from the profile counts as the whole length of the list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
CODE_BITS = 21  # a code point
PIECE = 1 << 20  # characters ranked at once, so that a text of any length fits
UNKNOWN = "und"
GROUPS = 64  # in which a language's training texts are chosen before the final choice


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, itself if it is a letter and a space if not."""
    return np.fromiter((c if chr(c).isalpha() else 32 for c in range(0x110000)), np.int64, 0x110000)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the text as integers (three code points each) and their counts."""
    found = []
    points = letters()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    points = np.concatenate([[32], points, [32]])
    points = points[np.concatenate([[True], (points[1:] != 32) | (points[:-1] != 32)])]
    for start in range(0, len(points), PIECE):
        piece = points[start:start + PIECE + 2]
        one = piece[:PIECE]
        two = (piece[:-1] << CODE_BITS)[:PIECE] | piece[1:][:PIECE]
        three = (two[:len(piece) - 2] << CODE_BITS) | piece[2:]
        grams = np.sort(np.concatenate([one[one != 32], two[two != 32], three[piece[1:-1] != 32]]))
        if len(grams):
            first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
            found.append((grams[first], np.diff(np.concatenate([first, [len(grams)]]))))
    if len(found) == 1:
        return found[0]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)


def ranks(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` most frequent n-grams and their ranks; equal counts share their middle rank."""
    order = np.lexsort((grams, -counts)) if len(grams) <= size else _top(grams, counts, size)
    grams, counts = grams[order], counts[order]
    _, first, many = np.unique(-counts, return_index=True, return_counts=True)
    return grams, np.repeat(first + (many - 1) / 2, many)


def _top(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    least = np.partition(counts, len(counts) - size)[len(counts) - size]
    near = np.flatnonzero(counts >= least)
    return near[np.lexsort((grams[near], -counts[near]))][:size]


class Profiles:
    """Learned profiles, laid out to compare a text with all languages at once."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]], size: int = PROFILE_SIZE):
        self.size = size
        self.langs = sorted(counts)
        ranked = [ranks(*counts[lang], size) for lang in self.langs]
        self.grams = np.unique(np.concatenate([g for g, _ in ranked])) if ranked else np.empty(0, np.int64)
        self.places = np.full((len(self.langs), len(self.grams)), np.inf)
        for row, (grams, place) in zip(self.places, ranked, strict=True):
            row[np.searchsorted(self.grams, grams)] = place

    def predict(self, text: str | None) -> tuple[str, float]:
        """Nearest language and 1 minus its distance over the greatest one possible."""
        grams, counts = count_ngrams(text or "")
        if not len(grams) or not self.langs:
            return UNKNOWN, 0.0
        grams, own = ranks(grams, counts, self.size)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = self.grams[at] == grams
        apart = np.minimum(np.abs(self.places[:, at[known]] - own[known]), self.size)
        distance = apart.sum(axis=1) + self.size * (~known).sum()
        best = int(np.argmin(distance))
        return self.langs[best], float(1 - distance[best] / (self.size * len(grams)))


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id",
          docs_per_language: int = 1000, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of all languages in ``lang_col``.

    Each language is learned from the whole texts of ``docs_per_language`` of its
    rows at most, those with the smallest hashes of key and text.  Repeated rows
    count once; rows without text or language are left out.  Only the ``size`` best
    n-grams of each language reach the driver.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                           F.xxhash64(F.col(key_col), F.col(text_col)).alias("mark")) \
        .where("text IS NOT NULL AND lang IS NOT NULL")
    # The hashes alone tell which rows are chosen; a language's are first cut down in several groups.
    marks = rows.select("lang", "mark").distinct()
    for keys in (["lang", F.pmod("mark", F.lit(GROUPS))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("mark"))
        marks = marks.withColumn("place", place).where(F.col("place") <= docs_per_language).drop("place")
    last = marks.groupBy("lang").agg(F.max("mark").alias("last"))
    # One row per language, of which the driver gets far more below.
    sample = rows.join(F.broadcast(last), "lang").where("mark <= last").dropDuplicates(["lang", "mark"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                grams, counts = count_ngrams(text)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()),
                                                  "gram": grams, "n": counts})

    best = Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram")
    top = (sample.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
           .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("place", F.row_number().over(best)).where(F.col("place") <= size))
    counts: dict[str, tuple[list, list]] = {}
    for lang, gram, n in top.select("lang", "gram", "n").collect():
        counts.setdefault(lang, ([], []))[0].append(gram)
        counts[lang][1].append(n)
    return Profiles({k: (np.array(g, np.int64), np.array(n, np.int64)) for k, (g, n) in counts.items()}, size)


def predict(docs: DataFrame, profiles: Profiles, text_col: str = "text",
            lang_col: str = "lang_pred", score_col: str = "lang_score") -> DataFrame:
    """The input rows with the predicted language and a score from 0 to 1 added.

    The whole text is read, whatever its length.  NULL, empty and letterless texts
    get ``und`` with score 0; equal distances go to the first language by name.
    Only the text is looked at.  An empty table gives an empty result.  Other columns
    may have any name; those named like the two new ones are replaced.
    """
    @F.pandas_udf("lang string, score double")
    def nearest(texts):
        import pandas as pd
        return pd.DataFrame([profiles.predict(t) for t in texts], columns=["lang", "score"])

    row = docs.select(F.struct("*").alias("row"))
    found = row.select("row", nearest(F.col("row")[text_col]).alias("nearest"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in (lang_col.lower(), score_col.lower())]
    return found.select(*kept, F.col("nearest.lang").alias(lang_col), F.col("nearest.score").alias(score_col))
