"""Quality rules for documents, run as a short-circuit cascade.

Counting words, symbols and repeats costs little next to some of the rules that
look at every character.  The cascade therefore measures each rule on a sample:
how many documents it rejects and how long it takes.  Rules that reject most per
second run first, and a document stops at the first rule that it breaks.  The order
changes the time only, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SAMPLE_ROWS = 2000  # documents on which rules are timed


@dataclass(frozen=True)
class Rule:
    """``broken`` holds for documents to reject; it reads ``text`` and the measures."""

    name: str
    broken: Column


def default_rules() -> list[Rule]:
    """Rules that running text of any language with spaces between words passes."""
    words, chars = F.col("n_words"), F.col("word_chars")
    return [
        Rule("word length", (chars < 2 * words) | (chars > 20 * words)),
        Rule("symbols", F.col("n_symbols") * 5 > words),
        Rule("repeated lines", F.col("n_dup_lines") * 2 > F.size(F.split("text", "\n"))),
        Rule("few letters", F.regexp_count("text", F.lit(r"\p{L}")) * 2 < chars),
        Rule("capitals", F.regexp_count("text", F.lit(r"\p{Lu}")) * 2 > chars),
        Rule("exclamations", F.regexp_count("text", F.lit("[!?]")) * 3 > words),
    ]


def base_failed() -> Column:
    """Too short, or more than half of its words stand in repeated three-word windows."""
    return (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (the input row), ``text`` (NULL as empty) and the measures of every document.

    =================  =========================================================
    ``n_words``        runs of characters other than white space (ASCII)
    ``word_chars``     characters in words
    ``n_symbols``      characters that are one of ``#*$%&|<>``
    ``n_dup_lines``    lines with a word that equal an earlier line
    ``n_repeat_words`` words in three-word windows that occur twice or more
    =================  =========================================================
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spaced = text
    for mark in WHITE[1:]:
        spaced = F.replace(spaced, F.lit(mark), F.lit(" "))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    # Hashes of 64 bits stand for the windows of one document.
    windows = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda word, i: F.struct(
        F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at")))
    equal = F.filter("windows", lambda w, i: (w["hash"] == F.get("windows", i + 1)["hash"])
                     | ((i > 0) & (w["hash"] == F.get("windows", i - 1)["hash"])))
    covered = F.aggregate(
        F.sort_array(F.transform(equal, lambda w: w["at"])),
        F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda sum, at: F.struct((sum["words"] + F.least(F.lit(3), at - sum["last"])).alias("words"), at.alias("last")),
        lambda sum: sum["words"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text.alias("text"))
    rows = _once(rows, F.array_remove(F.split(spaced, " "), "").alias("words"))
    rows = _once(rows, F.size("words").cast("long").alias("n_words"),
                 F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                 F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                 lines.alias("lines"), F.sort_array(windows).alias("windows")).drop("words")
    rows = _once(rows, (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                 covered.cast("long").alias("n_repeat_words"))
    return rows.select("row", "text", *MEASURES)


def _once(rows: DataFrame, *columns: Column) -> DataFrame:
    """Adds columns that are computed once per row.

    The optimizer would copy a plain expression to every place that uses it, also
    into lambdas, where it would run for each element.  It leaves generated rows alone.
    """
    return rows.select("*", F.inline(F.array(F.struct(*columns))))


def plan_cascade(docs: DataFrame, rules: list[Rule], text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules in the order of documents rejected per second on about ``sample_rows`` of them."""
    total = docs.count()
    some = docs.select(text_col)
    if total > sample_rows:
        some = some.sample(sample_rows / total, seed=12)
    some = measure(some.repartition(1), text_col).where(~base_failed()).drop("row").persist()

    def seconds(found: Column) -> tuple[float, int]:
        runs, rejected = [], 0
        for _ in range(2):
            start = time.perf_counter()
            rejected = some.agg(F.count_if(found)).first()[0]
            runs.append(time.perf_counter() - start)
        return min(runs), rejected

    idle, _ = seconds(F.col("n_words") < 0)
    gains = {}
    for rule in rules:
        taken, rejected = seconds(rule.broken)
        gains[rule.name] = rejected / max(taken - idle, 1e-3)
    some.unpersist()
    return sorted(rules, key=lambda rule: -gains[rule.name])


def cascade(rules: list[Rule]) -> Column:
    """Whether a measured document passes; no rule after the first broken one is evaluated."""
    passes = F.when(base_failed(), False)
    for rule in rules:
        passes = passes.when(rule.broken, False)
    return passes.otherwise(True)


def judge(docs: DataFrame, text_col: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """``row``, the measures, ``base_failed`` and ``kept`` for every document.

    * NULL texts count as empty; they have no words and are not kept.
    * Repeated rows are judged alike; an empty table gives no rows.
    * ``row`` holds the input row, so its columns may have any name.
    """
    ordered = plan_cascade(docs, default_rules() if rules is None else rules, text_col)
    return measure(docs, text_col).select("row", *MEASURES, base_failed().alias("base_failed"), cascade(ordered).alias("kept"))


def keep_good(docs: DataFrame, text_col: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """The documents that pass all rules, columns unchanged."""
    kept = judge(docs, text_col, rules).where("kept")
    return kept.select(*[F.col("row")[c].alias(c) for c in docs.columns])
