"""Measures against a plain count, and rules against documents built to break them."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from marketlens.llm import quality_cascade as qc

WORD = "[^ \t-\r]+"


def measured(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def prose(draw, n=120):
    """Sentences of made-up words."""
    words = ["".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(2, 9))) for _ in range(n)]
    return " ".join(w.capitalize() + "." if i % 11 == 0 else w for i, w in enumerate(words))


def test_measures_and_verdicts(make_docs):
    draw = random.Random(3)
    good = [prose(draw) for _ in range(5)] + ["Ünïcode ßtraße " + prose(draw)]
    junk = [prose(draw).upper(), prose(draw).replace(" ", "### "), "word " * 200, "short text", " ".join("1234567890" for _ in range(9)),
            prose(draw).replace(" ", "!! "), " ".join(str(draw.random()) for _ in range(80))]
    odd = [None, "", " \t\n\x0b\x0c\r", "a\xa0b c", "a b c a b c a", "x\n x\nx\n\n\nx\r\nx", "\n" * 50 + "| <b>"]
    rows = [(i, text) for i, text in enumerate(good + junk + odd)]
    docs = make_docs([*rows, rows[0]]).withColumn("n_words", F.lit("taken")).withColumn("row", F.lit(0))
    got = qc.judge(docs).collect()
    assert [tuple(r[m] for m in qc.MEASURES) for r in got] == [measured(r["row"]["text"]) for r in got]
    assert {r["row"]["doc_id"] for r in got if r.kept} == set(range(len(good)))
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in got)
    kept = qc.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == len(good) + 1


def test_order_follows_rejections(make_docs):
    """A rule that rejects nothing comes after one that rejects everything."""
    docs = make_docs([(i, prose(random.Random(i))) for i in range(20)])
    idle, strict = qc.Rule("idle", F.col("n_words") < 0), qc.Rule("strict", F.col("n_words") > 0)
    assert [r.name for r in qc.plan_cascade(docs, [idle, strict])] == ["strict", "idle"]
    assert qc.keep_good(docs, rules=[idle]).count() == 20 and qc.keep_good(docs, rules=[idle, strict]).count() == 0


def test_no_rows_give_none(make_docs):
    assert qc.judge(make_docs([])).count() == 0
