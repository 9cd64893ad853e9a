"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from marketlens.llm import collocations as co

UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def counted(rows, least, top):
    """What ``mine_collocations`` states, counted phrase by phrase."""
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(UPPER)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                f[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in f.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + size] for p, a in frequent.items() for size in range(2, len(p))
                  for i in range(len(p) - size + 1) if frequent.get(p[i:i + size]) == a}
        rows = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_equals_plain_counts(make_docs):
    draw = random.Random(5)
    words = ["the", "Old", "mill", "élan", "\xa0x", "a", "b", "stream"]
    passage = "By the old mill stream, where THE old mill stands\tstill tall and grey"
    rows = [(i, " ".join(draw.choices(words, k=40)) + draw.choice([". ", "\n", "  "]) + passage, draw.choice(["en", None, "und"]))
            for i in range(60)]
    rows += [(100, None, "en"), (101, "", "en"), (102, ".,;:\t ", "de"), (103, "one", "fr"), (104, "x " * 3000, "en")]
    docs = make_docs(rows)
    found = co.mine_collocations(docs.withColumnRenamed("source", "phrase"), least=4, top=50)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == counted([(r[2], r[1]) for r in rows], 4, 50)


def test_no_rows_give_none(make_docs):
    assert co.mine_collocations(make_docs([])).count() == 0


@pytest.mark.parametrize("text", [b"", b" . ", b"a b c. d e f g h i", b"Word " * 500, b"a  b\tc d  e f"])
def test_chunks_hold_every_phrase_once(text):
    chunks, source, own = co.parse([b"x", text])
    pairs = Counter()
    for chunk, n, at in zip(chunks, own, source, strict=True):
        words = chunk.split(b" ")
        pairs.update(tuple(words[i:i + 5]) for i in range(n) if at == 1 and i + 5 <= len(words))
    expected = Counter()
    for piece in re.split(b"[.,;:!?\n]", text.lower()):
        words = piece.split()
        expected.update(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    assert pairs == expected
