import random
import re
from collections import Counter

import numpy as np
import pytest

from marketlens.llm import bag_minhash as bm


def multiset(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    return sum((a & b).values()) / sum((a | b).values())


def brute(rows, threshold=0.8):
    sets = {i: multiset(t) for i, t in rows}
    root = {i: i for i in sets}
    linked = [(i, j) for i in sets for j in sets if i < j and sets[i] and sets[j] and similarity(sets[i], sets[j]) >= threshold]
    for _ in root:
        before = dict(root)
        for i, j in linked:
            root[i] = root[j] = min(root[i], root[j])
        if before == root:
            return root


def edited(rng, words, n):
    out = list(words)
    for i in rng.sample(range(len(out)), n):
        out[i] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    values = np.unique(rng.integers(0, 2**63, 500).astype(np.uint64))
    a, b = rng.integers(0, 12, len(values)), rng.integers(0, 12, len(values))
    one, two = (values[a > 0], a[a > 0]), (values[b > 0], b[b > 0])
    same = (bm.signature(*one, 8192) == bm.signature(*two, 8192)).mean()
    assert same == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.025)
    assert bm.overlap(bm.elements(*one), bm.elements(*two)) == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum())


def test_groups_equal_brute_force(make_docs, monkeypatch):
    rng, rows = random.Random(4), []
    for group in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(200)]
        # Edits of 3 words keep a copy near the first text, but not near every other copy.
        rows += [" ".join(words), *(edited(rng, words, rng.choice([1, 2, 3, 4, 12])) for _ in range(8))]
    words = [f"h{i}" for i in range(150)]
    rows += [edited(rng, words, 3) for _ in range(60)] + [" ".join(words)]
    rows += ["one two", "One, two!", "two one", "", None, "?!", "...", "same " * 40, "same " * 44, "same " * 400]
    rows = list(enumerate(rows))
    rng.shuffle(rows)
    rows = [(i * 7, t) for i, t in rows]
    for block in (2_000_000, 1500):
        monkeypatch.setattr(bm, "BLOCK_ELEMENTS", block)
        got = bm.near_groups(make_docs(rows)).collect()
        assert {r.doc_id: r.component_id for r in got} == brute(rows)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_blocks_alone_find_all_links():
    rng = np.random.default_rng(9)
    sets = [np.unique(rng.choice(60, 50).astype(np.uint64)) for _ in range(60)]
    components = rng.integers(0, 8, 60)
    found = {tuple(sorted((components[x], components[y]))) for x, y in bm.links_between(components, sets, 0.5)}
    assert found == {tuple(sorted((components[x], components[y]))) for x in range(60) for y in range(60)
                     if components[x] != components[y] and bm.overlap(sets[x], sets[y]) >= 0.5}



def test_words_do_not_depend_on_pieces(monkeypatch):
    text = "Äpfel and pears, " * 50
    whole = bm.word_hashes(text)
    monkeypatch.setattr(bm, "WORDS_AT_ONCE", 7)
    assert np.array_equal(whole, bm.word_hashes(text)) and len(whole) == 150 and len(set(whole.tolist())) == 3


def test_dropping_keeps_columns_and_rows_without_copies(make_docs):
    text = " ".join(f"w{i}" for i in range(100))
    docs = make_docs([(3, text), (2, text + " x"), (2, text + " x"), (4, None), (5, ""), (None, text), (None, "b")]) \
        .selectExpr("*", "1 AS component_id", "2 AS kept")
    left = bm.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 0, 2, 2, 4, 5]
    assert bm.near_groups(make_docs([])).count() == 0
