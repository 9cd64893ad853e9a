from collections import defaultdict

import pytest

from marketlens.llm.source_mix import mix, mix_copies


def fill(sizes, weights=(5, 2, 1), stop=3.0):
    """Targets by resharing the excess until none is above its stop."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, full = {}, set()
    while True:
        spare = sum(sizes.values()) - sum(stop * sizes[s] for s in full)
        rest = [s for s in names if s not in full]
        share = spare / sum(w[s] for s in rest) if rest else 0
        over = {s for s in rest if share * w[s] > stop * sizes[s]}
        if not over:
            return {s: stop * sizes[s] if s in full else share * w[s] for s in names}
        full |= over


def test_targets_and_taken_words(make_docs):
    rows = [(i, "w " * (1 + i * 7 % 50), None, "hot" if i % 3 else f"s{i % 11}") for i in range(900)]
    rows += [(1000, None, None, None), (1001, "a b c\x0bd", None, None), (1002, "", None, "zero"), (1003, "one", None, "tiny")]
    docs = make_docs(rows)
    got = mix_copies(docs).collect()
    assert len(got) == len(rows)
    size = {i: len((t or "").replace(" ", "_").split()) for i, t, _, _ in rows}
    total, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.size == size[r.doc_id]
        assert 0 <= r.copies <= 3
        total[r.source] += r.size
        taken[r.source] += r.size * r.copies
    want = fill(dict(total))
    for r in got:
        assert r.source_size == total[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert abs(taken[r.source] - r.target) <= 3 * 50
    again = {(r.doc_id, r.copies) for r in mix_copies(docs.repartition(7)).collect()}
    assert again == {(r.doc_id, r.copies) for r in got}


def test_mix_repeats_rows_and_keeps_columns(make_docs):
    rows = [(i, "w " * (i + 1), "en", "a" if i < 30 else "b") for i in range(40)] + [(39, "w " * 40, "en", "b")]
    docs = make_docs(rows).selectExpr("*", "1 AS size", "2 AS copies")
    copies = {r.doc_id: r.copies for r in mix_copies(docs).where("doc_id < 39").collect()}
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    seen = defaultdict(int)
    for r in mixed.collect():
        seen[r.doc_id] += 1
    assert all(seen[i] == n for i, n in copies.items())


def test_empty_table(make_docs):
    assert mix_copies(make_docs([])).count() == 0
    assert mix(make_docs([(1, None), (2, "")])).count() == 0
