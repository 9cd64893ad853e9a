"""The manifest against a tree hashed node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from marketlens.llm import merkle_manifest as mm

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """Root and, for every node, its neighbours from the bottom up."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for i, pair in enumerate(pairs):
            for side in range(len(pair)):
                for member in members[2 * i + side]:
                    paths[member] += pair[:side] + pair[side + 1:]
        members = [sum(members[i:i + 2], []) for i in range(0, len(members), 2)]
        nodes = [digest(*pair) for pair in pairs]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    hashed = {g: sorted((r[0], leaf(r)) for r in groups[g]) for g in order}
    trees = {g: tree([node for _, node in hashed[g]]) for g in order}
    root, above = tree([trees[g][0] for g in order])
    return sorted((doc_id, node, trees[g][0], root, digest(*path, *over)) for g, over in zip(order, above, strict=True)
                  for (doc_id, node), path in zip(hashed[g], trees[g][1], strict=True))


@pytest.fixture(scope="module")
def sizes():
    """Group sizes around the block length, with a NULL group and one of two blocks' blocks."""
    return {None: 3, "": 1, "de": 257, "é": 2, "en": 700}


def test_equals_plain_tree(make_docs, sizes):
    rows, doc_id = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            doc_id += 1
            rows.append((doc_id * 7919 % 10007, None if doc_id % 50 == 0 else f"text é {doc_id}", lang, None))
    rows.append(rows[0])  # a repeated row is a leaf of its own
    docs = make_docs(rows)
    found = mm.manifest(docs.withColumn("path", F.lit(1)).withColumn("row", F.lit("x")), COLUMNS,
                        extra={"changed": mm.leaf_hash(*[F.col(c) for c in COLUMNS[:4]], F.lit("other"))})
    got = found.select("doc_id", "leaf", "subroot", "root", mm.path_hash(F.col("path")),
                       mm.fold(F.col("leaf"), F.col("path")).alias("same"),
                       mm.fold(F.col("changed"), F.col("path")).alias("other")).collect()
    assert sorted(tuple(r)[:5] for r in got) == expected([tuple(r) for r in docs.select(*COLUMNS).collect()])
    assert all(r.same == r.root != r.other for r in got)


def test_single_row_and_no_rows(make_docs):
    only = mm.manifest(make_docs([(1, "a")]), COLUMNS).first()
    assert only.leaf == only.subroot == only.root and only.path == []
    assert mm.manifest(make_docs([]), COLUMNS).count() == 0
