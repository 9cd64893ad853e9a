import hashlib
from collections import Counter

import corpus_pipeline as cp


def prose(seed, n=80):
    words = "the of and to in is that for it was on with as be at by from this have not".split()
    return " ".join(words[(seed * 31 + i * i * (seed % 7 + 1) + i // 3 * seed) % len(words)] for i in range(n))


def test_every_stage_keeps_clean_documents_and_columns(spark, make_docs):
    clean = [(i, prose(i), "en", "a" if i % 2 else None) for i in range(40)]
    copies = [(100, prose(3).upper(), None, "a"), (101, prose(5) + " end", "en", "b")]
    junk = [(200, None, "en", "a"), (201, "", None, "a"), (202, "?! 12 34", "en", "a"), (203, "жъщ " * 50, None, "a")]
    docs, seen = make_docs(clean + copies + junk), {}
    for name, stage in cp.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), docs.schema)
        seen[name] = Counter(r.doc_id for r in docs.collect())
    ids = set(range(40))
    assert set(seen["language ID"]) == ids | {100, 101}
    assert set(seen["exact dedup"]) == (ids | {100, 101}) - {3}
    assert set(seen["near dedup"]) == (ids | {100}) - {3}
    assert set(seen["source mix"]) <= set(seen["near dedup"]) and max(seen["source mix"].values()) <= 3
    rows = cp.STAGES[-1][1](spark, docs, "").collect()
    assert len(rows) == sum(seen["source mix"].values())
    texts = {r.doc_id: hashlib.sha256(r.text.encode()).hexdigest() for r in docs.collect()}
    assert all(r.decoded_sha256 == texts[r.doc_id] and r.token_ids for r in rows)


def test_empty_table(spark, make_docs):
    for _, stage in cp.STAGES:
        assert stage(spark, make_docs([]), "").count() == 0
