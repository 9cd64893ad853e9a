import duckdb

from marketlens.llm import queries
from marketlens.llm.content_sort import drop_exact_copies, exact_groups


def brute(rows):
    groups = {}
    for doc_id, text in rows:
        key = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        groups.setdefault(key, []).append(doc_id)
    return {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_groups_equal_brute_force_with_hot_groups_and_odd_texts(make_docs):
    start = "the same long opening words of many texts "
    rows = [(i, "Hot text" if i % 3 else "hot TEXT") for i in range(300)]
    rows += [(300 + i, start + str(i // 2)) for i in range(60)]
    rows += [(400, None), (401, ""), (402, "ÄB"), (403, "äb"), (404, "Äb"), (405, "x" * 100_000), (406, "X" * 100_000),
             (407, "x" * 99_999), (408, " "), (409, "\n")]
    for share in (1e-4, 0.05, 1.0):
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept)
               for r in exact_groups(make_docs(rows), hot_share=share).collect()}
        assert got == brute(rows)


def test_repeated_ids_null_ids_and_empty_tables(make_docs):
    rows = exact_groups(make_docs([(1, "a"), (1, "a"), (None, "a"), (None, "b")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows) == [
        (0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, False), (1, 1, 3, True)]
    assert exact_groups(make_docs([])).count() == 0


def test_dropping_keeps_columns_and_one_row_a_group(make_docs):
    docs = make_docs([(1, "a", "en"), (2, "A", "fr"), (2, "A", "fr"), (3, None), (4, "b")]) \
        .selectExpr("*", "1 AS keep_id", "'x' AS text_sha256", "2 AS _text_key2")
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]


def test_query_equals_sql(spark, sf001):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{sf001}/documents.parquet'")
    got = sorted(tuple(r) for r in queries.exact_copies(spark, sf001).collect())
    assert got == sorted(con.sql(queries.exact_copies_sql()).fetchall())
