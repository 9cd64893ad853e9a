from collections import defaultdict

from marketlens.llm.line_spread import drop_shared_lines


def brute(rows, min_sites):
    sites = defaultdict(set)
    for _, text, _, source in rows:
        for line in (text or "").split("\n"):
            if line.strip():
                sites[line.strip()].add(source)
    out = []
    for doc_id, text, _, _ in rows:
        lines = None if text is None else text.split("\n")
        left = lines and [x for x in lines if not x.strip() or len(sites[x.strip()]) < min_sites]
        out.append((doc_id, None if text is None else "\n".join(left), len(lines or []) - len(left or [])))
    return sorted(out, key=str)


def test_lines_equal_brute_force_around_the_threshold(make_docs):
    rows = []
    for i in range(120):
        shared = [f"on {k} sites" for k in (1, 7, 8, 9, 10, 11, 12, 30) if i % 40 < k]
        rows.append((i, "\n".join([f"own {i}", "", *shared, "  padded " if i % 2 else "padded"]), None, f"s{i % 40}"))
    rows += [(200, None, None, "s1"), (201, "", None, None), (202, "padded\n\n", None, None), (202, "own\nsecond", None, "s1")]
    got = [(r.doc_id, r.text, r.lines_removed) for r in drop_shared_lines(make_docs(rows)).collect()]
    assert sorted(got, key=str) == brute(rows, 10)


def test_many_sites_need_the_exact_count(make_docs):
    rows = [(i, "\n".join(x for x, n in (("a", 299), ("b", 300), ("c", 301), ("d", 600)) if i < n), None, f"s{i}")
            for i in range(600)]
    got = drop_shared_lines(make_docs(rows), min_sites=300).where("doc_id = 0").first()
    assert got.text == "a"


def test_empty_table_and_extra_columns(make_docs):
    docs = make_docs([]).selectExpr("*", "1 AS _n", "2 AS site")
    assert drop_shared_lines(docs).columns == [*docs.columns, "lines_removed"]
    assert drop_shared_lines(docs).count() == 0


def test_long_documents_of_shared_lines_and_a_very_common_line(make_docs):
    shared = "\n".join(f"line {i}" for i in range(20_000))
    rows = [(i, f"{shared}\nown {i}\n" + "everywhere\n" * 50, None, f"s{i}") for i in range(12)]
    rows += [(100 + i, "everywhere", None, "s1") for i in range(500)]
    got = {r.doc_id: (r.text, r.lines_removed) for r in drop_shared_lines(make_docs(rows)).collect()}
    assert all(got[i] == (f"own {i}\n", 20_050) for i in range(12))
    assert all(got[100 + i] == ("", 1) for i in range(500))
