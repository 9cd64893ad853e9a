"""Operators that return whole rows keep every column, whatever it is called."""

import base64

import pytest
from pyspark.sql import functions as F

from marketlens.llm import bag_minhash, byte_bpe, content_sort, line_spread, rank_profiles, source_mix

NAMES = ["_id", "_hits", "_doc", "_site", "_key", "_place", "_text", "_words", "_source", "_size", "_copies", "_copy", "_lost",
         "_nearest", "nearest", "_ids", "row", "last", "0", "new token_ids", "component_id", "kept", "with.dot", "two words"]


@pytest.fixture(scope="module")
def rank_file(tmp_path_factory):
    path = tmp_path_factory.mktemp("ranks") / "bytes.tiktoken"
    path.write_text("\n".join(f"{base64.b64encode(bytes([i])).decode()} {i}" for i in range(256)))
    return str(path)


def languages(docs, rank_file):
    return rank_profiles.predict(docs, rank_profiles.learn(docs))


@pytest.mark.parametrize(("operator", "added"), [
    (lambda docs, _: line_spread.drop_shared_lines(docs), ["lines_removed"]),
    (lambda docs, _: source_mix.mix(docs, weights=(1,)), []),
    (lambda docs, _: bag_minhash.drop_near_copies(docs), []),
    (lambda docs, _: content_sort.drop_exact_copies(docs), []),
    (languages, ["lang_pred", "lang_score"]),
    (lambda docs, ranks: byte_bpe.encode(docs, ranks), ["token_ids"]),
    (lambda docs, ranks: byte_bpe.encode_checked(docs, ranks), ["token_ids", "decoded_sha256"]),
    (lambda docs, ranks: byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks, text_col="back"), ["token_ids", "back"]),
], ids=["lines", "mix", "near copies", "exact copies", "languages", "encode", "encode checked", "decode"])
def test_any_column_name(make_docs, rank_file, operator, added):
    docs = make_docs([(i, f"word{i} and others", "en", "a") for i in range(4)])
    docs = docs.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in [*NAMES, *added]])
    for rows in (docs, docs.limit(0)):
        got = operator(rows, rank_file)
        assert got.columns == [c for c in docs.columns if c not in added] + added
        found = got.collect()
        assert sorted(r.doc_id for r in found) == ([0, 1, 2, 3] if rows is docs else [])
        assert all(r[name] == f"{name} {r.doc_id}" for r in found for name in NAMES)
