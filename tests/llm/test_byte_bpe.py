import base64
import hashlib
import random

import pyarrow as pa
import tiktoken
from pyspark.sql.types import LongType

from marketlens.llm import byte_bpe

PATH = byte_bpe.default_rank_file()
TEXTS = ["", "Hello there, it's 2024!", "a" * 5000, "ab" * 777 + " \n\n\t x", "日本語 é𝒳 naïve", "  lead and trail  ", "<|endoftext|>"]


def library():
    lines = (line.split() for line in byte_bpe.read_ranks(PATH).splitlines())
    ranks = {base64.b64decode(t): int(i) for t, i in lines}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoder_equals_library_on_odd_and_random_texts():
    own, other, rng = byte_bpe.encoder(byte_bpe.read_ranks(PATH)), library(), random.Random(1)
    texts = TEXTS + ["".join(rng.choice("aabcé e'\n0ts") for _ in range(rng.randrange(200))) for _ in range(300)]
    for text in texts:
        ids = own.encode(text)
        assert ids.tolist() == other.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_encoder_equals_library_for_any_ranks():
    rng, pattern = random.Random(3), r"\S+|\s+"
    for _ in range(100):
        tokens = list({"".join(rng.choices("abc", k=rng.randrange(2, 5))).encode() for _ in range(rng.randrange(2, 20))})
        ranks = {token: i for i, token in enumerate([*(bytes([i]) for i in range(256)), *rng.sample(tokens, len(tokens))])}
        own = byte_bpe.BytePairEncoder(ranks, pattern)
        other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        texts = [" ".join("".join(rng.choices("abc", k=rng.randrange(1, 30))) for _ in range(9)) for _ in range(5)]
        own.encode_ahead(texts)
        assert [own.encode(text).tolist() for text in texts] == [other.encode_ordinary(text) for text in texts]


def test_pieces_of_all_texts_are_merged_together(monkeypatch):
    own, turns = byte_bpe.BytePairEncoder({bytes([i]): i for i in range(256)} | {b"ab": 256, b"abab": 257}), []
    take = own.queue.pop_all
    monkeypatch.setattr(own.queue, "pop_all", lambda: turns.append(1) or take())
    texts = ["ab" * n for n in range(3, 50)]
    own.encode_ahead(texts)
    assert [len(own.encode(text)) for text in texts] == [(n + 1) // 2 for n in range(3, 50)]
    assert len(turns) == 3  # one for each rank and one that finds the queue empty


def test_queue_gives_lowest_rank_then_leftmost():
    queue, rng = byte_bpe.RankQueue(50_000), random.Random(2)
    held = [(rng.randrange(50_000) if i % 2 else 7, i) for i in range(500)]
    rng.shuffle(held)
    for rank, place in held:
        queue.push(rank, place)
    assert [queue.pop() for _ in held] == sorted(held)
    assert queue.pop() is None


def test_round_trip_rows(make_docs):
    rows = [*enumerate(TEXTS), (50, None), (51, "twice"), (51, "twice")]
    got = byte_bpe.round_trip(make_docs(rows), PATH).collect()
    want = sorted((i, library().encode_ordinary(t or ""), t or "") for i, t in rows)
    assert sorted(tuple(r) for r in got) == [
        (i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(t.encode()).hexdigest())
        for i, ids, t in want]


def test_encode_and_decode_keep_columns(make_docs):
    docs = make_docs([*enumerate(TEXTS), (9, None)]).selectExpr("*", "1 AS n_tokens")
    encoded = byte_bpe.encode(docs, PATH)
    assert encoded.columns == [*docs.columns, "token_ids"]
    back = byte_bpe.decode(encoded.drop("text"), PATH).collect()
    assert {r.doc_id: r.text for r in back} == {**dict(enumerate(TEXTS)), 9: ""}
    assert byte_bpe.encode(make_docs([]), PATH).count() == 0


def test_a_job_can_remember_fewer_pieces(make_docs):
    def held(own, text):
        own.encode(text)
        return (len(own.pieces) + len(own.pieces.old),)
    docs = make_docs([(1, " ".join(map(str, range(100))))])
    found = byte_bpe.map_texts(docs, PATH, held, {"held": (LongType(), pa.int64())}, ["doc_id"], "text", r"\S+|\s+", remembered=7)
    assert 7 <= found.first().held <= 14
