import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlens.llm import token_files as tf

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["The cat's  toys, and THE dog.", "", "a.b ?., x!", "naïve ΑΣ ΑΣ. İ 12,5\tend\r\n", "<|endoftext|> <|EndOfText|>",
         "é é ́ x", "long" * 3000, "日本語。", "\x1c \x85\xa0 '", "It's. they'll, x.'s"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 200), st.integers(0, 2**32 - 1)), max_size=9000))
def test_blocks_round_trip(values):
    ids = np.array(values, np.uint32)
    starts, blocks = tf.pack(ids)
    assert np.array_equal(tf.unpack(starts, blocks), ids)
    assert np.array_equal(tf.unpack(starts, blocks, 4000, 300), ids[4000:4300])


def test_outliers_do_not_widen_a_block():
    ids = np.arange(4096, dtype=np.uint32) % 16 + 1000
    ids[::500] = 49_000
    assert len(tf.pack(ids)[1]) < 4096 * 4 / 8 + 100


def test_files_hold_what_the_library_encodes(spark, make_docs, scratch, monkeypatch):
    monkeypatch.setattr(tf, "SEGMENT", 50)
    rows = [(i * 3 % 101, TEXTS[i % len(TEXTS)]) for i in range(101)] + [(500, None), (501, "x"), (501, "x")]
    tf.write_token_files(make_docs(rows).repartition(5), f"{scratch}/ids", PATH)
    got = tf.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    library, start = Tokenizer.from_file(PATH), 0
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids), text
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table(spark, make_docs, scratch):
    tf.write_token_files(make_docs([]), f"{scratch}/none", PATH)
    assert tf.read_token_files(spark, f"{scratch}/none").count() == 0
