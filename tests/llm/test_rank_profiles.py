from collections import Counter

import numpy as np

from marketlens.llm import rank_profiles as rp

# Words made up for the test, in two invented languages.
RED, BLUE = "tolo mira peno saki lomi rapo".split(), "grunt shelk brof wrint thask kroff".split()


def sentence(words, seed, n=12):
    return " ".join(words[(seed * 7 + i * i) % len(words)] for i in range(n))


def slow_ngrams(text):
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    padded = " " + " ".join(words) + " " if words else " "
    grams = [padded[i:i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)]
    return Counter(g for g in grams if g != " " and not (len(g) == 3 and g[1] == " "))


def decoded(grams, counts):
    out = {}
    for g, n in zip(grams.tolist(), counts.tolist(), strict=True):
        points = []
        while g:
            points.append(chr(g & 0x1FFFFF))
            g >>= rp.CODE_BITS
        out["".join(reversed(points))] = n
    return out


def test_ngrams_equal_brute_force(monkeypatch):
    texts = ["Ab  abc, AB!", "ÄÖ 日本語 𝒳y", "a", "x" * 50, "one two\nthree 4 five"]
    for piece in (1 << 20, 7, 3):
        monkeypatch.setattr(rp, "PIECE", piece)
        for text in texts if piece > 7 else ["abcdefghijklmnopqrstuvwxyz", "abcabcabcabc"]:
            assert decoded(*rp.count_ngrams(text)) == slow_ngrams(text), (text, piece)
    assert not len(rp.count_ngrams("12 !?")[0])


def test_equal_counts_share_their_rank():
    grams, places = rp.ranks(np.array([5, 6, 7, 8]), np.array([2, 9, 2, 1]))
    assert grams.tolist() == [6, 5, 7, 8] and places.tolist() == [0, 1.5, 1.5, 3]


def test_held_out_accuracy_and_odd_rows(make_docs):
    rows = [(i, sentence(RED if i % 3 else BLUE, i), "red" if i % 3 else "blue") for i in range(90)]
    rows += [(100, None, "red"), (101, "", "red"), (102, "12 !? 34", "blue"), (103, sentence(RED, 5) * 2000, None)]
    profiles = rp.learn(make_docs(rows), docs_per_language=20)
    assert profiles.langs == ["blue", "red"]
    new = [(i, sentence(RED if i % 2 else BLUE, i + 200, 3), None) for i in range(40)]
    got = rp.predict(make_docs(new), profiles).collect()
    assert all(r.lang_pred == ("red" if r.doc_id % 2 else "blue") and 0 < r.lang_score <= 1 for r in got)
    odd = {r.doc_id: (r.lang_pred, r.lang_score) for r in rp.predict(make_docs(rows), profiles).where("doc_id >= 100").collect()}
    assert odd[100] == odd[101] == odd[102] == ("und", 0.0)
    assert odd[103][0] == "red"


def test_nothing_to_learn_from(make_docs):
    profiles = rp.learn(make_docs([(1, None, "en"), (2, "text", None)]))
    assert rp.predict(make_docs([(1, "text")]), profiles).first().lang_pred == "und"
    assert rp.predict(make_docs([]), profiles).count() == 0


def test_a_much_repeated_row_is_learned_once(make_docs):
    rows = [(i, sentence(RED, i), "red") for i in range(30)] + [(99, "zzz zzz zzz", "red")] * 300
    once = rp.learn(make_docs(rows[:31]))
    again = rp.learn(make_docs(rows))
    assert again.grams.tolist() == once.grams.tolist() and again.places.tolist() == once.places.tolist()
