from itertools import product

import numpy as np
import pytest

from marketlens.llm import main_text as mt
from marketlens.llm.html_blocks import blocks
from marketlens.llm.page_layouts import Layouts


@pytest.fixture(scope="module")
def model():
    return mt.train()


# A page made up for the test, with end tags left out and text in places that must not count.
PAGE = """<!DOCTYPE html><html><head><title>Site | Story</title><style>p{x:1}</style></head><body>
<div class="cookie-consent"><p>We use cookies to make this site work for you.</p><button>Accept all</button></div>
<header><a href="/">Home</a></header><nav><ul><li><a href=/a>News</a><li><a href=/b>Sport</a></ul></nav>
<div class="post-content"><h1>A  quiet&nbsp;day &amp; night</h1><!-- <p>not this</p> -->
<p>The first paragraph has <b>bold</b> words<br>and a <a href="/x">link</a> in it, as one block.
<p>The second one mentions 5 &lt; 6 and caf&eacute;.</p><script>var t = "</p><p>no</p>";</script>
<div class="ad">Buy the best shoes in town now.</div>
<p>The last paragraph ends the story here, after the advert.</p></div>
<section id="comments"><h3>Comments</h3><p>I liked this story a lot, thanks for writing it.</p></section>
<form><label>Mail</label><input name=m></form>
<aside class="sidebar"><p>Most read this week</p></aside><footer><p>&copy; 2024 The Site</p></footer>"""


def test_article_without_its_surroundings(model):
    assert model.extract(PAGE) == "\n\n".join([
        "A quiet day & night", "The first paragraph has bold words and a link in it, as one block.",
        "The second one mentions 5 < 6 and café.", "The last paragraph ends the story here, after the advert."])


def test_held_out_layouts(model):
    pages = [mt.labelled_page(Layouts(77 + i, "some other words entirely for this".split()).page()) for i in range(150)]
    right = sum(a == b for page, labels in pages for a, b in zip(model.labels(page), labels, strict=True))
    assert right / sum(len(labels) for _, labels in pages) > 0.97


def test_viterbi_equals_trying_all_labels():
    rng = np.random.default_rng(8)
    for _ in range(30):
        model = mt.ChainModel({str(i): w for i, w in enumerate(rng.normal(size=6))}, rng.normal(size=(2, 2)).tolist())
        page = [[str(i) for i in rng.integers(0, 8, 3)] for _ in range(7)]

        def score(labels, model=model, page=page):
            own = sum(model.weights.get(f, 0) for label, found in zip(labels, page, strict=True) if label for f in found)
            return own + sum(model.steps[a][b] for a, b in zip(labels, labels[1:]))
        assert score(model.labels(page)) == pytest.approx(max(map(score, product((0, 1), repeat=7))))


def test_broken_markup():
    assert [b.text for b in blocks("a < b <p title='x>y'>one</span><p>two<td>three</p")] == ["a < b", "one", "two", "three"]
    assert [b.text for b in blocks('<p><a href="open>text</a></p>')] in ([], ["text"])
    assert blocks("<script>never closed <p>x") == [] and blocks("") == []
    assert len(blocks("<div>" * 20_000 + "deep")) == 1


def test_rows(spark, model):
    rows = [(1, "u", PAGE, "old"), (2, None, None, None), (3, "", "", None), (1, "u", PAGE, "old")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = mt.extract_main_text(pages, model)
    assert got.columns == ["page_id", "url", "text"]
    assert sorted((r.page_id, len(r.text)) for r in got.collect()) == sorted((i, len(model.extract(h))) for i, _, h, _ in rows)
    assert mt.extract_main_text(pages.limit(0), model).count() == 0


def test_quotes_hold_values_only_after_an_equals_sign():
    page = """<p title=don't>one</p><p title=can't>two</p><a title = "x > y" rel='>'>three</a><p "odd'>four</p><p a="open>five</p>"""
    assert [b.text for b in blocks(page)] == ["one", "two", "three", "four", "five"]
