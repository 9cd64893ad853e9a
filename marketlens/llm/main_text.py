"""Main text of web pages by a linear-chain conditional random field.

Each leaf block of a page is either main text or not.  The model scores a block
by the elements around it and by its text, and neighbouring blocks by how
often labels follow each other; Viterbi decoding finds the best labels of the
whole page at once.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.html_blocks import Block, blocks
from marketlens.llm.page_layouts import MAIN, Layouts

TRAINING_PAGES = 600
MARKS = ("\ue000", "\ue001")  # private-use characters, by label
WITHOUT_MARKS = {ord(mark): None for mark in MARKS}


def features(block: Block) -> list[str]:
    """Features of a block: elements around it, its own element, and shape of its text."""
    text = block.text
    size = f"size:{min(text.count(' ').bit_length(), 7)}"
    linked = f"linked:{int(block.linked * 3.99)}"
    stop = "stop" if text[-1] in ".!?…:;\"”»。" else "open"
    out = [*block.around, f"tag:{block.tag}", size, linked, stop, f"{size} {linked}", f"{size} {stop}"]
    if "©" in text or "(c) " in text.lower():
        out.append("copyright")
    return out


class ChainModel:
    """A two-label chain: ``weights`` of features for main text, ``steps[a][b]`` for label b after a."""

    def __init__(self, weights: dict[str, float], steps: list[list[float]]):
        self.weights, self.steps = weights, steps

    def labels(self, page: list[list[str]]) -> list[int]:
        """The best labels of a page's blocks (Viterbi)."""
        (aa, ab), (ba, bb) = self.steps
        get, back, a, b = self.weights.get, [], 0.0, 0.0
        for place, found in enumerate(page):
            score = sum([get(f, 0.0) for f in found])
            if place:
                to_a, to_b = b + ba > a + aa, b + bb > a + ab
                back.append((int(to_a), int(to_b)))
                a, b = (b + ba if to_a else a + aa), (b + bb if to_b else a + ab)
            b += score
        out = [int(b > a)] if page else []
        for previous in reversed(back):
            out.append(previous[out[-1]])
        return out[::-1]

    def extract(self, html: str | None) -> str:
        """Main blocks in page order, joined by an empty line."""
        found = blocks(html or "")
        labels = self.labels([features(b) for b in found])
        return "\n\n".join(b.text for b, label in zip(found, labels, strict=True) if label == MAIN)


def fit(pages: list[tuple[list[list[str]], list[int]]], rounds: int = 150, rate: float = 0.2,
        penalty: float = 0.05) -> ChainModel:
    """Maximises the conditional likelihood of labelled pages (features and label per block).

    Forward and backward sums run over all pages at once; steps are scaled per
    weight by past gradients.
    """
    names = {f: i for i, f in enumerate(sorted({f for page, _ in pages for found in page for f in found}))}
    longest = max(len(labels) for _, labels in pages)
    n = len(pages)
    gold = np.zeros((n, longest), np.int64)
    real = np.zeros((n, longest), bool)
    at, column = [], []
    for p, (page, labels) in enumerate(pages):
        gold[p, :len(labels)] = labels
        real[p, :len(labels)] = True
        for t, found in enumerate(page):
            at += [p * longest + t] * len(found)
            column += [names[f] for f in found]
    at, column = np.array(at), np.array(column)
    pair = real[:, 1:]
    gold_steps = np.zeros((2, 2))
    np.add.at(gold_steps, (gold[:, :-1][pair], gold[:, 1:][pair]), 1)
    params, past = np.zeros(len(names) + 4), np.full(len(names) + 4, 1e-8)
    for _ in range(rounds):
        weights, steps = params[:-4], params[-4:].reshape(2, 2)
        score = np.zeros((n, longest, 2))
        score[..., 1] = np.bincount(at, weights[column], n * longest).reshape(n, longest)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            ahead[:, t] += np.where(real[:, t, None], np.logaddexp(*(ahead[:, t - 1, k, None] + steps[k] for k in (0, 1))), 0)
        for t in range(longest - 2, -1, -1):
            after = score[:, t + 1] + behind[:, t + 1]
            behind[:, t] = np.where(real[:, t + 1, None], np.logaddexp(*(after[:, k, None] + steps[:, k] for k in (0, 1))), 0)
        both = ahead + behind
        total = np.logaddexp(both[..., 0], both[..., 1])
        chance = np.exp(both[..., 1] - total)
        slope = np.bincount(column, ((gold - chance) * real).reshape(-1)[at], len(names))
        joint = np.exp(ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :] - total[:, 1:, None, None])
        slope = np.concatenate([slope, (gold_steps - joint[pair].sum(axis=0)).reshape(-1)]) - penalty * params
        past += slope ** 2
        params += rate * slope / np.sqrt(past)
    return ChainModel(dict(zip(names, params[:-4].tolist(), strict=True)), params[-4:].reshape(2, 2).tolist())


def labelled_page(pieces: list[tuple[str, int | None]]) -> tuple[list[list[str]], list[int]]:
    """Features and labels of the blocks of a composed page.

    The text of every labelled piece starts with a mark, so that blocks keep the
    label of the piece they come from.
    """
    html = "".join(piece if label is None else re.sub(r">(?=[^<])", ">" + MARKS[label], piece, count=1)
                   for piece, label in pieces)
    page, labels = [], []
    for block in blocks(html):
        label = next((i for i, mark in enumerate(MARKS) if mark in block.text), None)
        block.text = block.text.translate(WITHOUT_MARKS).strip()
        if label is not None and block.text:
            page.append(features(block))
            labels.append(label)
    return page, labels


def train(seed: int = 1) -> ChainModel:
    """A model fitted to 600 composed pages with known labels.

    Only the elements and the shape of texts are learned, so one model serves pages
    of any language.
    """
    layouts = Layouts(seed)
    return fit([labelled_page(layouts.page()) for _ in range(TRAINING_PAGES)])


def extract_main_text(pages: DataFrame, model: ChainModel, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """The input rows with the main text of the whole page in place of the HTML.

    White space inside a block is one space and blocks are separated by an empty
    line.  NULL, empty and textless pages give an empty text; repeated rows each
    give a row.
    """
    @F.pandas_udf("string")
    def extract(html):
        return html.map(model.extract)

    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    return pages.select(*kept, extract(F.col(html_col)).alias(text_col))
