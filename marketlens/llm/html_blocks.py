"""Leaf text blocks of HTML pages."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

BLOCK_TAGS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table
tbody td tfoot th thead tr ul caption label button""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.
SILENT_TAGS = frozenset("""script style template noscript svg math head title textarea select iframe object audio video
canvas datalist""".split())
# What an opening tag ends when its end tag was left out, and the elements that shield what lies outside them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}}
ROLE_TAGS = frozenset("article aside dialog footer form header main nav section".split())
SHIELDS = frozenset("table ul ol dl menu body".split())

# Quotes hold an attribute's value only right after the equals sign.
MARKUP = re.compile(
    r"""<(?:!--.*?(?:--!?>|\Z)|(?P<end>/)?(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?+)*+)(?:>|\Z)"""
    r"""|[!?/][^>]*(?:>|\Z))""", re.DOTALL)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HREF = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
SILENT_END = {tag: re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.IGNORECASE) for tag in SILENT_TAGS}
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.IGNORECASE | re.DOTALL)


@dataclass(slots=True)
class Block:
    """A run of text without a block boundary: its text, innermost block element, the
    features of all elements around it and the share of its text inside links."""
    text: str
    tag: str
    around: frozenset[str]
    linked: float


@dataclass(slots=True)
class _Run:
    parts: list[str] = field(default_factory=list)
    links: list[str] = field(default_factory=list)


@lru_cache(maxsize=20_000)
def element_features(tag: str, attrs: str) -> frozenset[str]:
    """``in:tag`` and the words of class, id and role, whole and by their first four letters."""
    found = {f"in:{tag}"}
    for match in NAMES.finditer(attrs):
        value = next(v for v in match.groups()[1:] if v is not None)
        for word in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower()):
            found |= {f"name:{word}", f"name:{word[:4]}"}
    return frozenset(found)


@lru_cache(maxsize=20_000)
def surroundings(outer: frozenset[str], tag: str, attrs: str) -> frozenset[str]:
    """Features inside an element: its own added to the outer ones.

    The closest element that tells its role has its features marked ``near`` too.
    """
    own = element_features(tag, attrs)
    if len(own) > 1 or tag in ROLE_TAGS:
        outer = frozenset(f for f in outer if not f.startswith("near ")) | {f"near {f}" for f in own}
    return outer | own


def squeeze(text: str) -> str:
    """White space turned into single spaces, none at the ends."""
    return " ".join(text.split())


def blocks(html: str) -> list[Block]:
    """The non-empty text blocks of a page in order.

    Character references are decoded.  Comments, scripts, styles and other silent
    elements give no text; end tags may be missing or stray.
    """
    out: list[Block] = []
    stack: list[tuple[str, frozenset[str], str]] = []  # open elements: tag, features inside, innermost block element
    opened: Counter[str] = Counter()  # how many of each tag are in the stack, so that it is searched only with success
    around: frozenset[str] = frozenset()
    run, links, position = _Run(), 0, 0

    def close() -> None:
        nonlocal run
        if run.parts:
            text = squeeze(unescape("".join(run.parts)))
            if text:
                linked = len(squeeze(unescape("".join(run.links)))) / len(text) if run.links else 0.0
                out.append(Block(text, stack[-1][2] if stack else "body", around, min(linked, 1.0)))
            run = _Run()

    def cut(at: int) -> None:
        nonlocal around, links
        links -= sum(element[0] == "a" for element in stack[at:])
        opened.subtract(element[0] for element in stack[at:])
        del stack[at:]
        around = stack[-1][1] if stack else frozenset()

    while (match := MARKUP.search(html, position)) is not None:
        if match.start() > position:
            text = html[position:match.start()]
            run.parts.append(text)
            if links:
                run.links.append(text)
        position = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag in SILENT_TAGS and not match["end"]:
            if not match["attrs"].endswith("/"):
                end = SILENT_END[tag].search(html, position)
                # Without an end the rest of a script is script, but a stray tag of another kind ends itself.
                position = end.end() if end else len(html) if tag in ("script", "style") else position
            continue
        if tag in BLOCK_TAGS:
            close()
        elif tag == "br":
            run.parts.append(" ")
        if match["end"]:
            if opened[tag]:
                cut(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag))
        elif tag not in VOID_TAGS:
            ended = ENDED_BY.get(tag, set()) | ({"p"} if tag in BLOCK_TAGS else set())
            for i in range(len(stack) - 1, -1, -1) if any(opened[t] for t in ended) else ():
                if stack[i][0] in ended:
                    cut(i)
                    if tag != "tr":
                        break
                elif stack[i][0] in SHIELDS:
                    break
            around = surroundings(around, tag, match["attrs"])
            stack.append((tag, around, tag if tag in BLOCK_TAGS else stack[-1][2] if stack else "body"))
            opened[tag] += 1
            links += tag == "a"
    run.parts.append(html[position:])
    close()
    return out


def title(html: str) -> str:
    """The text of the first ``title`` element, or empty."""
    match = TITLE.search(html)
    return squeeze(unescape(match[1])) if match else ""


def outlinks(html: str) -> list[str]:
    """Targets of all links in order, without those inside the page or scripts."""
    found = []
    for match in MARKUP.finditer(html):
        if match["tag"] and match["tag"].lower() == "a" and not match["end"]:
            href = HREF.search(match["attrs"])
            if href:
                target = unescape(next(v for v in href.groups() if v is not None)).strip()
                if target and not target.lower().startswith(("#", "javascript:")):
                    found.append(target)
    return found
