"""Main text of web pages by two passes of block rules.

The first pass decides a block by where it stands and by its length, link
density and density of stop words. The second pass gives each undecided,
mostly short block the label of its nearest decided neighbours.

Null or empty html gives an empty text. Nothing is cut: a page's text is whole
whatever its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine im ist mit nicht sich und von zu für "
    "au avec dans de des du elle en est et la le les pas pour que qui sur un une "
    "con del el es las lo los no por se su y".split()
)

#: Elements that hold navigation, controls or code, never the article.
OUTSIDE = frozenset("head nav header footer aside form script style noscript template button select textarea iframe svg dialog menu".split())
ARTICLE = frozenset(["article", "main"])
#: Words in a class, id or role that mark what isn't part of the article.
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|sidebar|menu|nav\w*|breadcrumbs?|"
    r"header|footer|comments?|replies|disqus|share|social|related|login|search|complementary|contentinfo)(?=$|[\s_-])",
    re.I,
)
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
BLOCKS = HEADINGS | frozenset("p div section article main ul ol li dl dt dd table tr td th caption pre blockquote figure figcaption address hr br body html".split()) | OUTSIDE
CONTAINERS = frozenset("div section article main ul ol dl table blockquote figure body html".split()) | OUTSIDE | frozenset(["p", "li", "td", "span"])
VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>])*+)>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_VALUE = re.compile(r"([\w:-]+)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
_SPACE = re.compile(r"\s+")


def is_hidden(attributes: str) -> bool:
    """Whether an element has the attribute hidden or a style that does not display it."""
    lower = attributes.lower()
    if "hidden" not in lower and "display" not in lower:
        return False
    values = _VALUE.findall(lower)
    names = _VALUE.sub(" ", lower).replace("/", " ").split() + [name for name, _ in values]
    return "hidden" in names or any(name == "style" and _NO_DISPLAY.search(value) for name, value in values)


def is_outside(name: str, attributes: str, inside: bool) -> bool:
    """Whether an element is no part of the article; headers inside the article belong to it."""
    if name in OUTSIDE and not (inside and name == "header"):
        return True
    if not attributes:
        return False
    named = " ".join(x.strip("\"'") for x in _NAMES.findall(attributes))
    return any(not (inside and x.lower() == "header") for x in OUTSIDE_NAMES.findall(named)) or is_hidden(attributes)


@dataclass
class Block:
    text: str
    linked: int
    inside: bool
    outside: bool
    heading: bool
    good: bool | None = None


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order, with their place in the page."""
    out: list[Block] = []
    stack: list[tuple[str, bool, bool]] = []  # element, in the article, outside it
    parts: list[str] = []
    links = linked = 0
    heading = False

    def close() -> None:
        nonlocal linked
        if text := _SPACE.sub(" ", unescape("".join(parts))).strip():
            inside, outside = stack[-1][1:] if stack else (False, False)
            out.append(Block(text, linked, inside, outside, heading))
        parts.clear()
        linked = 0

    at = 0
    for m in _TOKENS.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            linked += (m.start() - at) * (links > 0)
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            close()
        if m[2]:
            if name == "a":
                links = max(0, links - 1)
            elif name in CONTAINERS and any(x[0] == name for x in stack):
                while stack.pop()[0] != name:
                    pass
            heading = heading and name not in HEADINGS
            continue
        if name == "a":
            links += 1
        heading = name in HEADINGS or (heading and name not in BLOCKS)
        if name in CONTAINERS and name not in VOID and not m[4].rstrip().endswith("/"):
            if name in ("p", "li") and stack and stack[-1][0] == name:
                stack.pop()  # an end tag was left out
            inside, outside = stack[-1][1:] if stack else (False, False)
            outside = outside or is_outside(name, m[4], inside)
            stack.append((name, inside or name in ARTICLE, outside))
    parts.append(html[at:])
    close()
    return out


def decide(found: list[Block], long: int = 140, stop_density: float = 0.15, link_density: float = 0.4) -> None:
    """Label every block: first by its own features, then undecided ones by their nearest decided neighbours."""
    for b in found:
        words = b.text.lower().split()
        if b.outside:
            b.good = False
        elif b.inside:
            b.good = True
        elif b.linked > link_density * len(b.text):
            b.good = False
        elif len(b.text) >= long and sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= stop_density * len(words):
            b.good = True
    first = [b.good for b in found]
    following, after = [], None
    for i in reversed(range(len(found))):
        following.append(after)
        after = i if first[i] is not None else after
    before = None
    for i, b in enumerate(found):
        after = following.pop()
        if b.good is not None:
            before = i
        else:
            near = [j for j in (before, after) if j is not None]
            least = min((abs(j - i) for j in near), default=0)
            labels = {first[j] for j in near if abs(j - i) == least}
            # Between a good and a bad neighbour a heading belongs to what follows it, other text to what precedes it.
            b.good = labels.pop() if len(labels) == 1 else first[after if b.heading else before] if labels else True


def main_text(html: str | None) -> str:
    """The article's blocks, one on each line."""
    found = blocks(html or "")
    decide(found)
    return "\n".join(b.text for b in found if b.good)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(h) for h in batch.column(2).to_pylist()]
            columns = [batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(texts, "page_id long, url string, text string, n_chars long")
