"""Main text of web pages: a conditional random field over the page's blocks."""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.common import read, str_values
from tremor.llm.page_layouts import example_pages

# Elements that flow within a block; any other element parts blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ATTRIBUTES = r"""(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""  # a quoted value may hold a >
# Elements whose content is no text of the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|template|noscript|title|textarea|select|button|svg|iframe)\b{_ATTRIBUTES}(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    rf"|<(/?)([a-zA-Z][^\s>/]*)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_SELF_CLOSING = {"p": ("p",), "li": ("li",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr"), "option": ("option",)}


class Element:
    """An open element: its tag, the names that it adds to those of the elements around
    it, and the next one of these.  Blocks share it, however deep it lies."""

    __slots__ = ("tag", "names", "parent")

    def __init__(self, tag: str, names: list[str], parent: "Element | None"):
        self.tag, self.names, self.parent = tag, names, parent


class Block(NamedTuple):
    """A leaf block: its text, the element it lies in, and its share of linked characters."""

    text: str
    place: Element | None
    linked: float


@lru_cache(maxsize=4096)
def _element(tag: str, attributes: str) -> tuple[str, ...]:
    """The tag and the words of its class, id and role."""
    names = " ".join("".join(m) for m in _NAMES.findall(attributes))
    return (tag, *dict.fromkeys(f".{w}" for w in _WORD.findall(names.lower())))


def blocks(page: str) -> list[Block]:
    """The page's leaf blocks in order, text decoded and white space folded.
    Missing and stray end tags are tolerated, as is a page that breaks off.  Time and
    memory grow with the page's length, not with the depth of its elements."""
    found: list[Block] = []
    stack: list[Element] = []
    tags: Counter[str] = Counter()  # open elements by tag
    names: set[str] = set()  # all that the open elements are called
    text: list[str] = []
    at = linked = 0
    in_link = False

    def close() -> None:
        nonlocal linked
        own = " ".join(html.unescape("".join(text)).split())
        if own:
            found.append(Block(own, stack[-1] if stack else None, min(1.0, linked / len(own))))
        text.clear()
        linked = 0

    def leave() -> str:
        element = stack.pop()
        tags[element.tag] -= 1
        names.difference_update(element.names)
        return element.tag

    for token in _TOKEN.finditer(page):
        piece = page[at : token.start()]
        text.append(piece)
        linked += len(piece) * in_link
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not token[2]
            elif tag == "br":
                text.append(" ")
            continue
        close()
        if token[2]:
            if tags[tag]:
                while leave() != tag:
                    pass
        elif tag not in VOID:
            while stack and stack[-1].tag in _SELF_CLOSING.get(tag, ()):
                leave()
            added = [name for name in _element(tag, token[4]) if name not in names]
            names.update(added)
            tags[tag] += 1
            stack.append(Element(tag, added, stack[-1] if stack else None))
    text.append(page[at:])
    close()
    return found


def look(block: Block) -> list[str]:
    """What a block looks like by itself: its own element and its text."""
    size = len(block.text).bit_length()
    return [
        "bias",
        f"own {block.place.tag if block.place else ''}",
        f"size {min(size, 10)}",
        f"links {round(4 * block.linked)}",
        f"stop {block.text[-1] in '.!?'}",
    ]


def features(block: Block) -> list[str]:
    """A block's look and the names of everything around it."""
    found, place = look(block), block.place
    while place:
        found += place.names
        place = place.parent
    return found


class ExtractionModel(NamedTuple):
    """Weights of the features for `article`, and of its transitions."""

    weights: dict[str, float]
    moves: list[list[float]]  # from (0 other, 1 article) to

    def scores(self, page: list[Block]) -> list[float]:
        """The weight of every block's features, those of an element added up once."""
        weigh = lambda names: sum(self.weights.get(f, 0.0) for f in names)
        around: dict[Element | None, float] = {None: 0.0}
        out = []
        for block in page:
            new, place = [], block.place
            while place not in around:
                new.append(place)
                place = place.parent
            for element in reversed(new):
                around[element] = around[element.parent] + weigh(element.names)
            out.append(around[block.place] + weigh(look(block)))
        return out

    def article(self, page: list[Block]) -> list[bool]:
        """The most probable labelling (Viterbi)."""
        other, article, back = 0.0, 0.0, []
        for i, score in enumerate(self.scores(page)):
            (a, b), (c, d) = self.moves if i else ([0.0, 0.0], [0.0, 0.0])
            back.append((article + c > other + a, article + d > other + b))
            other, article = max(other + a, article + c), max(other + b, article + d) + score
        label, out = article > other, []
        for step in reversed(back):
            out.append(label)
            label = step[label]
        return out[::-1]


def _add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def fit(pages: list[tuple[str, set[str]]], epochs: int = 6, rate: float = 0.2, decay: float = 1e-4) -> ExtractionModel:
    """Maximise the labels' likelihood over whole pages by gradient ascent, with
    expectations from the forward-backward recursion."""
    model = ExtractionModel({}, [[0.0, 0.0], [0.0, 0.0]])
    weights, moves = model.weights, model.moves
    known = [(own, [int(b.text in article) for b in own]) for own, article in ((blocks(p), a) for p, a in pages)]
    rng = random.Random(0)
    for epoch in range(epochs):
        rng.shuffle(known)
        step = rate / (1 + epoch)
        for page, labels in known:
            score = [(0.0, s) for s in model.scores(page)]
            n = len(page)
            ahead = [score[0]] if n else []
            for i in range(1, n):
                ahead.append(tuple(_add(ahead[-1][0] + moves[0][y], ahead[-1][1] + moves[1][y]) + score[i][y] for y in (0, 1)))
            behind = [(0.0, 0.0)] * n
            for i in range(n - 2, -1, -1):
                behind[i] = tuple(_add(*(moves[y][z] + score[i + 1][z] + behind[i + 1][z] for z in (0, 1))) for y in (0, 1))
            total = _add(*ahead[-1]) if n else 0.0
            change = [[0.0, 0.0], [0.0, 0.0]]
            for i in range(n):
                if i:
                    change[labels[i - 1]][labels[i]] += 1
                    for y in (0, 1):
                        for z in (0, 1):
                            change[y][z] -= math.exp(ahead[i - 1][y] + moves[y][z] + score[i][z] + behind[i][z] - total)
                error = labels[i] - math.exp(ahead[i][1] + behind[i][1] - total)
                for f in features(page[i]):
                    weights[f] = weights.get(f, 0.0) * (1 - decay) + step * error
            for y in (0, 1):
                for z in (0, 1):
                    moves[y][z] += step * change[y][z]
    return model


def main_text(page: Column, model: ExtractionModel) -> Column:
    """The article of each page, its blocks parted by an empty line; empty if
    there is none.  Null and empty pages give an empty text."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(pages), 256):
            for own in map(blocks, str_values(pages.slice(at, 256))):
                out.append("\n\n".join(b.text for b, kept in zip(own, model.article(own)) if kept))
        return pa.array(out, pa.string())

    return extract(page)


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    text = main_text(F.col("html"), fit(example_pages(600)))
    found = read(spark, data_dir, "pages").select("page_id", "url", text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
