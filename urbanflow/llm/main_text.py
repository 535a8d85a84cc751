"""Main text of web pages by a linear-chain conditional random field over DOM leaf blocks.

A page is cut into blocks at block-level elements.  Each block is described by
the tags, classes and ids of its ancestors and by its text; the field decides for
the whole sequence at once which blocks are main text (Viterbi).

Labelled pages come from authors who marked their parts: text inside ``article``
or ``main`` is main text, unless it lies in navigation, a form or comments.  Each
labelled page is also used under other layouts, with its containers renamed to
common class names and with sidebars, notices and comments put in, so that the
field does not depend on one element.

White space within a block becomes one space, and kept blocks are joined by one.
A null or empty page, and one without main text, gives an empty text.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most pages that the field is trained on.
MAX_LABELLED = 250
_MARKED = r"(?i)<(article|main)[\s>]"
BITS = 13

_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby s samp small "
                    "span strike strong sub sup time tt u var wbr img".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = frozenset("script style template noscript title svg iframe object textarea select button head".split())

Block = tuple[str, tuple[str, ...], float]


class _Blocks(HTMLParser):
    """Collects (text, names of ancestors, share of characters in links)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            names = tuple(n for _, own in self.open for n in own)
            self.blocks.append((text, names, self.linked / len(text)))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag not in _INLINE:
            self.end_block()
        if tag == "body":
            self.open = [x for x in self.open if x[0] != "head"]
        if tag in ("p", "li", "tr", "td", "dt", "dd", "option") and any(t == tag for t, _ in self.open[-4:]):
            self.handle_endtag(tag)
        if tag not in _VOID:
            words = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().replace("-", " ").replace("_", " ").split()
            self.open.append((tag, (f"<{tag}>", *words) if tag not in _INLINE else ()))

    def handle_startendtag(self, tag, attrs):
        if tag not in _INLINE:
            self.end_block()

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self.end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return
            if tag in _INLINE and self.open[k][0] not in _INLINE:
                return

    def handle_data(self, data):
        if not any(t in _HIDDEN for t, _ in self.open):
            self.parts.append(data)
            if any(t == "a" for t, _ in self.open):
                self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def _hash(name: str) -> int:
    return zlib.crc32(name.encode()) & ((1 << BITS) - 1)


def block_features(blocks: list[Block]) -> list[np.ndarray]:
    """Hashed names of each block: its ancestors, its element, and the shape of its text."""
    rows = []
    for k, (text, names, linked) in enumerate(blocks):
        found = {f"in {n}" for n in names}
        found.add(f"element {next((n for n in reversed(names) if n[0] == '<'), '')}")
        found.add(f"length {min(len(text), 2000).bit_length()}")
        found.add(f"links {round(4 * min(linked, 1))}")
        found.add(f"sentence {text[-1] in '.!?…'}")
        found.add(f"first {k == 0} last {k == len(blocks) - 1}")
        if "©" in text:
            found.add("copyright")
        rows.append(np.array(sorted({_hash(n) for n in found})))
    return rows


def viterbi(emit: np.ndarray, move: np.ndarray) -> list[int]:
    """Best labels given scores per block and label, and between neighbouring labels."""
    best, back = emit[0], []
    for row in emit[1:]:
        through = best[:, None] + move
        back.append(through.argmax(0))
        best = through.max(0) + row
    labels = [int(best.argmax())]
    for step in reversed(back):
        labels.append(int(step[labels[-1]]))
    return labels[::-1]


def marginals(emit: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each label per block, and summed ones of each pair of neighbours."""
    n = len(emit)
    ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
    ahead[0] = emit[0]
    for i in range(1, n):
        ahead[i] = emit[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + move, 0)
        behind[n - 1 - i] = np.logaddexp.reduce(move + emit[n - i] + behind[n - i], 1)
    total = np.logaddexp.reduce(ahead[-1])
    pairs = np.zeros((2, 2))
    for i in range(1, n):
        pairs += np.exp(ahead[i - 1][:, None] + move + emit[i] + behind[i] - total)
    return np.exp(ahead + behind - total), pairs


def train(pages: list[tuple[list[np.ndarray], list[int]]], epochs: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Block and neighbour weights that maximise the likelihood of the labels, by stochastic gradient."""
    rng, weights, move = random.Random(3), np.zeros((1 << BITS, 2)), np.zeros((2, 2))
    pages = [p for p in pages if p[0]]
    for epoch in range(epochs):
        rng.shuffle(pages)
        rate = 0.3 / (1 + epoch)
        for rows, labels in pages:
            emit = np.array([weights[r].sum(0) for r in rows])
            each, pairs = marginals(emit, move)
            gap = np.eye(2)[labels] - each
            for r, g in zip(rows, gap):
                weights[r] += rate * g
            seen = np.zeros((2, 2))
            np.add.at(seen, (labels[:-1], labels[1:]), 1)
            move += 0.1 * rate * (seen - pairs)
            weights *= 1 - 1e-5
    return weights, move


_OUTSIDE = ("<nav>", "<aside>", "<form>", "<footer>", "comments", "comment", "ad", "advert", "share", "related", "sidebar", "newsletter")
_NAMES = {
    "<article>": ("content", "post", "entry", "story", "text", "body"), "<main>": ("content", "main", "page"),
    "<nav>": ("menu", "navigation", "nav", "breadcrumb", "navbar"), "<footer>": ("footer", "bottom", "copyright", "legal"),
    "<h1>": ("<h1>", "<h2>", "<h3>"),
    "<header>": ("header", "top", "masthead", "banner"), "ad": ("advert", "ads", "sponsored", "promo", "banner", "advertisement"),
}
_INSERTS = (
    ("<aside>", "sidebar"), ("<aside>",), ("<div>", "sidebar", "widget"), ("<div>", "cookie", "notice"), ("<div>", "notice", "alert"),
    ("<div>", "consent", "banner"), ("<form>", "<div>"), ("<form>", "newsletter", "subscribe"), ("<div>", "related"), ("<div>", "share", "social"),
    ("<section>", "comments"), ("<section>", "comments", "<div>", "comment"), ("<div>", "comments", "comment"), ("<header>",),
)
_ELEMENTS = ((), ("<p>",), ("<p>",), ("<h2>",), ("<h3>",), ("<ul>", "<li>"))


def marked_labels(blocks: list[Block]) -> list[int] | None:
    """1 for main text and 0 for the rest, or None if the author did not mark the main text."""
    labels = [int(("<article>" in names or "<main>" in names) and not any(n in _OUTSIDE for n in names)) for _, names, _ in blocks]
    return labels if any(labels) else None


def other_layout(blocks: list[Block], labels: list[int], rng: random.Random) -> tuple[list[Block], list[int]]:
    """The same labelled page with containers renamed and with more side matter."""
    chosen = {old: rng.choice(new) for old, new in _NAMES.items()} | {n: n for _, names, _ in blocks for n in names if n not in _NAMES}
    out = []
    for (text, names, linked), label in zip(blocks, labels):
        renamed = [x for n in names for x in ((chosen[n],) if n not in _NAMES or chosen[n][0] == "<" or n[0] != "<" else ("<div>", chosen[n]))]
        out.append(((text, tuple(renamed), linked), label))
    inside = next((tuple(b[1]) for b, label in out if label), ())[:-1]
    for _ in range(rng.randint(0, 4)):
        at, names = rng.randint(0, len(out)), rng.choice(_INSERTS)
        around = inside if "comments" in names or 0 < at < len(out) and out[at - 1][1] and out[at][1] else ("<html>", "<body>")
        for _ in range(rng.randint(1, 3)):
            text = rng.choice(blocks)[0]
            out.insert(at, ((text, (*around, *names, *rng.choice(_ELEMENTS)), rng.choice((0.0, 0.0, 0.5, 1.0))), 0))
    return [b for b, _ in out], [label for _, label in out]


def fit_pages(pages: list[str], layouts: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A field trained on the pages whose authors marked the main text."""
    rng, rows = random.Random(11), []
    for html in pages:
        blocks = page_blocks(html)
        labels = marked_labels(blocks)
        if labels:
            rows.append((block_features(blocks), labels))
            for _ in range(layouts):
                changed, same = other_layout(blocks, labels, rng)
                rows.append((block_features(changed), same))
    return train(rows)


def main_text(html: str | None, field: tuple[np.ndarray, np.ndarray]) -> str:
    blocks = page_blocks(html)
    if not blocks:
        return ""
    weights, move = field
    labels = viterbi(np.array([weights[r].sum(0) for r in block_features(blocks)]), move)
    return " ".join(text for (text, _, _), label in zip(blocks, labels) if label)


def extract_main_text(pages: DataFrame, page_id: str = "page_id", html: str = "html", url: str = "url",
                      max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page; trained on a bounded sample of the marked pages.

    Repeated rows each get their text.  Pages that hold something, but none of them
    a marked main text, raise an error, as there is nothing to learn from.
    """
    marked = pages.where(F.col(html).rlike(_MARKED))
    ids = marked.select(page_id).orderBy(F.xxhash64(page_id), page_id).limit(max_labelled)
    some = marked.join(F.broadcast(ids.distinct()), page_id, "left_semi").select(F.xxhash64(page_id).alias("k"), html)
    learned = fit_pages([r[html] for r in sorted(some.collect())])
    if not learned[0].any() and not pages.where(F.trim(html) != "").isEmpty():
        raise ValueError("no page marks its main text with an article or main element")
    field = pages.sparkSession.sparkContext.broadcast(learned)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py(), field.value) for x in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    return pages.select(F.col(page_id).cast("bigint"), url, html).mapInArrow(extract, "page_id bigint, url string, text string")
