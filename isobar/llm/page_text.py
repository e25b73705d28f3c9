"""Extract the main text of web pages with a conditional random field.

A page is cut into leaf blocks, runs of text between block-level tags.  Each
block is described by the tags and class names around it and by its text; a
linear-chain CRF with two labels, main text and other, weighs these together
with how labels follow each other, and Viterbi decoding picks the best
labelling of the whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from random import Random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from isobar.llm.columns import with_values

FORMULA = frozenset(
    "math annotation annotation-xml maction menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo mover mpadded mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
INLINE = FORMULA | frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset(
    "script style head title noscript template svg annotation annotation-xml mphantom iframe object select textarea button".split()
)
IN_HEAD = frozenset("html head base basefont bgsound link meta title noframes noscript script style template".split())
#: Tags whose end may be left out: a start tag ends the last open one of these, if no list or table opened since.
ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
    "thead": ("thead", "tbody", "tfoot"), "tbody": ("thead", "tbody", "tfoot"), "tfoot": ("thead", "tbody", "tfoot"),
}
WITHIN = frozenset("ul ol menu dl table".split())
SPACE = re.compile(r"\s+")
NAME_PART = re.compile(r"[a-z]+")


Block = tuple[str, tuple[str, frozenset[str]], int]


class Blocks(HTMLParser):
    """Collects ``(text, surroundings, linked characters)`` of every leaf block with text.

    The surroundings are the tag that holds the block, and all different tags and names around it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.tags, self.names = Counter(), Counter()
        self.blocks: list[str] = [""]
        self.known: frozenset[str] | None = frozenset()
        self.parts: list[str] = []
        self.around: tuple[str, frozenset[str]] | None = None
        self.unseen = self.links = self.linked = 0

    def flush(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.found.append((text, self.around, self.linked))
        self.parts, self.linked = [], 0

    def _end_head(self) -> None:
        """What may not stand in a head ends it, since its end tag and the body's start tag may be left out."""
        if self.open and self.open[-1][0] == "head":
            self._close_until(("head",))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag not in INLINE:
            self.flush()
            if tag in ("body", "main", "article", "nav", "div", "p"):
                self._close_until(("head",))
            if any(name == "p" for name, _ in self.open[-3:]):
                self._close_until(("p",))
            if tag in ENDS:
                self._close_until(ENDS[tag], WITHIN)
        elif tag == "br":
            self.parts.append(" ")
        elif self.parts and (tag == "mtd" or self.open and self.open[-1][0] == "mfrac"):
            self.parts.append(" ")  # cells, and the two numbers of a fraction, don't run together
        if tag in VOID:
            return
        named = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role")).lower()
        self.open.append((tag, tuple(NAME_PART.findall(named))))
        self._count(self.open[-1], 1)

    def _count(self, opened: tuple[str, tuple[str, ...]], step: int) -> None:
        """Keep up what is open, one step up or down, without going through all of it."""
        tag, names = opened
        self.tags[tag] += step
        self.unseen += step * (tag in UNSEEN)
        self.links += step * (tag == "a")
        if tag in INLINE:
            return
        if step > 0:
            self.blocks.append(f"<{tag}>")
        else:
            self.blocks.pop()
        for name in (f"<{tag}>", *names):
            self.names[name] += step
            if self.names[name] == (step > 0):
                self.known = None
                if step < 0:
                    del self.names[name]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        self._close_until((tag,))

    def _close_until(self, tags: tuple[str, ...], within: frozenset[str] = frozenset()) -> None:
        """Close the innermost of ``tags`` and all in it; nothing if none is open, or one of ``within`` comes first."""
        if not any(self.tags[tag] for tag in tags):
            return
        at = len(self.open) - 1
        while self.open[at][0] not in tags:
            if self.open[at][0] in within:
                return
            at -= 1
        while len(self.open) > at:
            self._count(self.open.pop(), -1)

    def handle_data(self, data: str) -> None:
        if self.unseen and not data.isspace():
            self._end_head()
        if self.unseen:
            return
        if not self.parts or not self.around:
            if self.known is None:
                self.known = frozenset(self.names)
            self.around = self.blocks[-1], self.known
        self.parts.append(data)
        if self.links:
            self.linked += len(data)


def leaf_blocks(html: str) -> list[Block]:
    """Blocks of a page in order; broken and cut-off markup gives what there is."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.found


def features(block: Block) -> list[str]:
    """What the model knows about a block."""
    text, (holder, around), linked = block
    words = text.count(" ") + 1
    return [
        "any",
        *{f"in {x}" for x in around},
        f"at {holder}",
        f"words {min(words, 64).bit_length()}",
        f"links {4 * linked // max(1, len(text))}",
        "sentence" if text[-1] in ".!?\"”»" else "no sentence",
        *(["sign"] if text[0] in "©®™" else []),
    ]


class PageModel:
    """Weights of features and of neighbouring labels; label 1 is main text."""

    def __init__(self, numbers: dict[str, int], weights: np.ndarray):
        self.numbers = numbers
        self.emit = weights[: 2 * len(numbers)].reshape(-1, 2)
        self.follow = weights[2 * len(numbers) :].reshape(2, 2)
        difference = (self.emit[:, 1] - self.emit[:, 0]).tolist()
        self.lean = {name: difference[i] for name, i in numbers.items()}

    def labels(self, blocks: list) -> list[int]:
        """Viterbi decoding: the most probable labels of all blocks together."""
        (f00, f01), (f10, f11) = self.follow.tolist()
        back, other, main = [], 0.0, 0.0
        for i, block in enumerate(blocks):
            if i:
                to_other = int(main + f10 > other + f00)
                to_main = int(main + f11 > other + f01)
                back.append((to_other, to_main))
                other, main = max(other + f00, main + f10), max(other + f01, main + f11)
            main += sum(self.lean.get(name, 0.0) for name in features(block))
        label = int(main > other)
        found = [label] if blocks else []
        for step in reversed(back):
            label = step[label]
            found.append(label)
        return found[::-1]

    def main_text(self, html: str | None) -> str:
        """Main blocks in page order, an empty line between them."""
        blocks = leaf_blocks(html or "")
        return "\n\n".join(b[0] for b, label in zip(blocks, self.labels(blocks), strict=True) if label)


def train(pages: list[list[tuple[tuple, int]]], rounds: int = 60, penalty: float = 0.002) -> PageModel:
    """Maximise the likelihood of labelled pages, each a list of (block, label)."""
    numbers: dict[str, int] = {}
    coded = [
        ([[numbers.setdefault(f, len(numbers)) for f in features(block)] for block, _ in page], [y for _, y in page])
        for page in pages
        if page
    ]
    n = 2 * len(numbers)
    weights, scale = np.zeros(n + 4), np.zeros(n + 4)
    for at in range(rounds):
        slope = penalty * weights
        emit, follow = weights[:n].reshape(-1, 2), weights[n:].reshape(2, 2)
        for blocks, labels in coded:
            local = np.array([emit[b].sum(0) for b in blocks])
            ahead, behind = np.zeros_like(local), np.zeros_like(local)
            ahead[0] = local[0]
            for i in range(1, len(local)):
                ahead[i] = local[i] + np.logaddexp(*(ahead[i - 1][:, None] + follow))
            for i in range(len(local) - 2, -1, -1):
                behind[i] = np.logaddexp(*(follow + local[i + 1] + behind[i + 1]).T)
            total = np.logaddexp(*ahead[-1])
            share = np.exp(ahead + behind - total)
            share[np.arange(len(labels)), labels] -= 1
            for b, s in zip(blocks, share / len(coded), strict=True):
                np.add.at(slope[:n].reshape(-1, 2), b, s)
            for i in range(1, len(local)):
                pair = np.exp(ahead[i - 1][:, None] + follow + local[i] + behind[i] - total)
                pair[labels[i - 1], labels[i]] -= 1
                slope[n:] += pair.ravel() / len(coded)
        scale = 0.9 * scale + 0.1 * slope**2
        weights -= 0.3 / (1 + at / 20) * slope / (np.sqrt(scale) + 1e-4)
    return PageModel(numbers, weights)


MARK = "\ue000"


def training_pages(count: int = 60, seed: int = 5) -> list[list[tuple[tuple, int]]]:
    """Labelled pages made up for training, in common layouts.

    Their words are random letters.  Main blocks start with a mark, which becomes
    the label and is removed.
    """
    random = Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join(
            "".join(random.choices("etaoinshrdlu", k=random.randint(2, 9))) for _ in range(random.randint(least, most))
        )

    def sentence(least: int = 2, most: int = 60) -> str:
        return words(least, most).capitalize() + random.choice("....!?")

    def links(tag: str = "li") -> str:
        return "".join(f'<{tag}><a href="/x">{words(1, 2)}</a></{tag}>' for _ in range(random.randint(3, 8)))

    def named(*names: str) -> str:
        return f'{random.choice(("class", "id"))}="{random.choice(names)}"'

    def article() -> str:
        parts = [f"<h1>{MARK}{words(2, 12)}{random.choice(('', '.'))}</h1>"]
        for _ in range(random.randint(1, 9)):
            kind = random.random()
            if kind < 0.7:
                parts.append(f"<p>{MARK}{random.choice(('', '<b>', '<i>'))}{sentence(1, 120)}{random.choice(('</p>', '</p>', '<br>'))}")
            elif kind < 0.78:
                parts.append(f"<h2>{MARK}{words(1, 6)}</h2>")
            elif kind < 0.86:
                parts.append("<ul>" + "".join(f"<li>{MARK}{words(2, 20)}</li>" for _ in range(3)) + "</ul>")
            elif kind < 0.9:
                parts.append(f"<blockquote>{MARK}{sentence()}</blockquote>")
            elif kind < 0.93:
                parts.append(f"<table><tr><td>{MARK}{words(1, 4)}</td><td>{MARK}{words(1, 4)}</td></tr></table>")
            elif kind < 0.97:
                parts.append(f'<div {named("ad", "advert", "promo", "sponsored", "newsletter", "related", "share")}>{sentence(3, 20)}</div>')
            else:
                parts.append(f'<p>{MARK}{words(4, 30)} <a href="/y">{words(1, 4)}</a> {sentence(2, 20)}</p>')
        return "".join(parts)

    def comments() -> str:
        each = "".join(f'<div class="comment"><p>{sentence()}</p></div>' for _ in range(random.randint(1, 5)))
        return f'<{(tag := random.choice(("section", "div")))} {named("comments", "comment-list", "responses")}><h3>{words(1, 3)}</h3>{each}</{tag}>'

    def page() -> str:
        def maybe(share: float, html: str) -> str:
            return html if random.random() < share else ""

        body = [
            maybe(0.3, f'<div {named("cookie-notice", "notice", "banner", "alert", "consent")}><p>{sentence(5, 25)}</p></div>'),
            maybe(0.5, f'<header {named("header", "top", "masthead")}><a href="/">{words(1, 3)}</a><p>{words(2, 8)}</p></header>'),
            random.choice((f"<nav><ul>{links()}</ul></nav>", f'<div {named("menu", "nav", "navigation", "breadcrumb")}>{links("span")}</div>')),
            maybe(0.6, f'<div {named("ad", "ads", "advert", "banner", "sponsor")}>{sentence(2, 25)}</div>'),
            maybe(0.3, f'<aside {named("sidebar", "side", "widget")}><h3>{words(1, 3)}</h3><p>{sentence(3, 30)}</p><ul>{links()}</ul></aside>'),
        ]
        start, end = random.choice(
            (
                ("<article>", "</article>"),
                ("<main><article>", "</article></main>"),
                (f'<div {named("content", "main", "post", "article", "entry", "story")}>', "</div>"),
                ('<main id="content">', "</main>"),
            )
        )
        inside = maybe(0.2, comments())
        body += [
            start + article() + inside + end,
            maybe(0.3, comments()),
            maybe(0.3, f'<div {named("sidebar", "related", "widget")}><h3>{words(1, 3)}</h3><ul>{links()}</ul><p>{sentence(3, 20)}</p></div>'),
            maybe(0.3, f'<form action="/s"><label>{words(1, 4)}</label><input name="q"><p>{sentence(2, 12)}</p></form>'),
            random.choice(
                (
                    f"<footer>&copy; {words(1, 3)} &middot; {sentence(2, 15)}</footer>",
                    f'<div {named("footer", "bottom", "copyright", "legal")}><p>© {words(2, 10)}</p>{links("span")}</div>',
                )
            ),
        ]
        return "<html><head><title>x</title></head><body>" + "".join(body) + "</body></html>"

    labelled = []
    for _ in range(count):
        blocks = leaf_blocks(page())
        labelled.append([((text.replace(MARK, ""), *rest), int(MARK in text)) for text, *rest in blocks if text != MARK])
    return labelled


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    return train(training_pages())


def extracted(pages: DataFrame, model: PageModel | None = None, name: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole ``html`` (null, empty or without main text: empty)."""
    chosen = model or default_model()
    return with_values(pages, "html", name, T.StringType(), lambda: lambda rows: [chosen.main_text(h) for h in rows])
