"""The main text of web pages, from flat text blocks and a decision tree.

A page is read as a flat list of text blocks, cut wherever a block-level
element begins or ends. Each block is described by its number of words and the
share of them inside links, by the same of the blocks before and after it, and
by how surely the parts around it are beside the article, as far as their tags
and names tell. Parts that wrap the article tell nothing. A decision tree, trained on a small table of
labelled blocks, tells the article's blocks from the rest.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.frames import add_columns, read

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SILENT = frozenset("script style template noscript head title iframe object svg math canvas audio video select textarea button".split())
_ASIDE = frozenset("nav footer aside form menu dialog".split())
# Class and id words of parts beside the article, by how sure a sign they are. Words that name a page's state or
# topic (has-sidebar, comments-open, tag-social) do not count, nor does an article's own header, which has its title.
_STATE = "enabled|disabled|open|closed|on|off|fixed|sticky|visible|hidden|top"
_NAMES = r"(?<![^-_\s])(?<!has[-_])(?<!no[-_])(?<!with[-_])(?<!without[-_])(?<!tag[-_])(?<!category[-_])(?<!type[-_])(?<!format[-_])({})(?![^-_\s])(?![-_](" + _STATE + r")(?![^-_\s]))"
_SURE_NAMES = re.compile(
    _NAMES.format(
        r"ads?|ad-?(box|slot|unit|wrapper)|adsbygoogle|advert\w*|alerts?|banner|breadcrumbs?|comments?(area|form|list|section)?|consent|cookie\w*|"
        r"disclaimer|disqus|footer|gdpr|login|masthead|modal|nav\w*|newsletter|notices?|notifications?|popup|replies|reply|respond|side-?bar|signup|sponsor\w*|subscribe"
    ),
    re.IGNORECASE,
)
_LIKELY_NAMES = re.compile(
    _NAMES.format(
        r"(?<!article[-_])(?<!entry[-_])(?<!post[-_])(?<!story[-_])header|menu|pagination|promo\w*|recommend\w*|related|search|share|sharing|social|tags|teaser|toolbar|widget"
    ),
    re.IGNORECASE,
)
_CAPITAL = re.compile(r"(?<=[a-z])(?=[A-Z])")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
_ARTICLE = frozenset(("article", "main"))

PLAIN, INSIDE_ARTICLE, LIKELY_ASIDE, ASIDE = 0, 1, 2, 3


@dataclass
class Part:
    """An element whose tag, role or name marks it as beside the article."""

    kind: int
    may_wrap: bool  # a form or a likely name may enclose the whole page
    wraps: bool = False
    words: int = 0  # outside links


@dataclass
class Block:
    """One run of text between block-level tags."""

    text: str
    words: int
    linked: int
    part: int


class _BlockReader(HTMLParser):
    """Splits a page into blocks; unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._blocks: list[tuple[Block, tuple[Part, ...]]] = []
        self._open: list[tuple[str, bool, tuple[Part, ...], bool]] = []  # tag, whether in an article, marked parts, whether its text is silent
        self._text: list[str] = []
        self._linked = 0
        self._links = 0
        self._hidden = False  # the current paragraph, which may lack an end tag

    def _place(self) -> tuple[bool, tuple[Part, ...], bool]:
        return self._open[-1][1:] if self._open else (False, (), False)

    def end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            inside, parts, _ = self._place()
            block = Block(text, len(text.split()), self._linked, INSIDE_ARTICLE if inside else PLAIN)
            self._blocks.append((block, parts))
            for part in parts:
                part.words += max(block.words - block.linked, 0)
        self._text, self._linked, self._hidden = [], 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._links += 1
        if tag == "br":
            self._text.append(" ")
        if tag in _INLINE:
            return
        self.end_block()
        self._links = 0
        hidden = any(name == "hidden" or name == "style" and _NOT_SHOWN.search(value or "") for name, value in attrs)
        if tag in _VOID or tag in ("p", "html", "body"):
            self._hidden = hidden and tag == "p"
            return
        inside, parts, silent = self._place()
        names = _CAPITAL.sub("-", " ".join(value or "" for name, value in attrs if name in ("class", "id")))
        role = next((value for name, value in attrs if name == "role"), None)
        if tag in _ASIDE or tag == "header" and not inside or role in _ASIDE_ROLES or _SURE_NAMES.search(names):
            parts = (*parts, Part(ASIDE, may_wrap=tag == "form"))
        elif _LIKELY_NAMES.search(names):
            parts = (*parts, Part(LIKELY_ASIDE, may_wrap=True))
        elif tag in _ARTICLE:
            inside = True
            for part in parts:
                part.wraps = True
        self._open.append((tag, inside, parts, silent or hidden or tag in _SILENT))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._links = max(0, self._links - 1)
        if tag in _INLINE:
            return
        self.end_block()
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                del self._open[at:]
                break

    def handle_data(self, data: str) -> None:
        if not self._hidden and not self._place()[2]:
            self._text.append(data)
            if self._links:
                self._linked += len(data.split())

    def blocks(self) -> list[Block]:
        """All blocks with the surest mark of the parts around them; parts that wrap the article or most of the page's text do not count."""
        total = sum(max(block.words - block.linked, 0) for block, _ in self._blocks)
        for block, parts in self._blocks:
            marks = [part.kind for part in parts if not part.wraps and not (part.may_wrap and 2 * part.words > total)]
            block.part = max(marks, default=block.part)
        return [block for block, _ in self._blocks]


def text_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order; text in scripts, styles, comments and hidden parts is none."""
    reader = _BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks()


def features(blocks: list[Block]) -> np.ndarray:
    """Per block: enclosing part, then words and link density of the block, the one before and the one after."""
    words = np.array([0, *(b.words for b in blocks), 0], float)
    density = np.array([0, *(b.linked for b in blocks), 0]) / np.maximum(words, 1)
    part = np.array([b.part for b in blocks], float)
    return np.column_stack([part, words[1:-1], density[1:-1], words[:-2], density[:-2], words[2:], density[2:]])


# Labelled blocks: enclosing part (0 none, 1 article, 2 likely beside it, 3 surely); words and link density of the block, of the block
# before and of the block after; 1 if the block belongs to the article.
LABELLED_BLOCKS = np.array(
    [
        (1, 8, 0.0, 12, 0.0, 45, 0.0, 1), (1, 60, 0.0, 8, 0.0, 38, 0.0, 1), (1, 2, 0.0, 60, 0.0, 90, 0.0, 1),
        (1, 120, 0.05, 2, 0.0, 1, 0.0, 1), (1, 1, 0.0, 120, 0.0, 9, 0.0, 1), (1, 5, 0.0, 1, 1.0, 30, 0.0, 1),
        (1, 25, 0.3, 40, 0.0, 30, 0.1, 1), (1, 14, 0.0, 30, 0.0, 7, 0.0, 1), (1, 6, 0.0, 80, 0.0, 0, 0.0, 1),
        (1, 3, 1.0, 2, 1.0, 3, 1.0, 0), (1, 4, 1.0, 50, 0.0, 4, 1.0, 0), (1, 2, 1.0, 4, 1.0, 10, 0.0, 0),
        (1, 6, 0.9, 70, 0.0, 5, 1.0, 0), (1, 9, 1.0, 3, 1.0, 0, 0.0, 0),
        (1, 6, 1.0, 0, 0.0, 40, 0.0, 1), (1, 11, 1.0, 40, 0.0, 30, 0.0, 1), (1, 4, 1.0, 12, 0.0, 60, 0.0, 1), (1, 8, 1.0, 70, 0.0, 0, 0.0, 1),
        (1, 4, 1.0, 0, 0.0, 4, 0.0, 1), (1, 5, 1.0, 0, 0.0, 12, 0.0, 1), (1, 7, 1.0, 9, 0.0, 6, 0.0, 1),
        (3, 1, 1.0, 0, 0.0, 1, 1.0, 0), (3, 1, 1.0, 1, 1.0, 14, 0.0, 0), (3, 14, 0.0, 1, 1.0, 7, 0.0, 0),
        (3, 40, 0.0, 60, 0.0, 35, 0.0, 0), (3, 9, 0.1, 80, 0.0, 0, 0.0, 0), (3, 120, 0.0, 30, 0.0, 20, 0.0, 0),
        (3, 22, 0.0, 5, 0.0, 25, 0.0, 0), (3, 3, 0.0, 22, 0.0, 4, 0.5, 0), (3, 70, 0.0, 3, 0.0, 90, 0.0, 0),
        (2, 60, 0.0, 12, 0.0, 45, 0.0, 1), (2, 35, 0.05, 60, 0.0, 20, 0.0, 1), (2, 90, 0.0, 3, 1.0, 0, 0.0, 1), (2, 45, 0.1, 5, 0.0, 50, 0.0, 1),
        (2, 60, 0.0, 0, 0.0, 200, 0.0, 1), (2, 80, 0.0, 2, 1.0, 150, 0.0, 1), (2, 50, 0.0, 120, 0.0, 2, 1.0, 1), (2, 40, 0.0, 70, 0.0, 5, 1.0, 1),
        (2, 6, 0.0, 0, 0.0, 200, 0.0, 0), (2, 2, 1.0, 0, 0.0, 1, 0.0, 0), (2, 2, 1.0, 3, 0.0, 40, 0.0, 0), (2, 60, 1.0, 0, 0.0, 200, 0.0, 0),
        (2, 10, 0.0, 2, 1.0, 80, 0.0, 0), (2, 8, 0.0, 60, 0.0, 70, 0.0, 0), (2, 12, 0.0, 30, 0.0, 2, 1.0, 0), (2, 15, 0.0, 5, 0.0, 8, 0.0, 0),
        (2, 6, 0.0, 90, 0.0, 30, 0.0, 0), (2, 45, 0.9, 3, 1.0, 2, 1.0, 0), (2, 18, 0.0, 40, 0.0, 35, 0.0, 0), (2, 70, 0.8, 60, 0.0, 9, 0.0, 0),
        (0, 55, 0.0, 9, 0.0, 70, 0.0, 1), (0, 9, 0.0, 3, 1.0, 55, 0.0, 1), (0, 35, 0.1, 70, 0.0, 20, 0.0, 1),
        (0, 18, 0.0, 35, 0.0, 40, 0.0, 1), (0, 4, 0.0, 40, 0.0, 60, 0.0, 1), (0, 12, 0.0, 60, 0.0, 2, 1.0, 1),
        (0, 80, 0.0, 0, 0.0, 0, 0.0, 1), (0, 7, 0.0, 0, 0.0, 25, 0.0, 1), (0, 6, 0.0, 45, 0.0, 0, 0.0, 1),
        (0, 2, 1.0, 2, 1.0, 2, 1.0, 0), (0, 5, 1.0, 60, 0.0, 5, 1.0, 0), (0, 3, 0.7, 0, 0.0, 2, 1.0, 0),
        (0, 12, 0.8, 4, 1.0, 30, 0.0, 0), (0, 3, 0.0, 2, 1.0, 3, 1.0, 0), (0, 4, 0.0, 3, 1.0, 4, 0.8, 0),
    ]
)


@dataclass
class DecisionTree:
    """A binary tree of thresholds; leaves have a share of positives."""

    share: float
    feature: int = -1
    threshold: float = 0.0
    below: DecisionTree | None = None
    above: DecisionTree | None = None

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, depth: int = 8) -> DecisionTree:
        """Split where the Gini impurity falls most, until leaves are pure."""
        node = cls(float(labels.mean()))
        if depth == 0 or node.share in (0.0, 1.0):
            return node
        best = (node.share * (1 - node.share) * len(labels) - 1e-9, -1, 0.0)
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for threshold in (values[1:] + values[:-1]) / 2:
                sides = labels[rows[:, feature] < threshold], labels[rows[:, feature] >= threshold]
                best = min(best, (sum(s.mean() * (1 - s.mean()) * len(s) for s in sides), feature, float(threshold)))
        if best[1] >= 0:
            _, node.feature, node.threshold = best
            low = rows[:, node.feature] < node.threshold
            node.below, node.above = (cls.fit(rows[side], labels[side], depth - 1) for side in (low, ~low))
        return node

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.below is None or self.above is None:
            return np.full(len(rows), self.share)
        low = rows[:, self.feature] < self.threshold
        out = np.empty(len(rows))
        out[low], out[~low] = self.below.predict(rows[low]), self.above.predict(rows[~low])
        return out


def block_classifier() -> DecisionTree:
    return DecisionTree.fit(LABELLED_BLOCKS[:, :-1], LABELLED_BLOCKS[:, -1])


def main_text(html: str | None, tree: DecisionTree) -> str:
    """The article's blocks, joined by an empty line; empty if the page has none."""
    blocks = text_blocks(html)
    if not blocks:
        return ""
    return "\n\n".join(block.text for block, share in zip(blocks, tree.predict(features(blocks))) if share >= 0.5)


def extract_articles(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add the main `text` of every page, from its whole HTML; null HTML gives an empty text.

    Other columns stay; one named `text` is replaced.
    """
    tree = block_classifier()
    return add_columns(pages, "text string", lambda batch: {"text": [main_text(page, tree) for page in batch.column(html).to_pylist()]})


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages, with its length."""
    pages = extract_articles(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
