"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut into blocks of text at its block-level tags. Each block is
described by its number of words, the share of them in links, the same of the
blocks before and after it, and whether the elements around it are meant for
the article or for something beside it. A decision tree, grown on the labelled
blocks below, tells article text from the rest.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shipshape.llm.tables import map_rows, read

#: Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is never shown as text of the page.
SILENT_TAGS = frozenset("audio button canvas datalist head iframe math noscript object option script select style svg template textarea title video".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: The only elements a head can hold, and elements that can't hold a block: any other ends them, closed or not.
HEAD_TAGS, FLAT_TAGS = frozenset("base link meta noscript script style template title".split()), frozenset(["button", "option", "select"])
ARTICLE_TAGS, BESIDE_TAGS = frozenset(["article", "main"]), frozenset("aside dialog footer form header menu nav search".split())
#: Words in class, id and role that mark something beside the article.
BESIDE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies consent copyright disclaimer "
    "disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted recommended related "
    "reply replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Those of them that mark an advert also within a line of text.
ADVERT_WORDS = frozenset("ad ads advert advertisement promo promoted sponsor sponsored".split())
#: First words of names that tell how a page is laid out, such as no-sidebar.
LAYOUT_WORDS = frozenset("has hide is no show with without".split())
_NAME = re.compile(r"[a-z]+")
_OPEN_TAG = re.compile(r"</?[a-zA-Z]")

#: Labelled blocks: words, share in links; the same of the block before and after; place (1 in an article, -1 beside it, 0 unknown); article text or not.
LABELLED = [
    (120, 0.00, 8, 0.00, 95, 0.00, 1, 1),
    (6, 0.00, 1, 1.00, 80, 0.00, 1, 1),
    (1, 0.00, 90, 0.00, 60, 0.00, 1, 1),
    (2, 0.00, 45, 0.00, 12, 0.10, 1, 1),
    (14, 0.50, 60, 0.05, 70, 0.00, 1, 1),
    (1, 1.00, 3, 0.00, 5, 0.00, 1, 1),
    (40, 0.08, 0, 0.00, 0, 0.00, 1, 1),
    (3, 0.00, 0, 0.00, 15, 0.00, 1, 1),
    (1, 1.00, 1, 1.00, 1, 1.00, -1, 0),
    (12, 0.00, 1, 1.00, 9, 0.00, -1, 0),
    (60, 0.00, 80, 0.00, 2, 1.00, -1, 0),
    (25, 0.10, 120, 0.00, 0, 0.00, -1, 0),
    (9, 0.00, 70, 0.00, 0, 0.00, -1, 0),
    (150, 0.02, 40, 0.00, 90, 0.00, -1, 0),
    (2, 0.00, 5, 0.00, 5, 0.00, -1, 0),
    (4, 0.75, 2, 0.50, 100, 0.00, -1, 0),
    (85, 0.02, 30, 0.00, 64, 0.05, 0, 1),
    (33, 0.00, 85, 0.00, 5, 0.00, 0, 1),
    (22, 0.10, 7, 0.00, 41, 0.00, 0, 1),
    (7, 0.00, 2, 1.00, 60, 0.00, 0, 1),
    (4, 0.00, 51, 0.00, 48, 0.02, 0, 1),
    (18, 0.00, 0, 0.00, 0, 0.00, 0, 1),
    (1, 1.00, 1, 1.00, 2, 1.00, 0, 0),
    (3, 1.00, 40, 0.00, 2, 1.00, 0, 0),
    (30, 0.90, 5, 1.00, 6, 0.80, 0, 0),
    (12, 0.75, 60, 0.00, 55, 0.00, 0, 0),
    (5, 0.00, 1, 1.00, 3, 0.60, 0, 0),
    (6, 0.00, 4, 0.00, 0, 0.00, 0, 0),
    (4, 0.00, 3, 0.00, 5, 0.50, 0, 0),
    (8, 0.40, 2, 1.00, 1, 1.00, 0, 0),
]


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A decision tree: (feature, limit, tree up to the limit, tree above it), or the answer where one label is left."""
    if labels.min() == labels.max():
        return bool(labels[0])
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            under = rows[:, feature] <= limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[under], labels[~under]))
            best = min(best, (impurity, -feature, limit))
    if best[0] == np.inf:
        return bool(labels.mean() >= 0.5)
    feature, limit = -best[1], float(best[2])
    under = rows[:, feature] <= limit
    return feature, limit, grow(rows[under], labels[under]), grow(rows[~under], labels[~under])


_TABLE = np.array(LABELLED, float)
TREE = grow(_TABLE[:, :-1], _TABLE[:, -1])


def is_article(block: tuple, tree: tuple | bool = TREE) -> bool:
    """What the tree says of a block's seven features."""
    while not isinstance(tree, bool):
        tree = tree[2] if block[tree[0]] <= tree[1] else tree[3]
    return tree


def _marks(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    """Words of an element's class, id and role; an article's own count only if they are whole names."""
    found = set()
    for name in (n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split()):
        words = _NAME.findall(name)
        if len(words) == 1 or (words and tag not in ARTICLE_TAGS and words[0] not in LAYOUT_WORDS):
            found.update(words)
    return found


class _Blocks(HTMLParser):
    """Collects (text, words, words in links, place) of each block that has text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, int, bool]] = []  # elements around, with their place and whether they hide their text
        self.parts: list[str] = []
        self.linked = self.links = self.silent = 0

    def flush(self) -> None:
        words = "".join(self.parts).split()
        if words:
            self.found.append((" ".join(words), len(words), min(self.linked, len(words)), self._around()))
        self.parts, self.linked = [], 0

    def _around(self) -> int:
        return self.open[-1][1] if self.open else 0

    def _enter(self, tag: str, place: int, hides: bool) -> None:
        self.open.append((tag, place, hides))
        self.silent += hides

    def _leave(self, depth: int) -> None:
        self.silent -= sum(hides for _, _, hides in self.open[depth:])
        del self.open[depth:]

    def _end_unclosed(self, tag: str) -> None:
        """Leave elements that a page may not close, but that can't hold ``tag``."""
        for k, (outer, _, _) in enumerate(self.open):
            if (outer == "head" and tag not in HEAD_TAGS) or (outer in FLAT_TAGS and tag in BLOCK_TAGS):
                return self._leave(k)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            self._end_unclosed(tag)
        if tag == "a":
            self.links = 1  # links do not nest
        if tag in SILENT_TAGS:
            self._enter(tag, 0, True)
        elif tag in BLOCK_TAGS:
            self.flush()
            if tag in ("p", "li", "dt", "dd") and self.open and self.open[-1][0] == tag:
                self._leave(len(self.open) - 1)  # a new one ends the one before
            if tag not in VOID_TAGS:
                self._enter(tag, self._place(tag, attrs, self._around()), False)
        elif tag == "br":
            self.parts.append(" ")
        elif tag not in VOID_TAGS and (self.silent or (attrs and _marks(tag, attrs) & ADVERT_WORDS)):
            self._enter(tag, self._around(), not self.silent)

    @staticmethod
    def _place(tag: str, attrs: list[tuple[str, str | None]], around: int) -> int:
        beside = _marks(tag, attrs) & BESIDE_WORDS if attrs else set()
        if around == 1:
            beside -= {"header"}  # the article's own
        if tag not in ("html", "body") and (beside or any(k == "hidden" for k, _ in attrs)):
            return -1
        if tag in ARTICLE_TAGS:
            return 1
        if tag in BESIDE_TAGS and not (tag == "header" and around == 1):
            return -1
        return around

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        elif tag == "br":
            self.parts.append(" ")
        if tag in BLOCK_TAGS:
            self.flush()
        if tag in BLOCK_TAGS or tag in SILENT_TAGS or self.silent:
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] == tag:
                    self._leave(k)
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.split())


def main_text(html: str | None) -> str:
    """The article text of a page, one line for each block; empty if there is none.

    Character references are decoded and white space inside a block becomes one space.
    """
    page = _Blocks()
    page.feed(html or "")
    if _OPEN_TAG.match(page.rawdata):
        page.rawdata = ""  # a tag that the page breaks off in
    page.close()
    page.flush()
    edge = ("", 0, 0, 0)
    density = lambda b: b[2] / b[1] if b[1] else 0.0
    kept = []
    for before, block, after in zip([edge, *page.found], page.found, [*page.found[1:], edge], strict=False):
        if is_article((block[1], density(block), before[1], density(before), after[1], density(after), block[3])):
            kept.append(block[0])
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page; a null page has an empty text."""
    kind = pages.schema["page_id"].dataType.simpleString()

    def rows(columns: list[list]) -> dict[str, list]:
        texts = [main_text(h) for h in columns[2]]
        return {"page_id": columns[0], "url": columns[1], "text": texts, "n_chars": [len(t) for t in texts]}

    return map_rows(pages.select("page_id", "url", "html"), rows, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read(spark, folder, "pages"))
