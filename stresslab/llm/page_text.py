"""Main text of web pages by a graphical model over the element tree.

Each element is main text or not. Its tag, its class and id names, its length, punctuation and share of
link text speak for either; parent and child elements tend to agree. Sum-product messages, first from the
leaves to the root and then back, give the exact probability of each element given the whole page. Both
kinds of potentials are fitted on labelled pages.

Defined results: a null or empty page, or one without main text, gives an empty text; broken markup is
read as browsers read it, with missing end tags implied; repeated rows each get the same result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslab.llm.page_examples import PAGES
from stresslab.sources.tables import read_table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|(?!["'])))*)>""", re.S)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*))""")
SPACE = re.compile(r"\s+")
# Elements that hold no tags: all up to their end tag is hidden, or the rest of the page without one.
RAW = frozenset("script style title textarea".split())
# Elements whose content is never shown as text. They end with an element around them at the latest.
HIDDEN = frozenset("template noscript iframe svg select datalist option object".split())
# Elements that cannot stand in a drawing, so they end one that is still open.
ENDS_SVG = frozenset("body div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table blockquote pre hr article main section".split())
VOID = frozenset("br img input hr meta link area base col embed source track wbr".split())
BLOCKS = frozenset("""html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th
    blockquote pre figure figcaption nav header footer aside form fieldset button address details summary hr label""".split())
# Elements that a start tag ends if they are still open, and the elements that shield them.
ENDED_BY = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"})}

TAG_GROUPS = ["p", "h1 h2 h3 h4 h5 h6", "li dt dd ul ol dl", "table thead tbody tfoot tr td th", "article main", "section div", "nav",
              "header", "footer address", "aside", "form fieldset button label", "blockquote pre figure figcaption"]
NAME_GROUPS = [r"\b(top)?(nav|menu|breadcrumbs?|pager|header|topbar|masthead)", r"foot|legal|copyright|imprint", r"side|widget|related|popular|recommend",
               r"comment|repl(y|ies)|discuss", r"\b(ads?|advert\w*|banner|sponsor\w*|promo\w*)\b", r"cookie|consent|notice|gdpr|popup|modal|newsletter|subscri",
               r"share|social|follow", r"content|article|post|entry|story|main|text"]
_TAG_INDEX = {tag: i for i, group in enumerate(TAG_GROUPS) for tag in group.split()}
_NAMES = [re.compile(p, re.I) for p in NAME_GROUPS]
N_FEATURES = len(TAG_GROUPS) + len(NAME_GROUPS) + 5


@dataclass
class Element:
    tag: str
    parent: int
    attributes: str = ""
    letters: int = 0
    linked: int = 0
    marks: int = 0


@dataclass
class Page:
    elements: list[Element] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """The block elements of a page and its text blocks, each with the element that holds it."""
    page, stack, pieces = Page([Element("html", -1)]), [0], []
    at, in_link = 0, 0
    hidden: list[str] = []  # open hidden elements and the blocks inside them

    def flush() -> None:
        if pieces:
            text = SPACE.sub(" ", unescape("".join(pieces))).strip()
            if text:
                page.blocks.append((stack[-1], text))
            pieces.clear()

    def say(text: str) -> None:
        if text and not hidden:
            pieces.append(text)
            own = page.elements[stack[-1]]
            own.letters += len(text)
            own.marks += text.count(".") + text.count(",")
            own.linked += len(text) if in_link else 0

    while match := TOKEN.search(html, at):
        say(html[at: match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if not match[1]:
            if match[3].endswith("/") and (tag == "svg" or "svg" in hidden):
                continue
            if tag in RAW or tag in ("iframe", "noscript"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                if end or tag in RAW:
                    at = end.end() if end else len(html)
                    continue
            while hidden and (hidden[-1] == "svg" and tag in ENDS_SVG or hidden[-1] == tag == "option"):
                hidden.pop()
            if tag in HIDDEN or hidden and tag not in VOID and (tag in BLOCKS or tag == "foreignobject"):
                hidden.append(tag)
        elif tag in hidden:
            while hidden.pop() != tag:
                pass
            continue
        elif tag in BLOCKS and any(page.elements[i].tag == tag for i in stack[1:]):
            hidden.clear()
        if hidden:
            continue
        if tag == "a":
            in_link = 0 if match[1] else 1
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            flush()
            open_tags = [page.elements[i].tag for i in stack]
            if match[1]:
                if tag in open_tags[1:]:
                    while page.elements[stack.pop()].tag != tag:
                        pass
                continue
            in_link = 0
            if open_tags[-1] == "p":
                stack.pop()
            ended, shields = ENDED_BY.get(tag, ((), ()))
            for depth in range(len(stack) - 1, 0, -1):
                name = page.elements[stack[depth]].tag
                if name in ended:
                    del stack[depth:]
                elif name in shields:
                    break
            if tag not in VOID and tag not in ("html",):
                page.elements.append(Element(tag, stack[-1], match[3]))
                stack.append(len(page.elements) - 1)
    say(html[at:])
    flush()
    return page


def features(page: Page) -> np.ndarray:
    """One row per element; lengths and link shares cover all that the element holds."""
    n = len(page.elements)
    out = np.zeros((n, N_FEATURES))
    letters, linked, marks = ([getattr(e, k) for e in page.elements] for k in ("letters", "linked", "marks"))
    for i in range(n - 1, 0, -1):  # children come after their parents
        parent = page.elements[i].parent
        letters[parent] += letters[i]
        linked[parent] += linked[i]
        marks[parent] += marks[i]
    for i, e in enumerate(page.elements):
        if e.tag in _TAG_INDEX:
            out[i, _TAG_INDEX[e.tag]] = 1
        names = " ".join(a or b or c for k, a, b, c in ATTRIBUTE.findall(e.attributes) if k.lower() in ("class", "id", "role")) if e.attributes else ""
        if names:
            for j, pattern in enumerate(_NAMES):
                out[i, len(TAG_GROUPS) + j] = bool(pattern.search(names))
        share = linked[i] / letters[i] if letters[i] else 0.0
        out[i, -5:] = share, share > 0.5, min(1.0, math.log1p(letters[i]) / 8), min(1.0, marks[i] / 5), 1
    return out


@dataclass
class PageModel:
    """``weights`` give the log-odds of an element by itself; ``agreement[a][b]`` how well a parent in
    state ``a`` goes with a child in state ``b``."""

    weights: np.ndarray
    agreement: np.ndarray

    def marginals(self, page: Page) -> np.ndarray:
        """Probability of being main text for each element, by messages up and down the tree."""
        n, (keep, mix) = len(page.elements), self.agreement.tolist()
        odds = np.exp(np.clip(features(page) @ self.weights, -20, 20)).tolist()
        up = [1.0] * n  # message from a child to its parent, as odds
        belief = odds[:]  # own potential and all messages from below
        for i in range(n - 1, 0, -1):
            b = belief[i]
            up[i] = (mix[0] + mix[1] * b) / (keep[0] + keep[1] * b)
            parent = page.elements[i].parent
            belief[parent] = min(1e30, max(1e-30, belief[parent] * up[i]))
        for i in range(1, n):
            above = belief[page.elements[i].parent] / up[i]
            belief[i] = min(1e30, max(1e-30, belief[i] * (keep[1] + mix[1] * above) / (keep[0] + mix[0] * above)))
        return np.array([b / (1 + b) for b in belief])

    def main_text(self, html: str | None) -> str:
        page = parse_page(html or "")
        likely = self.marginals(page) >= 0.5
        return "\n".join(text for element, text in page.blocks if likely[element])


def fit_page_model(pages: list[str] = PAGES, ridge: float = 0.1, rounds: int = 30) -> PageModel:
    """Fit both potentials on labelled pages: a logistic regression, and smoothed parent-child counts."""
    rows, marks, pairs = [], [], np.ones((2, 2))
    for html in pages:
        page, label = parse_page(html), []
        for e in page.elements:
            mark = re.search(r'data-main="([01])"', e.attributes)
            label.append(int(mark[1]) if mark else label[e.parent] if e.parent >= 0 else 0)
            if e.parent >= 0:
                pairs[label[e.parent], label[-1]] += 1
        rows.append(features(page))
        marks += label
    x, y = np.concatenate(rows), np.array(marks, float)
    w = np.zeros(N_FEATURES)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(N_FEATURES), x.T @ (y - p) - ridge * w)
    return PageModel(w, pairs / pairs.sum(1, keepdims=True) / (pairs.sum(0) / pairs.sum()))


def extract_text(pages: DataFrame, model: PageModel, html: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of every whole page; no shuffle."""
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(model.main_text, na_action=None)
    return pages.withColumn(out, texts(F.coalesce(F.col(html), F.lit(""))))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), fit_page_model())
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
