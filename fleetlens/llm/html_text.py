"""Main text of web pages, by a tree-structured graphical model over DOM nodes.

Every block element is a node that is content or not.  Its own looks (names,
length, links, sentences) speak for one state, and a potential between parent
and child lets neighbours in the tree speak too.  Sum-product messages, passed
up from the leaves and down again, give each node's exact probability.

The weights are learned from pages that mark their article by an element of its
own.  In half of them that mark is hidden, so that pages without it are read as well.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[!?][^>]*>""", re.DOTALL)
NAMED = re.compile(r"""\b(class|id|role|hidden|style|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")
#: Elements whose content is no markup, and none of the text.
RAW = frozenset("script style noscript template textarea title iframe svg math object".split())
#: The end tags of those that hold plain characters, in which "<" begins no tag.
ENDS = {t: re.compile(rf"</{t}(?=[\s/>])[^>]*>", re.IGNORECASE) for t in ("script", "style", "textarea", "title", "iframe")}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
#: Elements that end an open paragraph or an open element of their own kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ASIDE_TAGS = frozenset("nav footer aside header form button select menu dialog".split())
#: Words in class, id and role that name what surrounds an article.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments commentlist contentinfo cookie cookies consent disqus footer form gdpr hidden "
    "header login masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo related replies reply respond "
    "search share sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar widget".split()
)
MAIN_NAMES = frozenset("article body content entry main post story text".split())
FEATURES = 12
#: Where learning starts, and what it is drawn to: bias, aside, within aside, article, named as main, paragraph, heading, list, links, length, sentences, no text.
PRIOR = np.array([-0.5, -4, -4, 3, 1, 1, 0.5, 0.5, -3, 1, 1, 0.5], np.float64)


@dataclass
class Tree:
    """Nodes of one page in page order: parents, features, and whether a marked article holds them; blocks of text with their nodes."""

    parents: list[int]
    features: np.ndarray
    marked: list[bool]
    blocks: list[tuple[int, str]]


def parse(page: str) -> Tree:
    """The block elements of a page.  Never fails: stray and missing tags are read as browsers do, roughly."""
    tags, parents, names, marked, aside, main = ["body"], [-1], [0], [False], [False], [False]
    linked, chars, blocks, run = [0], [0], [], []
    stack, links, at, skip, place = [0], 0, 0, None, 0

    def text(piece: str) -> None:
        if piece:
            run.append(piece)
            size = len(piece) - piece.count(" ")
            chars[stack[-1]] += size
            linked[stack[-1]] += size if links else 0

    def close_block() -> None:
        if run and (joined := " ".join(html.unescape("".join(run)).split())):
            blocks.append((stack[-1], joined))
        run.clear()

    while m := TAG.search(page, place):
        tag, place = (m[2] or "").lower(), m.end()
        if not skip:
            text(page[at : m.start()])
            at = place
        if tag in ENDS and not m[1] and not m[3].endswith("/"):
            end = ENDS[tag].search(page, place)
            at = place = end.end() if end else len(page)
            continue
        if skip:
            if m[1] and tag == skip:
                skip, at = None, place
            continue
        if not tag:
            continue
        if m[1]:
            if tag == "a":
                links = max(0, links - 1)
            for depth in range(len(stack) - 1, 0, -1):
                if tags[stack[depth]] == tag:
                    close_block()
                    del stack[depth:]
                    break
            continue
        if tag in RAW:
            skip = None if m[3].endswith("/") else tag
            continue
        own = {k.lower(): (a or b or c or "").lower() for k, a, b, c in NAMED.findall(m[3])} if m[3] else {}
        words = set(WORD.findall(" ".join(own.get(k, "") for k in ("class", "id", "role")))) if own else set()
        whole = set(" ".join(own.get(k, "") for k in ("class", "id", "role")).split()) if words else words
        if tag in INLINE:
            named = False  # a line of text is read whole
        elif tag == "article" or whole & MAIN_NAMES:
            named = bool(whole & ASIDE_NAMES)  # "has-sidebar" tells of a neighbour
        else:
            named = bool(words & ASIDE_NAMES)
        away = tag in ASIDE_TAGS or named or "hidden" in own or own.get("aria-hidden") == "true" or "display:none" in own.get("style", "").replace(" ", "")
        if tag in ("body", "html", "head", "main"):
            away = False
        if tag in INLINE and not away:
            if tag == "a":
                links += 1
            elif tag == "br":
                run.append(" ")
            continue
        if tag in VOID:
            continue
        close_block()
        for depth in range(len(stack) - 1, 0, -1):
            open_tag = tags[stack[depth]]
            if open_tag == "p" or open_tag in CLOSES.get(tag, ()):
                del stack[depth:]
                break
            if open_tag not in INLINE and open_tag not in CLOSES.get(tag, ()) and tag not in ("td", "th", "tr"):
                break
        up = stack[-1]
        article = tag in ("article", "main")
        tags.append(tag)
        parents.append(up)
        names.append((tag in ASIDE_TAGS or away) and 1)
        main.append(bool(words & MAIN_NAMES) and not away)
        aside.append(bool(names[up] or aside[up]) and not (article and not away and not names[up]))
        marked.append((article or marked[up]) and not away)
        linked.append(0)
        chars.append(0)
        stack.append(len(tags) - 1)
    if not skip:
        text(page[at:])
    close_block()

    stops, length = np.zeros(len(tags)), np.array(chars, np.float64)
    for node, block in blocks:
        stops[node] += block.count(". ") + block.endswith((".", "!", "?", "…", "。"))
    kind = lambda *wanted: np.array([t in wanted for t in tags], np.float64)
    features = np.stack([
        np.ones(len(tags)), np.array(names, np.float64), np.array(aside, np.float64), kind("article", "main"), np.array(main, np.float64),
        kind("p", "blockquote", "pre"), kind("h1", "h2", "h3", "h4", "h5", "h6"), kind("li", "ul", "ol", "dl", "td", "tr", "table"),
        np.array(linked) / np.maximum(length, 1), np.minimum(np.log1p(length) / 5, 1.5), np.minimum(stops, 2) / 2, length == 0,
    ], 1)
    return Tree(parents, features, marked, blocks)


class Forest:
    """Many trees side by side, so that messages of all pages pass level by level."""

    def __init__(self, trees: Sequence[Tree]):
        self.starts = np.cumsum([0, *(len(t.parents) for t in trees)])
        self.parents = np.concatenate([np.where((p := np.array(t.parents)) < 0, -1, p + s) for t, s in zip(trees, self.starts, strict=False)]).astype(np.int64)
        self.features = np.concatenate([t.features for t in trees])
        depth = np.zeros(len(self.parents), np.int32)
        for t, s in zip(trees, self.starts, strict=False):
            own: list[int] = []
            for p in t.parents:
                own.append(0 if p < 0 else own[p] + 1)
            depth[s : s + len(own)] = own
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)

    def marginals(self, weights: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of content for each node, and of each (parent, child) pair of states for each edge (0 at roots)."""
        own = np.stack([np.zeros(len(self.parents)), self.features @ weights], 1)
        up, sent = own.copy(), np.zeros_like(own)
        for level in reversed(self.levels[1:]):
            sent[level] = np.logaddexp.reduce(pair[None] + up[level][:, None, :], axis=2)
            np.add.at(up, self.parents[level], sent[level])
        belief, edges = up.copy(), np.zeros((len(own), 2, 2))
        for level in self.levels[1:]:
            rest = belief[self.parents[level]] - sent[level]  # the parent without what this child said
            joint = rest[:, :, None] + pair[None] + up[level][:, None, :]
            belief[level] = np.logaddexp.reduce(joint, axis=1)
            joint = np.exp(joint - joint.max((1, 2), keepdims=True))
            edges[level] = joint / joint.sum((1, 2), keepdims=True)
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), edges


@dataclass(frozen=True)
class PageModel:
    weights: np.ndarray
    pair: np.ndarray


def train(pages: Sequence[str], steps: int = 300, rate: float = 0.05, draw: float = 0.01) -> PageModel:
    """Fit by gradient ascent on the likelihood of the marked nodes; pages without a mark teach nothing."""
    weights, pair = PRIOR.copy(), np.array([[0.5, -0.5], [-0.5, 0.5]])
    trees = [t for t in map(parse, pages) if any(t.marked)]
    if not trees:
        return PageModel(weights, pair)
    for t in trees[::2]:
        t.features[:, 3] = 0
    forest, truth = Forest(trees), np.concatenate([t.marked for t in trees]).astype(np.int64)
    child = np.flatnonzero(forest.parents >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[forest.parents[child]], truth[child]), 1)
    squares, pair_squares = np.full(FEATURES, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(steps):
        p, edges = forest.marginals(weights, pair)
        g = forest.features.T @ (truth - p) / len(truth) - draw * (weights - PRIOR)
        h = (seen - edges.sum(0)) / len(truth) - draw * pair
        squares, pair_squares = squares + g**2, pair_squares + h**2
        weights, pair = weights + rate * 4 * g / np.sqrt(squares), pair + rate * 4 * h / np.sqrt(pair_squares)
    return PageModel(weights, pair)


def main_texts(pages: Sequence[str], model: PageModel) -> list[str]:
    """The content blocks of every page, one to a line."""
    if not pages:
        return []
    trees = [parse(p) for p in pages]
    forest = Forest(trees)
    content = forest.marginals(model.weights, model.pair)[0] >= 0.5
    return ["\n".join(block for node, block in t.blocks if content[s + node]) for t, s in zip(trees, forest.starts, strict=False)]


def fit_pages(pages: DataFrame, markup: str = "html", key: str = "page_id", max_pages: int = 400) -> PageModel:
    """Learn from at most ``max_pages`` pages with a marked article, chosen by a hash of their key."""
    marked = pages.where(F.lower(markup).rlike("<(article|main)[ >]") & (F.length(markup) < 200_000)).select(markup, F.xxhash64(key).alias("_order"))
    last = marked.select("_order").orderBy("_order").limit(max_pages).agg(F.max("_order")).first()[0]  # numbers first, so that few pages travel
    rows = marked.where(F.col("_order") <= F.lit(last)).limit(max_pages).collect()
    return train(sorted(r[0] for r in rows))


def extract_text(pages: DataFrame, model: PageModel, markup: str = "html", keep: Sequence[str] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns of every row and ``text``, the main text of its whole page.

    Character references are decoded, white space within a block becomes one
    space, and blocks follow one another line by line.  The text is empty for null and empty pages and
    where nothing is content.
    """
    keep = list(keep)
    source = pages.select(*(F.col(k).alias(f"_k{i}") for i, k in enumerate(keep)), F.coalesce(F.col(markup), F.lit("")).alias("_html"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = main_texts(part.column(len(keep)).to_pylist(), model)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], names=schema.fieldNames())

    return source.mapInArrow(extract, schema).select(*(F.col(f"_k{i}").alias(k) for i, k in enumerate(keep)), "text")
