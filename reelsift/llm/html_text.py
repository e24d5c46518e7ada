"""Main text of web pages from a tree-structured graphical model of their blocks."""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm.common import map_batches
from reelsift.llm.labelled_pages import labelled_pages

# An svg tag that closes itself is empty; a slash that ends a value without quotes belongs to the value.
# Annotations repeat a formula and are not shown.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<(?:svg|annotation(?:-xml)?)\b(?![^>]*=\s*[^\s"'>]+>)[^>]*+(?<=/)>"""
    r"|<(script|style|noscript|template|svg|annotation(?:-xml)?|iframe|textarea|select|object)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)([^>]*+)>"
    r"|<[!?][^>]*+>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label|data-main)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

# Elements that stand in blocks of their own; all others belong to the text around them.
_BLOCKS = {name: kind for kind, names in {
    "page": "html body head title", "section": "article main section div td th center", "text": "p h1 h2 h3 h4 h5 h6 "
    "blockquote pre figcaption address dd dt summary", "list": "ul ol dl li table tbody thead tfoot tr menu caption",
    "side": "nav header footer aside form fieldset button dialog label figure details legend",
}.items() for name in names.split()}
_KINDS = sorted(set(_BLOCKS.values()))
_TAGS = ("article", "main", "nav", "header", "footer", "aside", "form", "dialog", "button", "label", "title", "head", "body", "html",
         "h1", "p", "li", "div", "section")
# An open element of the second kind ends where one of the first starts.
_ENDS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "body": {"head", "title"}}
_MAIN_WORDS = re.compile(r"article|content|post|entry|story|main|body|text|prose|read", re.I)
_SIDE_WORDS = re.compile(
    r"nav|menu|foot|head(?!line)|side|\bads?\b|\bads?[-_]|[-_]ads?\b|advert|sponsor|banner|cookie|consent|notice|alert|gdpr|comment|repl(?:y|ies)"
    r"|discuss|disqus|share|social|relat|recommend|promo|newsletter|subscri|sign-?up|log-?in|form|crumb|widget|popup|modal|overlay"
    r"|tags?\b|author|byline|meta|search|pag(?:er|ination)|copyright|legal|toolbar|skip", re.I)


def _closed(found: re.Match) -> bool:
    """Whether a comment or an element that isn't shown has its end; all else has."""
    if found[0].startswith("<!--"):
        return found[0].endswith("-->") and len(found[0]) > 6
    return not found[1] or re.search(rf"</{found[1]}\s*>$", found[0][-len(found[1]) - 99:], re.I) is not None


@dataclass
class _Page:
    """The blocks of a page, parents first, and its pieces of text in order."""
    tags: list[str] = field(default_factory=lambda: ["html"])
    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    sizes: list[int] = field(default_factory=lambda: [0])
    linked: list[int] = field(default_factory=lambda: [0])
    texts: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> _Page:
    """Blocks and texts of a page; unclosed, misplaced and unknown tags do no harm."""
    page, open_, run, links, at = _Page(), [0], [], 0, 0
    block_of, linked = _BLOCKS.get, 0

    def finish() -> None:
        nonlocal run, linked
        if run:
            text = "".join(run)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                node = open_[-1]
                page.texts.append((node, text))
                page.sizes[node] += len(text)
                page.linked[node] += min(linked, len(text))
            run, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        run.append(text)
        if links:
            linked += len(text)

    # No tag ends behind the last ">", and looking for its end from every "<" there takes too long.
    last = source.rfind(">") + 1
    for found in _MARKUP.finditer(source, 0, last):
        if found.start() > at:
            add(source[at:found.start()])
        at = found.end()
        if at == last and not _closed(found):
            at = len(source)
        tag = found[3] or found[6]
        if not tag:
            continue
        tag, closing = tag.lower(), found[2] or found[5]
        if not block_of(tag):
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                run.append(" ")
            elif tag == "hr":
                finish()
            continue
        finish()
        links = 0
        if closing:
            for depth in range(len(open_) - 1, 0, -1):
                if page.tags[open_[depth]] == tag:
                    del open_[depth:]
                    break
            continue
        if tag == "html":
            continue
        # A paragraph or heading ends where any block starts.
        while len(open_) > 1 and (page.tags[open_[-1]] in _ENDS.get(tag, ()) or page.tags[open_[-1]] == "p"):
            open_.pop()
        attributes = found[4] or found[7] or ""
        page.tags.append(tag)
        page.names.append(" ".join(m.strip("\"'") for m in _NAMES.findall(attributes)) if "=" in attributes else "")
        page.parents.append(open_[-1])
        page.sizes.append(0)
        page.linked.append(0)
        open_.append(len(page.tags) - 1)
    add(source[at:])
    finish()
    return page


_FEATURES = 1 + len(_TAGS) + 2 + 8


def _features(page: _Page) -> np.ndarray:
    """What speaks for or against each block by itself."""
    out, count = np.zeros((len(page.tags), _FEATURES)), len(page.tags)
    below, below_linked = page.sizes.copy(), page.linked.copy()
    for i in range(count - 1, 0, -1):
        below[page.parents[i]] += below[i]
        below_linked[page.parents[i]] += below_linked[i]
    out[:, 0] = 1
    for i, (tag, name) in enumerate(zip(page.tags, page.names, strict=True)):
        if tag in _TAGS:
            out[i, 1 + _TAGS.index(tag)] = 1
        if name:
            side = bool(_SIDE_WORDS.search(name))
            out[i, len(_TAGS) + 1] = not side and bool(_MAIN_WORDS.search(name))
            out[i, len(_TAGS) + 2] = side
    own, all_, k = np.array(page.sizes), np.array(below), len(_TAGS) + 3
    out[:, k] = own > 0
    out[:, k + 1] = own > 80
    out[:, k + 2] = own > 250
    out[:, k + 3] = np.array(page.linked) > 0.5 * np.maximum(own, 1)
    out[:, k + 4] = all_ > 400
    out[:, k + 5] = all_ > 0.4 * max(below[0], 1)
    out[:, k + 6] = np.array(below_linked) > 0.4 * np.maximum(all_, 1)
    out[:, k + 7] = all_ == 0
    return out


def _sum_product(odds: list[float], parents: list[int], bonds: list[float]) -> tuple[list[float], list[float]]:
    """The log odds of all blocks given all others', and how well each agrees with its parent.

    ``odds`` are the blocks' own log odds. Messages first go up from the leaves, then down. The
    agreement is the mean product of the states, +1 or -1, of a block and its parent.
    """
    up, agree = [0.0] * len(odds), [0.0] * len(odds)
    follow = [math.tanh(bond) for bond in bonds]
    for i in range(len(odds) - 1, 0, -1):
        up[i] = 2 * math.atanh(follow[i] * math.tanh(odds[i] / 2))
        odds[parents[i]] += up[i]
    for i in range(1, len(odds)):
        above = math.tanh((odds[parents[i]] - up[i]) / 2)
        both = above * math.tanh(odds[i] / 2)
        agree[i] = (follow[i] + both) / (1 + follow[i] * both)
        odds[i] += 2 * math.atanh(follow[i] * above)
    return odds, agree


@dataclass(frozen=True)
class PageModel:
    """Potentials of a tree of blocks that are main text (+1) or not (-1).

    ``fields`` weighs a block's own features; ``bonds`` has, by the kind of the child, how
    strongly it follows its parent.
    """
    fields: np.ndarray
    bonds: dict[str, float]

    def marginals(self, page: _Page) -> list[float]:
        """The log odds of each block to be main text, by sum-product up and down the tree."""
        return _sum_product((_features(page) @ self.fields).tolist(), page.parents,
                            [self.bonds[_BLOCKS[tag]] for tag in page.tags])[0]

    def main_text(self, source: str) -> str:
        """The texts of all main blocks in page order, one a line."""
        page = parse(source)
        if not page.texts:
            return ""
        odds = self.marginals(page)
        return "\n".join(text for node, text in page.texts if odds[node] > 0)


def train(pages: Iterable[str], steps: int = 150, rate: float = 0.1, decay: float = 0.002) -> PageModel:
    """Fit a model to labelled pages by maximum likelihood.

    In the pages, ``data-main="yes"`` marks an element with main text, and ``data-main="no"``
    one inside it that is none. Sum-product gives the exact slope: the difference between the
    labels and what the model expects of each block and of each block with its parent.
    """
    samples = []
    for source in pages:
        page = parse(source)
        state = [-1.0] * len(page.tags)
        for i in range(1, len(state)):
            name = page.names[i].split()
            state[i] = 1.0 if "yes" in name else -1.0 if "no" in name else state[page.parents[i]]
            page.names[i] = " ".join(w for w in name if w not in ("yes", "no"))
        kinds = np.array([_KINDS.index(_BLOCKS[tag]) for tag in page.tags])
        samples.append((_features(page), page.parents, kinds, np.array(state)))
    weights = np.zeros(_FEATURES + len(_KINDS))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    blocks = sum(len(state) for *_, state in samples)
    for step in range(1, steps + 1):
        slope = -decay * weights
        for features, parents, kinds, state in samples:
            odds, agree = _sum_product((features @ weights[:_FEATURES]).tolist(), parents,
                                       weights[_FEATURES:][kinds].tolist())
            slope[:_FEATURES] += features.T @ (state - np.tanh(np.array(odds) / 2)) / (2 * blocks)
            pairs = (state * state[parents] - np.array(agree))[1:]
            slope[_FEATURES:] += np.bincount(kinds[1:], pairs, len(_KINDS)) / blocks
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        weights[_FEATURES:] = np.clip(weights[_FEATURES:], 0, 3)  # neighbours never speak against each other
    return PageModel(weights[:_FEATURES], dict(zip(_KINDS, weights[_FEATURES:].tolist(), strict=True)))


def extract_text(pages: DataFrame, source: str = "html", model: PageModel | None = None) -> DataFrame:
    """Add ``text``, the main text of each page's ``source``; a column of that name is replaced.

    Character references are decoded, white space in a block becomes one space, and blocks are
    joined by line feeds. Pages without main text, and null, get an empty text.
    """
    model = model or train(labelled_pages())
    kept = [c for c in pages.columns if c != "text"]
    plain = pages.select(F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept) if c != source)
                                  or [F.lit(1).alias("c")]).alias("key"), F.col(f"`{source}`").alias("source"))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(s) if s else "" for s in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["key", "text"])

    found = map_batches(plain, extract, f"key {plain.schema['key'].dataType.simpleString()}, text string")
    return found.select(*(F.col(f"key.c{i}").alias(c) for i, c in enumerate(kept) if c != source), "text")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
