"""Extract the main text of web pages with a graphical model on the DOM tree.

Every element is a node that is either content or not.  What an element looks
like (tag, class and id words, links, punctuation) speaks for one of the two,
and potentials between parent and child say how far they agree.  Sum-product
messages, first up and then down the tree, give each element's probability of
being content.  Both kinds of weights are trained on labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.labelled_pages import PAGES

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>|[^<]+|<", re.S | re.I)
# Closes whatever tag or quotes a page leaves open, so that no tag is searched for an end twice.
_END = "'\">"
_NAMES = re.compile(r"""\b(class|id|role|aria-label|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br del".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr param".split())
# An element that a new one of the given kind ends when it is still open.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
# Words in class, id or role that tell what an element is for.
_HINTS = {
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion banner",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tabs toc",
    "comment": "comment comments reply replies respond disqus discussion",
    "side": "sidebar aside related widget recommended recommendations more popular trending complementary",
    "notice": "cookie cookies consent notice alert popup modal newsletter subscribe subscription signup gdpr overlay dialog warning",
    "edge": "header footer masthead topbar copyright legal contentinfo colophon",
    "share": "share sharing social follow hidden search login",
    "content": "article content post entry story main body text prose markdown",
}
_HINT_OF = {word: kind for kind, words in _HINTS.items() for word in words.split()}
_SPLIT = re.compile(r"[^a-z]+")


class Model(NamedTuple):
    weights: dict[str, float]  # log odds of content that a feature adds
    agree: float  # log potential of parent and child being alike


class _Node:
    __slots__ = ("tag", "parent", "features", "texts", "linked")

    def __init__(self, tag: str, parent: int, features: tuple[str, ...]):
        self.tag, self.parent, self.features = tag, parent, features
        self.texts, self.linked = 0, 0


def _features(tag: str, attributes: str) -> tuple[str, ...]:
    out = [f"<{tag}>"]
    if attributes:
        for name, *values in _NAMES.findall(attributes):
            if name.lower() == "hidden":
                out.append("share")
            out.extend({_HINT_OF[w] for w in _SPLIT.split("".join(values).lower()) if w in _HINT_OF})
    return tuple(out)


def parse(page: str) -> tuple[list[_Node], list[tuple[int, list[tuple[int, str]]]]]:
    """The elements of a page, parents first, and its blocks: runs of text with the element that holds each."""
    nodes, stack = [_Node("", -1, ())], [0]
    blocks: list[tuple[int, list[tuple[int, str]]]] = []
    run: list[tuple[int, str]] = []
    # Places in the stack by tag, so that what an end tag closes is found without a search.
    open_at: defaultdict[str, list[int]] = defaultdict(list)

    def push(tag: str, attributes: str) -> None:
        nodes.append(_Node(tag, stack[-1], _features(tag, attributes)))
        open_at[tag].append(len(stack))
        stack.append(len(nodes) - 1)

    def end_block() -> None:
        nonlocal run
        if run:
            blocks.append((stack[-1], run))
            run = []

    def close(tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        innermost = lambda names: max((open_at[name][-1] for name in names if open_at[name]), default=0)
        depth = innermost(tags)
        if depth > innermost(within):
            for i in stack[depth:]:
                open_at[nodes[i].tag].pop()
            del stack[depth:]

    for token in _TOKEN.finditer(page + _END):
        tag = token[3]
        if tag is None:
            if token[1] or token[0][:2] in ("<!", "<?"):
                continue
            text = page[token.start() : token.end()]
            if len(stack) == 1 and text.strip():
                push("p", "")  # text outside all elements is a paragraph
            run.append((stack[-1], text))
            node = nodes[stack[-1]]
            length = len(text.strip())
            node.texts += length
            if any(nodes[i].tag == "a" for i in stack[-3:]):
                node.linked += length
            continue
        tag = tag.lower()
        if tag not in _INLINE:
            end_block()
        if token[2]:
            close((tag,), () if tag not in _INLINE else ("p", "div", "td", "li", "article", "section"))
            continue
        if tag == "br":
            run.append((stack[-1], " "))
        if tag not in _INLINE:
            close(("p",), ("div", "td", "th", "article", "section", "li", "blockquote", "body", "table", "form", "aside"))
        if tag in _ENDS:
            close(_ENDS[tag], ("ul", "ol", "dl", "table", "select"))
        if tag not in _VOID:
            push(tag, token[4])
    end_block()
    return nodes, blocks


def _evidence(nodes: list[_Node]) -> list[tuple[str, ...]]:
    """Features of each element, with what its whole subtree holds."""
    texts, linked, links = [n.texts for n in nodes], [n.linked for n in nodes], [n.tag == "a" for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        texts[nodes[i].parent] += texts[i]
        linked[nodes[i].parent] += linked[i]
        links[nodes[i].parent] += links[i]
    # Menus link single words, articles whole sentences.
    kind = lambda text, link, n: "prose" if link <= 0.5 * text else "linked prose" if link > 60 * n else "links"
    # The page as a whole, the first node, speaks for nothing.
    return [(), *[(*n.features, kind(t, k, m), "long" if t > 200 else "short" if t < 40 else "middle")
                  for n, t, k, m in list(zip(nodes, texts, linked, links))[1:]]]


def content_marginals(nodes: list[_Node], evidence: list[tuple[str, ...]], model: Model) -> tuple[list[float], float]:
    """Log odds of being content per element, and how many parents and children are expected to agree."""
    get, agree = model.weights.get, math.exp(model.agree)
    up = [sum(get(f, 0.0) for f in e) for e in evidence]
    # The message over an edge, as log odds: what the far side knows, weakened by the potential.
    passed = lambda x: math.log((agree * math.exp(min(x, 500)) + 1) / (math.exp(min(x, 500)) + agree))
    sent = [0.0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        sent[i] = passed(up[i])
        up[nodes[i].parent] += sent[i]
    both, alike = list(up), 0.0
    for i in range(1, len(nodes)):
        above = both[nodes[i].parent] - sent[i]
        own = up[i]
        both[i] = own + passed(above)
        a, b = 1 / (1 + math.exp(-max(min(own, 30), -30))), 1 / (1 + math.exp(-max(min(above, 30), -30)))
        same = agree * (a * b + (1 - a) * (1 - b))
        alike += same / (same + a * (1 - b) + b * (1 - a))
    return both, alike


def train(pages: list[str] = PAGES, steps: int = 300, rate: float = 0.5) -> Model:
    """Maximise the likelihood of the labels: text under ``data-main`` is content, down to a ``data-not``.

    Steps shrink with the slopes met so far, so that common features settle as well as rare ones.
    """
    examples = []
    for page in pages:
        nodes, _ = parse(page)
        marks = [m[4] for m in _TOKEN.finditer(page) if m[3] and not m[2] and m[3].lower() not in _VOID]
        truth = [0]
        for node, mark in zip(nodes[1:], marks):
            truth.append(1 if "data-main" in mark else 0 if "data-not" in mark else truth[node.parent])
        # The page is content if any part right below it is.
        truth[0] = max(label for node, label in zip(nodes[1:], truth[1:]) if node.parent == 0)
        examples.append((nodes, _evidence(nodes), truth))
    model = Model({}, 1.0)
    met: defaultdict[str, float] = defaultdict(lambda: 1e-6)
    step = lambda name, slope: rate * slope / math.sqrt(met[name])
    for _ in range(steps):
        slopes, slope = {f: -0.02 * w for f, w in model.weights.items()}, -0.02 * model.agree
        for nodes, evidence, truth in examples:
            odds, alike = content_marginals(nodes, evidence, model)
            slope += sum(truth[i] == truth[nodes[i].parent] for i in range(1, len(nodes))) - alike
            for features, x, label in zip(evidence, odds, truth):
                off = label - 1 / (1 + math.exp(-max(min(x, 30), -30)))
                for f in features:
                    slopes[f] = slopes.get(f, 0.0) + off
        for name, s in (*slopes.items(), ("agree", slope)):
            met[name] += s * s
        model = Model({f: model.weights.get(f, 0.0) + step(f, s) for f, s in slopes.items()}, max(0.0, model.agree + step("agree", slope)))
    return model


def main_text(page: str | None, model: Model) -> str:
    """The content blocks of a page, one per line; empty for a NULL or empty page."""
    if not page:
        return ""
    nodes, blocks = parse(page)
    odds, _ = content_marginals(nodes, _evidence(nodes), model)
    lines = (" ".join(html.unescape("".join(text for at, text in run if odds[at] > 0)).split()) for _, run in blocks)
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """Add ``text``, the main text of ``html``, to ``pages`` in place of ``html``.

    Blocks come in page order, one per line, white space within a block
    collapsed and character references decoded.  A NULL or empty page, or one
    without content, has an empty text.  An existing ``text`` column is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train())

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, shared.value) for page in batch], dtype=object)

    return pages.withColumn("text", extract(F.col("html"))).drop("html")
