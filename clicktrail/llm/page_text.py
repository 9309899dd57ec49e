"""Main text of web pages, by a tree-structured graphical model over the DOM.

Every element is a node that is either main content or not. Its tag, its class
and id words, its amount of text and of links speak for one or the other, and
so does its parent. Sum-product messages go from the leaves to the root and
back, which gives every element's probability given the whole page. The
potentials are counted on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clicktrail.llm.page_samples import LABEL

# HTML elements by how they nest and break text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe svg select".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
               "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("table td th ul ol dl body html button".split())

# A tag ends at the first > outside of quoted values; its fourth group is empty if there is none.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)
    ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(>?)""", re.S | re.X)
# As deep as browsers nest elements; what lies deeper becomes part of the last one.
_DEEPEST = 512
_ATTRIBUTE = re.compile(r"""([a-zA-Z_:][-\w:.]*)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_NAME = re.compile(r"[a-z]+")


class Page(NamedTuple):
    """Elements in page order: tag, parent, attributes; and text with its element.

    ``breaks`` are the numbers of texts before which a new block begins.
    """

    tags: list[str]
    parents: list[int]
    attributes: list[str]
    texts: list[tuple[int, str]]
    breaks: set[int]


class PageModel(NamedTuple):
    """Log odds of features, and of a child given its parent's state."""

    features: dict[str, float]
    root: tuple[float, float]
    child: tuple[tuple[float, float], tuple[float, float]]


def parse_page(html: str) -> Page:
    """A forgiving parse: unclosed and misnested elements end where browsers end them.

    A tag that never closes ends the page.
    """
    page = Page(["html"], [-1], [""], [], set())
    tags, parents, attributes, texts, breaks = page
    open_, at, end = [0], 0, len(html)
    names = Counter()

    def leave(depth: int) -> None:
        names.subtract(tags[node] for node in open_[depth:])
        del open_[depth:]

    while at < end:
        found = _TOKEN.search(html, at)
        if (stop := found.start() if found else end) > at:
            texts.append((open_[-1], html[at:stop]))
        if not found:
            break
        at, tag = found.end(), found[2]
        if not tag:
            continue
        if not found[4]:
            break
        tag = tag.lower()
        if tag not in INLINE:
            breaks.add(len(texts))
        elif tag == "br":
            texts.append((open_[-1], " "))
        if found[1]:
            for depth in range(len(open_) - 1, 0, -1) if names[tag] else ():
                if tags[open_[depth]] == tag:
                    leave(depth)
                    break
            continue
        ends = ENDS_ITSELF.get(tag, () if tag in INLINE else {"p"})
        for depth in range(len(open_) - 1, 0, -1) if any(names[name] for name in ends) else ():
            if (name := tags[open_[depth]]) in ends:
                leave(depth)
                if tag != "tr":
                    break
            elif name in SCOPES:
                break
        tags.append(tag)
        parents.append(open_[-1])
        attributes.append(found[3])
        if tag == "svg" and found[3].endswith("/"):
            continue
        if tag in RAW:
            close = re.compile(f"</{tag}[^>]*+>?", re.I).search(html, at)
            at = close.end() if close else end
        elif tag not in VOID and not found[3].endswith("/") and len(open_) < _DEEPEST:
            open_.append(len(tags) - 1)
            names[tag] += 1
    return page


def _features(page: Page) -> list[list[str]]:
    """What speaks for or against each element."""
    tags, parents, attributes, texts, _ = page
    length, linked = [0] * len(tags), [0] * len(tags)
    for node, text in texts:
        length[node] += len(text.strip())
    for node in range(len(tags) - 1, 0, -1):
        if tags[node] == "a":
            linked[node] = length[node]
        length[parents[node]] += length[node]
        linked[parents[node]] += linked[node]
    total, out = max(1, length[0]), []
    for node, tag in enumerate(tags):
        n = length[node]
        own = [f"tag {tag}", f"length {n.bit_length() // 2}", f"share {4 * n // total}",
               f"links {4 * linked[node] // n if n else 'none'}"]
        if attributes[node]:
            for name, *values in _ATTRIBUTE.findall(attributes[node]):
                if name.lower() in ("class", "id", "role", "itemprop"):
                    own += ["name " + word for word in _NAME.findall("".join(values).lower())]
        out.append(own)
    return out


def fit_page_model(pages: Iterable[str]) -> PageModel:
    """Count potentials on pages whose elements are labelled by data-main attributes.

    An element without the attribute has its parent's label; the root has 0.
    """
    features, pairs, states = (Counter(), Counter()), Counter(), Counter()
    for html in pages:
        page, labels = parse_page(html), []
        for node, parent in enumerate(page.parents):
            given = dict((a[0], "".join(a[1:])) for a in _ATTRIBUTE.findall(page.attributes[node]))
            labels.append(int(given.get(LABEL, labels[parent] if node else 0)))
            if node:
                pairs[labels[parent], labels[node]] += 1
            states[labels[node]] += 1
        for label, own in zip(labels, _features(page)):
            features[label].update(own)
    weights = {f: math.log((features[1][f] + 0.5) / (states[1] + 1))
               - math.log((features[0][f] + 0.5) / (states[0] + 1)) for f in features[0] | features[1]}
    child = tuple(tuple((pairs[p, c] + 0.5) / (pairs[p, 0] + pairs[p, 1] + 1) for c in (0, 1)) for p in (0, 1))
    return PageModel(weights, (1 - 1e-3, 1e-3), child)


def content_marginals(page: Page, model: PageModel) -> list[float]:
    """Each element's probability of being content, by messages up and down the tree."""
    (a00, a01), (a10, a11) = model.child
    weight, parents = model.features.get, page.parents
    odds = [math.exp(max(-30.0, min(30.0, sum([weight(f, 0.0) for f in own])))) for own in _features(page)]
    # Upward: belief in content : no content of everything below, and what it tells the parent.
    zero, one = [1 / (1 + x) for x in odds], [x / (1 + x) for x in odds]
    told = [(1.0, 1.0)] * len(odds)
    for node in range(len(odds) - 1, 0, -1):
        z, o, parent = zero[node], one[node], parents[node]
        m0, m1 = a00 * z + a01 * o, a10 * z + a11 * o
        told[node] = m0, m1
        z, o = zero[parent] * m0, one[parent] * m1
        zero[parent], one[parent] = z / (z + o), o / (z + o)
    # Downward: the parent's belief without this child's own message.
    z, o = zero[0] * model.root[0], one[0] * model.root[1]
    marginals = [o / (z + o)] * len(odds)
    for node in range(1, len(odds)):
        m0, m1 = told[node]
        above = marginals[parents[node]]
        p0, p1 = (1 - above) / m0, above / m1
        z, o = zero[node] * (p0 * a00 + p1 * a10), one[node] * (p0 * a01 + p1 * a11)
        marginals[node] = o / (z + o)
    return marginals


def main_text(html: str, model: PageModel) -> str:
    """Texts of content elements: one line per block, white space folded."""
    page = parse_page(html)
    marginals, blocks = content_marginals(page, model), [[]]
    for number, (node, text) in enumerate(page.texts):
        if number in page.breaks:
            blocks.append([])
        if marginals[node] > 0.5:
            blocks[-1].append(text)
    lines = (" ".join(unescape("".join(block)).split()) for block in blocks if block)
    return "\n".join(filter(None, lines))


def extract_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """``pages`` with main_text, the text of ``html`` without everything around it.

    Existing columns of that name are replaced. Pages that are null or hold no
    main content get an empty text.
    """
    pages = pages.drop("main_text")
    schema = T.StructType([*pages.schema.fields, T.StructField("main_text", T.StringType())])
    return pages.mapInArrow(partial(_extract, model=model), schema)


def _extract(batches: Iterable[pa.RecordBatch], model: PageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 256):
            piece = batch.slice(low, 256)
            html = piece.column(piece.schema.get_field_index("html"))
            texts = pa.array([main_text(x.as_py() or "", model) for x in html], pa.string())
            yield pa.RecordBatch.from_arrays([*piece.columns, texts], [*piece.schema.names, "main_text"])
