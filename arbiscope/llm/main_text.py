"""The main text of web pages, by a graphical model over the tree of page elements.

Every block element is either content or not. Its features (tag, names in its
class and id, links, text) speak for one or the other, and so does its parent:
content mostly stands in content. Messages passed up the tree and down again
(sum-product) give each element's exact probability of being content, given the
whole page. The weights are fitted to labelled pages by the same messages.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbiscope.llm.dom import Node, read_page

LABELLED_PAGES = Path(__file__).with_name("labelled_pages.html")
STEPS, RATE, MOMENTUM, DECAY = 800, 0.2, 0.9, 0.0005

# Element tags, and word stems in class, id and role, that features stand for.
TAGS = ("nav header footer aside form button article main section p li table td blockquote pre figcaption h1 h2 h3 "
        "div ul ol dialog address").split()
NAMES = {
    "menu": "nav menu breadcrumb toolbar tabs pagination pager",
    "header": "header masthead banner topbar logo",
    "footer": "footer copyright legal colophon",
    "side": "sidebar aside widget rail related recommended popular trending",
    "advert": "ad ads advert advertisement sponsor sponsored promo promoted",
    "notice": "cookie consent notice alert gdpr popup modal overlay newsletter subscribe signup paywall",
    "comment": "comment comments reply replies discussion disqus respond",
    "share": "share social follow",
    "main": "article content post entry story main body text prose",
}
STEMS = {stem: kind for kind, stems in NAMES.items() for stem in stems.split()}
FEATURES = [*TAGS, *NAMES, "bias", "root", "hidden", "links", "long", "short"]
PLACE = {name: k for k, name in enumerate(FEATURES)}


def _features(node: Node, place: int) -> list[int]:
    named = " ".join(node.attributes.get(k, "") for k in ("class", "id", "role"))
    kinds = {STEMS[w] for w in re.findall("[a-z]+", named.lower()) if w in STEMS}
    style = node.attributes.get("style", "").replace(" ", "")
    found = ["bias", *kinds]
    found += [node.tag] if node.tag in TAGS else []
    found += ["root"] if place == 0 or node.tag == "body" else []
    found += ["hidden"] if "hidden" in node.attributes or "display:none" in style else []
    found += ["links"] if node.link_chars * 2 > node.chars else []
    found += ["long"] if node.chars >= 80 else ["short"] if node.chars else []
    return [PLACE[f] for f in found]


def marginals(own: np.ndarray, parents: list[int], pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of content per element, and the expected count of each parent-child state pair.

    ``own`` is the evidence for content; ``pair[i, j]`` scores a parent in state
    i with a child in state j. One pass up the tree and one down.
    """
    weight = np.exp(pair)
    below = [(1.0, float(x)) for x in np.exp(np.clip(own, -30, 30))]
    (w00, w01), (w10, w11) = weight.tolist()
    sent = [(1.0, 1.0)] * len(own)
    for k in range(len(own) - 1, 0, -1):
        a, b = below[k]
        up = (w00 * a + w01 * b, w10 * a + w11 * b)
        sent[k] = up = (up[0] / (up[0] + up[1]), up[1] / (up[0] + up[1]))
        c, d = below[parents[k]]
        total = c * up[0] + d * up[1]
        below[parents[k]] = (c * up[0] / total, d * up[1] / total)
    content, pairs = np.empty(len(own)), np.zeros((2, 2))
    belief = [(0.0, 0.0)] * len(own)
    for k in range(len(own)):
        a, b = below[k]
        if k:
            c, d = belief[parents[k]]
            c, d = c / sent[k][0], d / sent[k][1]
            joint = np.array([c * w00 * a, c * w01 * b, d * w10 * a, d * w11 * b])
            joint /= joint.sum()
            pairs += joint.reshape(2, 2)
            a, b = joint[0] + joint[2], joint[1] + joint[3]
        belief[k] = (a / (a + b), b / (a + b))
        content[k] = belief[k][1]
    return content, pairs


def fit(pages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and of parent-child pairs from labelled pages.

    In a labelled page the attribute data-main="1" or "0" says whether an
    element and everything in it is content, up to the next such attribute.
    """
    data = []
    for page in pages:
        nodes, _ = read_page(page)
        labels = []
        for node in nodes:
            above = labels[node.parent] if node.parent >= 0 else 0
            labels.append(int(node.attributes.get("data-main", above)))
        matrix = np.zeros((len(nodes), len(FEATURES)))
        for k, node in enumerate(nodes):
            matrix[k, _features(node, k)] = 1
        parents = [n.parent for n in nodes]
        seen = np.zeros((2, 2))
        for k in range(1, len(nodes)):
            seen[labels[parents[k]], labels[k]] += 1
        data.append((matrix, parents, np.array(labels), seen))
    weights, pair = np.zeros(len(FEATURES)), np.zeros((2, 2))
    own_speed, pair_speed = np.zeros(len(FEATURES)), np.zeros((2, 2))
    total = sum(len(d[1]) for d in data)
    for _ in range(STEPS):
        own_step, pair_step = -DECAY * total * weights, -DECAY * total * pair
        for matrix, parents, labels, seen in data:
            content, pairs = marginals(matrix @ weights, parents, pair)
            own_step = own_step + (labels - content) @ matrix
            pair_step = pair_step + seen - pairs
        # Steps far longer than this overshoot and never settle.
        own_speed, pair_speed = MOMENTUM * own_speed + RATE * own_step / total, MOMENTUM * pair_speed + RATE * pair_step / total
        weights, pair = weights + own_speed, pair + pair_speed
    return weights, pair


@functools.cache
def default_model() -> tuple[np.ndarray, np.ndarray]:
    """The model fitted to the labelled pages that come with this package."""
    return fit(LABELLED_PAGES.read_text(encoding="utf-8").split("<!-- next page -->"))


def extract(html: str | None, model: tuple[np.ndarray, np.ndarray]) -> str:
    """The texts of all content elements in page order, joined by one space."""
    nodes, texts = read_page(html)
    weights, pair = model
    own = np.array([weights[_features(n, k)].sum() for k, n in enumerate(nodes)])
    content, _ = marginals(own, [n.parent for n in nodes], pair)
    return " ".join(text for k, text in texts if content[k] > 0.5)


def main_text(pages: DataFrame, html_col: str = "html", model: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """Add ``text``, the whole main text of every page, replacing a column of that name.

    Null, empty and text-free pages have an empty text. Repeated rows stay.
    """
    fitted = model or default_model()

    @F.pandas_udf("string")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([extract(h, fitted) for h in batch], dtype=object)

    return pages.withColumn("text", compute(F.col(f"`{html_col}`")))
