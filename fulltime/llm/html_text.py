"""Main text of web pages from a recurrent network over their blocks.

A page is read as a sequence of leaf blocks, each with the path of tags above it. A bidirectional
LSTM sees for every block a vector of its tag path (tag names, classes, ids and roles), a vector of
its hashed words, and its length and share of linked text. Reading the sequence in both directions,
it decides for each block whether it belongs to the article, given the whole page.

The network learns from generated page layouts (``layouts``), where the role of every block is
known: articles under many kinds of containers, between menus, banners, notices, adverts, forms,
sidebars, reader comments and footers.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fulltime.llm.batches import blocks as ranges
from fulltime.llm.batches import utf8

MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PARTS = re.compile(r"[a-z]+")
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style template noscript svg iframe object".split())
# elements whose content is not markup up to their closing tag, searched in the page itself: lower case can change its length
CLOSING = {tag: re.compile(f"</{tag}", re.I | re.A) for tag in HIDDEN | {"title", "textarea"}}
# an opening tag ends an open element of these kinds
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
        "th": ("td", "th"), "option": ("option",)}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
                           "main nav ol p pre section table ul".split())

PATH_SLOTS, WORD_SLOTS = 1024, 1024
PATH_SIZE, WORD_SIZE, HIDDEN_SIZE = 20, 8, 16
PAGES_AT_ONCE = 128


@dataclass
class Block:
    text: str
    path: frozenset[str]  # names of the tags above it, and of their classes, ids and roles
    linked: int  # characters inside links


def page_blocks(page: str) -> list[Block]:
    """The leaf blocks of a page in order, with white space collapsed and references decoded."""
    found: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    opened, above = Counter(), Counter()  # tags that are open, and the names that a block sees
    pieces: list[str] = []
    linked = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append(Block(text, frozenset(above), linked))
        pieces.clear()
        linked = 0

    def open_tag(tag: str, names: tuple[str, ...]) -> None:
        open_tags.append((tag, names))
        opened[tag] += 1
        if tag not in INLINE:
            above.update(names)

    def pop_to(names: tuple[str, ...], barrier: tuple[str, ...]) -> None:
        if not any(opened[n] for n in names):
            return
        for i in range(len(open_tags) - 1, -1, -1):
            if open_tags[i][0] in names:
                for tag, own in open_tags[i:]:
                    opened[tag] -= 1
                    for n in own if tag not in INLINE else ():
                        above[n] -= 1
                        if not above[n]:
                            del above[n]
                del open_tags[i:]
                return
            if open_tags[i][0] in barrier:
                return

    at, last = 0, page.rfind(">")
    while at <= last and (match := MARKUP.search(page, at)):
        if match.start() > at:
            pieces.append(page[at:match.start()])
            if opened["a"]:
                linked += match.start() - at
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if tag == "br":
            pieces.append(" ")
            continue
        if tag not in INLINE:
            close_block()
        if match[1]:
            pop_to((tag,), ())
            continue
        if tag in CLOSING:
            if not match[3].endswith("/"):
                end = CLOSING[tag].search(page, at)
                at = end.start() if end else len(page)
                open_tag(tag, ())
            continue
        if tag in VOID:
            continue
        if tag in ENDS_PARAGRAPH:
            pop_to(("p",), ("td", "th", "li", "div", "article", "section", "button"))
        elif tag in ENDS:
            pop_to(ENDS[tag], ("ul", "ol", "dl", "table", "select"))
        names = [tag]
        if match[3]:
            for groups in NAMES.findall(match[3]):
                names += ["." + part for part in NAME_PARTS.findall("".join(groups).lower())]
        open_tag(tag, tuple(names))
    pieces.append(page[at:].partition("<!--")[0])  # a comment without an end hides the rest
    close_block()
    return found


def slot(name: str, slots: int) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % slots


@dataclass
class Sequences:
    """Blocks of several pages, one after the other."""

    path: np.ndarray  # (entry, slot) pairs as two rows
    words: np.ndarray
    shape: np.ndarray
    counts: np.ndarray


def describe(pages: list[list[Block]]) -> Sequences:
    """Features of blocks: their tags, words, length, links and last character."""
    path, path_sizes, words, word_sizes, shape = [], [], [], [], []
    paths: dict[frozenset[str], list[int]] = {}
    known: dict[str, int] = {}
    for b in (b for page in pages for b in page):
        if (slots := paths.get(b.path)) is None:
            slots = paths[b.path] = [slot(name, PATH_SLOTS) for name in b.path]
        path += slots
        path_sizes.append(len(slots))
        size = len(b.text)
        own = set(b.text.lower().split())
        for word in own:
            if (number := known.get(word)) is None:
                number = known[word] = slot(word.strip(".,:;!?"), WORD_SLOTS)
            words.append(number)
        word_sizes.append(len(own))
        shape.append((size, b.linked / size, 1.0, b.text[-1] in ".!?:\"”"))
    shapes = np.array(shape, np.float64).reshape(-1, 4)
    shapes[:, 0], shapes[:, 1] = np.log1p(shapes[:, 0]) / 6, np.minimum(shapes[:, 1], 1)
    every = np.arange(len(shape))
    return Sequences(np.stack([np.repeat(every, np.array(path_sizes, np.int64)), np.array(path, np.int64)]),
                     np.stack([np.repeat(every, np.array(word_sizes, np.int64)), np.array(words, np.int64)]), shapes,
                     np.array([len(p) for p in pages], np.int64))


def summed(table: np.ndarray, entries: np.ndarray, n: int, mean: bool) -> tuple[np.ndarray, np.ndarray]:
    """Sum (or mean) of table rows for each block, and the factor each entry came in with."""
    factor = np.ones(entries.shape[1])
    if mean:
        factor = 1 / np.maximum(np.bincount(entries[0], minlength=n), 1)[entries[0]]
    out = np.zeros((n, table.shape[1]))
    if entries.shape[1]:
        rows = table[entries[1]] * factor[:, None]
        first = np.flatnonzero(np.append(True, entries[0][1:] != entries[0][:-1]))
        out[entries[0][first]] = np.add.reduceat(rows, first, axis=0)
    return out, factor


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


@dataclass
class Network:
    path: np.ndarray
    words: np.ndarray
    ahead_in: np.ndarray
    ahead_state: np.ndarray
    back_in: np.ndarray
    back_state: np.ndarray
    out: np.ndarray

    @staticmethod
    def fresh(seed: int) -> Network:
        g, size = np.random.default_rng(seed), PATH_SIZE + WORD_SIZE + 4
        return Network(g.normal(0, 0.3, (PATH_SLOTS, PATH_SIZE)), g.normal(0, 0.02, (WORD_SLOTS, WORD_SIZE)),
                       *[g.normal(0, 0.25, (rows, 4 * HIDDEN_SIZE)) for rows in (size, HIDDEN_SIZE) * 2],
                       g.normal(0, 0.3, 2 * HIDDEN_SIZE + size))

    def read(self, s: Sequences, keep: bool = False):
        """Log-odds of every block being article text, and what learning needs of the way there."""
        n = len(s.shape)
        path, _ = summed(self.path, s.path, n, False)
        words, factor = summed(self.words, s.words, n, True)
        x = np.hstack([np.tanh(path), words, s.shape])
        starts = np.concatenate([[0], np.cumsum(s.counts)[:-1]]).astype(np.int64)
        order = np.argsort(-s.counts, kind="stable")
        starts, counts = starts[order], s.counts[order]
        longest = int(counts[0]) if len(counts) else 0
        active = [int(np.searchsorted(-counts, -t, "left")) for t in range(longest)]
        # a step of each direction: the rows of all pages that are that long
        steps = [[starts[:a] + t for t, a in enumerate(active)],
                 [starts[:a] + counts[:a] - 1 - t for t, a in enumerate(active)]]
        states, traces = [], []
        for rows, w_in, w_state in zip(steps, (self.ahead_in, self.back_in), (self.ahead_state, self.back_state)):
            gates, state = x @ w_in, np.zeros((n, HIDDEN_SIZE))
            h = c = np.zeros((len(counts), HIDDEN_SIZE))
            trace = []
            for at in rows:
                h, c = h[:len(at)], c[:len(at)]
                z = gates[at] + h @ w_state
                i, f, o = (sigmoid(z[:, k * HIDDEN_SIZE:(k + 1) * HIDDEN_SIZE] + (k == 1)) for k in range(3))
                g = np.tanh(z[:, 3 * HIDDEN_SIZE:])
                new = f * c + i * g
                if keep:
                    trace.append((at, h, c, i, f, o, g, np.tanh(new)))
                h, c = o * np.tanh(new), new
                state[at] = h
            states.append(state)
            traces.append(trace)
        top = np.hstack([*states, x])
        return top @ self.out, (x, factor, top, traces) if keep else None

    def slopes(self, s: Sequences, labels: np.ndarray) -> Network:
        """Gradient of the mean log-likelihood of the labels, by backpropagation through both directions."""
        odds, (x, factor, top, traces) = self.read(s, keep=True)
        error = (labels - sigmoid(odds)) / len(labels)
        d_top = error[:, None] * self.out
        d_x, d_weights = d_top[:, 2 * HIDDEN_SIZE:].copy(), []
        for k, (w_in, w_state) in enumerate(((self.ahead_in, self.ahead_state), (self.back_in, self.back_state))):
            d_out = d_top[:, k * HIDDEN_SIZE:(k + 1) * HIDDEN_SIZE]
            d_z, d_state = np.zeros((len(x), 4 * HIDDEN_SIZE)), np.zeros_like(w_state)
            d_h = d_c = np.zeros((0, HIDDEN_SIZE))
            for at, h, c, i, f, o, g, squashed in reversed(traces[k]):
                grown = np.zeros((len(at) - len(d_h), HIDDEN_SIZE))  # pages whose last step this is
                d_h, d_c = np.vstack([d_h, grown]) + d_out[at], np.vstack([d_c, grown])
                d_c = d_c + d_h * o * (1 - squashed**2)
                z = np.hstack([d_c * g * i * (1 - i), d_c * c * f * (1 - f), d_h * squashed * o * (1 - o),
                               d_c * i * (1 - g**2)])
                d_state += h.T @ z
                d_z[at] = z
                d_h, d_c = z @ w_state.T, d_c * f
            d_weights += [x.T @ d_z, d_state]
            d_x += d_z @ w_in.T
        d_path, d_words = np.zeros_like(self.path), np.zeros_like(self.words)
        np.add.at(d_path, s.path[1], (d_x[:, :PATH_SIZE] * (1 - x[:, :PATH_SIZE]**2))[s.path[0]])
        np.add.at(d_words, s.words[1], d_x[:, PATH_SIZE:PATH_SIZE + WORD_SIZE][s.words[0]] * factor[:, None])
        return Network(d_path, d_words, *d_weights, top.T @ error)


ARTICLE = ["<article>", "<main>", "<div class='content'>", "<div class='article-body'>", "<div class='post'>",
           "<div id='main'>", "<section class='story'>", "<div class='entry-content'>", "<main><article>",
           "<div class='page'><div class='text'>", "<div role='main'>", "<div>", "<table><tr><td>"]
# the containers of what is not the article, with words that are typical of them
OTHERS = {
    "menu": (["<nav>", "<div class='menu'>", "<ul class='nav navbar'>", "<div id='navigation'>", "<div class='breadcrumb'>"],
             "home about contact news products login search blog help more next previous"),
    "header": (["<header>", "<div class='header'>", "<div id='masthead'>", "<div class='top banner'>"],
               "welcome home site official search login sign"),
    "footer": (["<footer>", "<div class='footer'>", "<div id='footer'>", "<div class='copyright'>", "<div class='bottom'>"],
               "© copyright rights reserved privacy policy terms imprint contact"),
    "sidebar": (["<aside>", "<div class='sidebar'>", "<div id='right-column'>", "<div class='widget'>", "<div class='related'>"],
                "related popular recent archive tags categories read also most trending"),
    "notice": (["<div class='cookie'>", "<div class='notice'>", "<div id='consent'>", "<div class='alert popup'>", "<div role='alert'>"],
               "cookies cookie accept we use privacy policy consent browser settings agree"),
    "advert": (["<div class='ad'>", "<div class='ads'>", "<div class='advert'>", "<div class='sponsored'>", "<div class='promo'>",
                "<div id='banner-ad'>", "<ins class='adsbygoogle'>"], "advertisement sponsored buy now offer free sale order shipping save"),
    "form": (["<form>", "<div class='newsletter'><form>", "<form class='search'>", "<form id='login'>"],
             "subscribe email name password submit search send newsletter"),
    "comments": (["<section class='comments'>", "<div id='comments'>", "<ol class='comment-list'>", "<div class='discussion replies'>",
                  "<div id='disqus-thread' class='comment'>"], "comments comment reply says said posted post ago anonymous likes"),
    "share": (["<div class='share'>", "<div class='social'>", "<ul class='sharing buttons'>"], "share tweet email print facebook"),
}


def filler(g: random.Random, low: int, high: int) -> str:
    words = ["".join(g.choice("aeioutnrslhdcmäéñ") for _ in range(g.randint(1, 10))) for _ in range(g.randint(low, high))]
    return " ".join(words).capitalize() + g.choice([".", ".", ".", "", "!", "?"])


def closing(opening: str) -> str:
    return "".join(f"</{t}>" for t in reversed(re.findall(r"<(\w+)", opening)))


def layout(g: random.Random) -> tuple[str, set[str]]:
    """A made-up page, and the texts of its article blocks."""
    wanted: set[str] = set()

    def other(kind: str) -> str:
        containers, words = OTHERS[kind]
        opening, parts = g.choice(containers), []
        if kind in ("notice", "advert", "comments") and g.random() < 0.2:
            # a container that tells nothing: the words have to
            for _ in range(g.randint(1, 2)):
                text = [w for _ in range(g.randint(1, 8)) for w in (*g.sample(words.split(), g.randint(2, 4)),
                                                                   *filler(g, 2, 6).split())]
                parts.append(f"<p>{' '.join(text).capitalize()}.</p>")
            return f"<div>{''.join(parts)}</div>"
        for _ in range(g.randint(1, 7 if kind in ("menu", "comments", "sidebar") else 3)):
            own = " ".join(g.sample(words.split(), g.randint(0, 3)))
            text = f"{own} {filler(g, 1, 40 if kind == 'comments' else 4 if kind == 'menu' else 14)}"
            if kind == "menu" or g.random() < (0.05 if kind == "comments" else 0.3):
                text = f"<a href='/x'>{text}</a>"
            parts.append(g.choice([f"<li>{text}</li>", f"<p>{text}</p>", f"<div>{text}</div>"]) if g.random() < 0.8 else text)
        return opening + "".join(parts) + closing(opening)

    def own(tag: str, low: int, high: int) -> str:
        text = filler(g, low, high)
        if g.random() < 0.15:  # articles speak of such things too
            text = f"{' '.join(g.sample(OTHERS[g.choice(list(OTHERS))][1].split(), 2))} {text}"
        if g.random() < 0.05:
            text = f"{text} <a href='/y'>{filler(g, 1, 3)}</a>"
        wanted.add(" ".join(re.sub("<[^>]*>", "", text).split()))
        return f"<{tag}>{text}</{tag}>"

    opening = g.choice(ARTICLE)
    body = [own(g.choice(["h1", "h1", "h2"]), 1, g.choice([1, 6, 14]))] if g.random() < 0.9 else []
    for _ in range(g.choice([0, 1, 2, 4, 8, 12, 20])):
        body.append(own(g.choice(["p"] * 8 + ["h2", "h3", "li", "blockquote", "pre"]), 1, g.choice([1, 1, 3, 12, 60, 90])))
        if g.random() < 0.06:
            body.append(other(g.choice(["advert", "share", "sidebar", "form"])))
    if not body:
        body = [own("p", 1, 60)]
    before = [k for k in ("notice", "header", "menu", "advert", "form", "sidebar") if g.random() < 0.45]
    after = [k for k in ("share", "comments", "sidebar", "advert", "form", "menu", "notice", "footer") if g.random() < 0.4]
    page = "".join(map(other, before)) + opening + "".join(body) + closing(opening) + "".join(map(other, after))
    return f"<html><body>{page}</body></html>", wanted


@lru_cache(maxsize=4)
def train(pages: int = 2500, passes: int = 9, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network to ``pages`` generated layouts; the same arguments give the same network."""
    g = random.Random(seed)
    examples = []
    for _ in range(pages):
        page, wanted = layout(g)
        found = page_blocks(page)
        examples.append((found, [b.text in wanted for b in found]))
    network = Network.fresh(seed)
    lots = [(describe([e[0] for e in lot]), np.array([y for e in lot for y in e[1]], float))
            for lot in (examples[i:i + 50] for i in range(0, pages, 50))]
    names = [f.name for f in fields(Network)]
    m, v = ({n: np.zeros_like(getattr(network, n)) for n in names} for _ in range(2))
    step = 0
    for turn in range(passes):
        for s, labels in g.sample(lots, len(lots)):
            step += 1
            slopes = network.slopes(s, labels)
            for n in names:
                d = getattr(slopes, n) - 1e-5 * getattr(network, n)
                m[n], v[n] = 0.9 * m[n] + 0.1 * d, 0.99 * v[n] + 0.01 * d * d
                move = m[n] / (1 - 0.9**step) / (np.sqrt(v[n] / (1 - 0.99**step)) + 1e-8)
                setattr(network, n, getattr(network, n) + rate * (1 - turn / passes) * move)
    return network


def main_texts(pages: list[str], network: Network) -> list[str]:
    """The article blocks of each page, joined by line ends."""
    found = [page_blocks(page) for page in pages]
    odds, _ = network.read(describe(found))
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in found])])
    return ["\n".join(b.text for b, o in zip(page, odds[a:]) if o > 0) for page, a in zip(found, bounds)]


def extract_text(pages: DataFrame, network: Network) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    ``text`` is empty for a null or empty page and for one without an article; ``n_chars`` counts its
    code points. Repeated rows each get a row. One pass over whole pages, without a shuffle.
    """
    shared = pages.sparkSession.sparkContext.broadcast(network)  # of fixed size

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = [p.decode("utf-8", "replace") for p in utf8(batch.column("html"))]
            texts = [t for a, b in ranges([1] * len(sources), PAGES_AT_ONCE)
                     for t in main_texts(sources[a:b], shared.value)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
