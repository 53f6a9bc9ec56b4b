"""Main text of web pages: a recurrent network labels every block of a page in the context of all others.

A page becomes the sequence of its leaf blocks (runs of text between block-level tags), each with the path of tags
above it, including class and id names. Hashed path parts and hashed words are embedded, and a bidirectional LSTM
reads the sequence, so the label of a block depends on the whole page. The network is trained on invented pages of two
kinds: ``made_up_page`` composes them from the usual markup of articles and of everything around them, and on those of
``plain_page`` the markup says little, so that links, sentences and telling words have to decide.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seasonscope.llm.batches import by_length

PATH_BUCKETS, WORD_BUCKETS = 2048, 8192
_EMBEDDED, _HIDDEN = 16, 16
_REMEMBERED = 200_000
#: Blocks of all pages that are read together.
BLOCKS_AT_ONCE = 20_000

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_SPLIT_NAME = re.compile(r"[^a-z]+")
_HREF = re.compile(r"(?:^|\s)href\s*=", re.IGNORECASE)
_ENDS_SENTENCE = re.compile(r"[.!?…。！？।؟][\"'”’»)\]]*\Z")
_PUNCTUATION = ".,:;!?…\"'“”‘’«»()[]"
#: Elements whose content is not text to read.
_SKIPPED = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "textarea", "select", "title"}
#: Those of them after which a page goes on even if they are never closed.
_MAY_STAY_OPEN = ("svg", "object", "canvas", "select")
_MAY_STAY_OPEN_TAG = re.compile(
    rf"<(/?)({'|'.join(_MAY_STAY_OPEN)})(?=[\s/>])((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL | re.IGNORECASE
)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br",
}
_ENDS_PARAGRAPH = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


def closed_elements(page: str) -> dict[int, int]:
    """Where the content of each svg, object, canvas and select begins, and where its own end tag ends.

    Elements without an end tag of their own are left out, and so is a self-closed svg.
    """
    opened, ends = {name: [] for name in _MAY_STAY_OPEN}, {}
    for tag in _MAY_STAY_OPEN_TAG.finditer(page):
        name = tag[2].lower()
        if tag[1]:
            if opened[name]:
                ends[opened[name].pop()] = tag.end()
        elif name != "svg" or not tag[3].endswith("/"):
            opened[name].append(tag.end())
    return ends


def blocks_of(page: str | None) -> list[tuple[tuple[str, ...], str]]:
    """Leaf blocks in page order: the parts of the tag path above each, and its text.

    The path of a block that is mostly links ends in ``a``.
    Character references are decoded and white space is turned into single spaces. Unclosed tags are tolerated: a
    closing tag ends everything opened since, and a new paragraph or list item ends the one before.
    """
    blocks, parts, stack, at, closed = [], [], [], 0, None
    page, in_link, linked = page or "", False, 0

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            link = ("a",) if 2 * linked > len(text) else ()
            blocks.append((tuple(part for _, own in stack for part in own) + link, text))
        parts.clear()
        linked = 0

    while at < len(page):
        tag = _TAG.search(page, at)
        parts.append(page[at : tag.start() if tag else len(page)])
        if in_link:
            linked += len(parts[-1].strip())
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in _SKIPPED and not tag[1]:
            if name in _MAY_STAY_OPEN:
                closed = closed_elements(page) if closed is None else closed
                at = closed.get(at, at)
            else:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            parts.append(" ")
            continue
        if name in _INLINE:
            if name == "br":
                parts.append(" ")
            if name == "a":
                in_link = not tag[1] and bool(_HREF.search(tag[3]))
            continue
        finish()
        if tag[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name not in _VOID and not tag[3].endswith("/"):
            if name in _ENDS_PARAGRAPH and stack and stack[-1][0] == name:
                stack.pop()
            named = [n for found in _NAMES.findall(tag[3]) for n in _SPLIT_NAME.split("".join(found).lower()) if n]
            stack.append((name, (name, *(f".{n}" for n in named))))
    finish()
    return blocks


def hashed(text: str, buckets: int) -> int:
    return zlib.crc32(text.encode("utf-8", "surrogatepass")) % buckets


class Buckets(dict):
    """Hash buckets of words without the punctuation around them, remembered up to a fixed number."""

    def __missing__(self, word: str) -> int:
        found = hashed(word.lower().strip(_PUNCTUATION), WORD_BUCKETS)
        if len(self) < _REMEMBERED:
            self[word] = found
        return found


def mean_embeddings(members: Sequence, embeddings: np.ndarray) -> np.ndarray:
    """Mean embedding of each block's ``members``; zeros if it has none."""
    sizes = np.array([len(m) for m in members])
    means, some = np.zeros((len(sizes), _EMBEDDED)), sizes > 0
    if some.any():
        starts = np.cumsum(sizes) - sizes
        each = embeddings[np.concatenate(members).astype(np.int64)]
        means[some] = np.add.reduceat(each, starts[some]) / sizes[some, None]
    return means


def embedding_gradient(members: Sequence, of_means: np.ndarray, buckets: int) -> np.ndarray:
    """Gradient of the embeddings whose means over each block's ``members`` have the gradients ``of_means``."""
    sizes = np.array([len(m) for m in members])
    shares = np.repeat(of_means / np.maximum(sizes, 1)[:, None], sizes, axis=0)
    cells = np.concatenate(members).astype(np.int64)[:, None] * _EMBEDDED + np.arange(_EMBEDDED)
    return np.bincount(cells.ravel(), shares.ravel(), buckets * _EMBEDDED).reshape(buckets, _EMBEDDED)


@dataclass
class BlockLabeller:
    """Embeddings of path parts and words, one LSTM per direction, and a logistic output for "main text"."""

    paths: np.ndarray
    words: np.ndarray
    gates: list[np.ndarray]
    output: np.ndarray

    @classmethod
    def untrained(cls, random: np.random.Generator) -> BlockLabeller:
        inputs = 2 * _EMBEDDED + 1
        gates = [random.normal(0, 0.2, (inputs + _HIDDEN + 1, 4 * _HIDDEN)) for _ in range(2)]
        for g in gates:
            g[-1, _HIDDEN : 2 * _HIDDEN] = 1.0  # remember by default
        return cls(
            random.normal(0, 0.5, (PATH_BUCKETS, _EMBEDDED)), random.normal(0, 0.1, (WORD_BUCKETS, _EMBEDDED)), gates,
            random.normal(0, 0.2, 2 * _HIDDEN + 1),
        )

    def inputs(self, page: list[tuple[list[int], np.ndarray]]) -> np.ndarray:
        """One row per block: mean path embedding, mean word embedding, length."""
        if not page:
            return np.empty((0, 2 * _EMBEDDED + 1))
        paths, words = zip(*page)
        lengths = np.log1p([len(w) for w in words])[:, None] / 4
        return np.concatenate([mean_embeddings(paths, self.paths), mean_embeddings(words, self.words), lengths], axis=1)

    def _run(self, gates: np.ndarray, x: np.ndarray, mask: np.ndarray, training: bool) -> tuple[np.ndarray, list]:
        """States of one direction for ``x`` (time, pages, inputs), and what training needs of each step."""
        h, c = np.zeros((2, x.shape[1], _HIDDEN))
        states, steps, n = np.zeros((*x.shape[:2], _HIDDEN)), [], x.shape[2]
        given = x @ gates[:n] + gates[-1]
        for t in range(len(x)):
            raw = given[t] + h @ gates[n:-1]
            i, f, o = (1 / (1 + np.exp(-np.clip(raw[:, k * _HIDDEN : (k + 1) * _HIDDEN], -30, 30))) for k in range(3))
            g = np.tanh(raw[:, 3 * _HIDDEN :])
            new, on = f * c + i * g, mask[t][:, None]
            if training:
                steps.append((h, c, i, f, o, g, np.tanh(new)))
            h, c = np.where(on, o * np.tanh(new), h), np.where(on, new, c)
            states[t] = h
        return states, steps

    def _both(self, pages: list[np.ndarray], training: bool = True) -> tuple:
        """Pages padded to one length, forwards and (each from its own end) backwards."""
        longest = max(map(len, pages))
        x, mask = np.zeros((longest, len(pages), 2 * _EMBEDDED + 1)), np.zeros((longest, len(pages)), dtype=bool)
        for k, page in enumerate(pages):
            x[: len(page), k], mask[: len(page), k] = page, True
        forward, steps = self._run(self.gates[0], x, mask, training)
        backward, back_steps = self._run(self.gates[1], x[::-1], mask[::-1], training)
        states = np.concatenate([forward, backward[::-1], np.ones((*x.shape[:2], 1))], axis=2)
        return x, mask, states, steps, back_steps

    def is_main(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text; pages of similar length are read together."""
        result: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(pages)
        order, at = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k])), 0
        while at < len(order):
            group = order[at : at + max(1, min(512, BLOCKS_AT_ONCE // len(pages[order[at]])))]
            group = [k for k in group if len(pages[k]) <= 1.3 * len(pages[group[0]]) + 4]
            states = self._both([pages[k] for k in group], training=False)[2]
            for column, k in enumerate(group):
                result[k] = states[: len(pages[k]), column] @ self.output > 0
            at += len(group)
        return result

    def _gradient(self, gates: np.ndarray, x: np.ndarray, mask: np.ndarray, steps: list, d_states: np.ndarray):
        """Backpropagation through time: gradients of the gates and of the inputs."""
        d_gates, d_x, n = np.zeros_like(gates), np.zeros_like(x), x.shape[2]
        d_h, d_c = np.zeros((2, x.shape[1], _HIDDEN))
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, squashed = steps[t]
            on = mask[t][:, None]
            d_h = d_h + d_states[t]
            inner = on * d_h
            cell = on * d_c + inner * o * (1 - squashed**2)
            raw = np.concatenate([
                cell * g * i * (1 - i), cell * c * f * (1 - f), inner * squashed * o * (1 - o), cell * i * (1 - g**2)
            ], axis=1)
            d_gates[:n] += x[t].T @ raw
            d_gates[n:-1] += h.T @ raw
            d_gates[-1] += raw.sum(axis=0)
            d_x[t] = raw @ gates[:n].T
            d_h = np.where(on, raw @ gates[n:-1].T, d_h)
            d_c = np.where(on, cell * f, d_c)
        return d_gates, d_x

    def train(self, pages: list[list[tuple[list[int], np.ndarray]]], labels: list[np.ndarray], batch: int = 64, passes: int = 2) -> None:
        """Passes of Adam over the pages, with steps that shrink towards the end."""
        weights = [self.paths, self.words, *self.gates, self.output]
        mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
        starts = list(range(0, len(pages), batch)) * passes
        for step, at in enumerate(starts, start=1):
            chosen = pages[at : at + batch]
            x, mask, states, steps, back_steps = self._both([self.inputs(p) for p in chosen])
            truth = np.zeros(mask.shape)
            for k, own in enumerate(labels[at : at + batch]):
                truth[: len(own), k] = own
            error = (1 / (1 + np.exp(-np.clip(states @ self.output, -30, 30))) - truth) * mask / mask.sum()
            d_states = error[..., None] * self.output
            forward, d_x = self._gradient(self.gates[0], x, mask, steps, d_states[..., :_HIDDEN])
            backward, d_back = self._gradient(
                self.gates[1], x[::-1], mask[::-1], back_steps, d_states[::-1, :, _HIDDEN:-1]
            )
            d_x = d_x + d_back[::-1]
            of_blocks = np.concatenate([d_x[: len(page), k] for k, page in enumerate(chosen)])
            d_paths = embedding_gradient([path for page in chosen for path, _ in page], of_blocks[:, :_EMBEDDED], PATH_BUCKETS)
            d_words = embedding_gradient([words for page in chosen for _, words in page], of_blocks[:, _EMBEDDED:-1], WORD_BUCKETS)
            gradients = [d_paths, d_words, forward, backward, np.einsum("tp,tph->h", error, states)]
            for w, g, m, s in zip(weights, gradients, mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= 0.02 * min(1, 1.5 * (1 - step / (len(starts) + 1))) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)


_ARTICLE_TAGS = ["article", "main", "section", "div"]
_ARTICLE_NAMES = ["", "content", "post", "entry", "article", "story", "body", "text", "main"]
_AROUND = {
    "nav": ["", "menu", "navbar", "breadcrumb"], "header": ["", "site", "top", "masthead"], "aside": ["", "sidebar"],
    "footer": ["", "site", "bottom"], "form": ["", "search", "login", "newsletter"],
    "div": [
        "ad", "ads", "advert", "advertisement", "banner", "promo", "sponsored", "sidebar", "menu", "nav", "navigation",
        "breadcrumbs", "footer", "header", "cookie", "notice", "consent", "popup", "comments", "comment", "related",
        "share", "social", "newsletter", "subscribe", "widget", "pagination", "tags", "login",
    ],
    "section": ["comments", "comment", "related", "promo", "newsletter", "notice", "replies"],
    "ul": ["menu", "nav", "breadcrumb", "share", "pagination"], "ol": ["comments", "breadcrumb"],
}


#: Words that mark menus, notices, adverts, forms, comments and page ends, in English, German, Spanish and French.
_TELLING = {
    "menu": "home about contact login register account search menu help archive startseite kontakt anmelden suche inicio "
            "contacto buscar accueil connexion recherche",
    "notice": "cookie cookies consent accept reject privacy settings zustimmen ablehnen datenschutz aceptar privacidad accepter",
    "advert": "advertisement sponsored ad anzeige werbung publicidad publicité buy shop sale discount",
    "form": "subscribe newsletter email password submit sign abonnieren suscríbete inscription",
    "comments": "comments comment reply replies kommentare antworten comentarios responder commentaires répondre",
    "related": "related popular share tweet facebook twitter tags follow trending",
    "end": "© copyright rights reserved imprint terms impressum agb legal mentions",
}
_TELLING = {kind: words.split() for kind, words in _TELLING.items()}

MadeUpPage = tuple[list[tuple[tuple[str, ...], str]], np.ndarray]


def made_up_words(random: np.random.Generator, least: int, most: int, stops: float, telling: tuple[list[str], float] = ([], 0)) -> str:
    """Words without meaning, some share of them telling ones; ``stops`` is the chance that they end as a sentence.

    Now and then one word is repeated throughout, which must not sway the label.
    """
    words = [f"w{n}" for n in random.integers(0, 50_000, random.integers(least, most)).tolist()]
    words = [words[0]] * len(words) if random.random() < 0.05 else words
    if telling[1]:
        for k in np.flatnonzero(random.random(len(words)) < telling[1]):
            words[k] = telling[0][random.integers(len(telling[0]))]
    return " ".join(words) + ("." if random.random() < stops else "")


def made_up_page(random: np.random.Generator) -> MadeUpPage:
    """Blocks of an invented page and whether each is main text; words tell nothing here, so markup has to decide."""
    pick = lambda options: options[random.integers(len(options))]
    named = lambda tag, name: (tag, f".{name}") if name else (tag,)
    link = lambda chance: ("a",) if random.random() < chance else ()
    # Words that tell on other pages are as frequent in the article as around it.
    said = lambda *lengths: made_up_words(random, *lengths, (_TELLING[pick(list(_TELLING))], pick([0, 0, 0, 0.1, 1])))
    outer = ("html", "body", *pick([(), (), ("div",), ("div", ".page"), ("div", ".wrapper"), ("div", ".container")]))

    def around(path: tuple[str, ...]) -> list[tuple[tuple[str, ...], str, bool]]:
        tag = pick(list(_AROUND))
        path = (*path, *named(tag, pick(_AROUND[tag])))
        inner, links, stops = pick([(), ("p",), ("ul", "li"), ("div",), ("h3",), ("li",), ("div", "p")]), pick([0, 0, 1]), pick([0, 0.5, 1])
        return [
            ((*path, *inner, *link(links)), said(1, pick([4, 12, 60]), stops), False)
            for _ in range(random.integers(1, 9))
        ]

    tag = pick(_ARTICLE_TAGS)
    own = (*outer, *pick([(), (), ("main",)]), *named(tag, pick(_ARTICLE_NAMES[1:] if tag in ("div", "section") else _ARTICLE_NAMES)))
    article = []
    if random.random() < 0.8:
        article.append(((*own, *pick([("h1",), ("h1",), ("header", "h1")])), said(1, 14, 0.4), True))
    for _ in range(random.integers(1, 14)):
        inner = pick([("p",), ("p",), ("p",), ("p",), (), ("h2",), ("ul", "li"), ("blockquote", "p"), ("div", "p"), ("pre",),
                      ("table", "tr", "td"), ("figure", "figcaption"), ("section", "p"), ("ol", "li")])
        article.append(((*own, *inner, *link(0.05)), said(1, pick([2, 6, 40, 150]), 0.7), True))
        if random.random() < 0.06:
            article += around(own)
    rows = [b for _ in range(random.integers(0, 4)) for b in around(outer)] + article
    rows += [b for _ in range(random.integers(0, 4)) for b in around(outer)]
    return [(path, words) for path, words, _ in rows], np.array([main for *_, main in rows])


def plain_page(random: np.random.Generator) -> MadeUpPage:
    """Like ``made_up_page``, but the article has no telling markup, and mostly nothing around it has."""
    pick = lambda options: options[random.integers(len(options))]
    letters = lambda: "".join(chr(97 + n) for n in random.integers(0, 26, random.integers(1, 6)))
    classes = [letters() for _ in range(random.integers(1, 12))] if random.random() < 0.7 else []
    styled = lambda tag: (tag, *(f".{pick(classes)}" for _ in range(random.integers(0, 4)) if classes))
    outer = ("html", "body", *(part for _ in range(random.integers(0, 3)) for part in styled("div")))
    marked_up = random.random() < 0.4

    def around(kinds: list[str]) -> list[tuple[tuple[str, ...], str, bool]]:
        kind, tag = pick(kinds), pick(list(_AROUND))
        path = (*outer, tag, f".{pick(_AROUND[tag])}") if marked_up and _AROUND[tag][0] else (*outer, *styled("div"))
        leaf, words = pick([(), styled("p"), styled("div"), ("ul", "li")]), _TELLING[kind]
        short = lambda link: ((*path, *leaf, *(("a",) if link else pick([(), ("button",)]))), made_up_words(random, 1, 5, 0.1, (words, 0.6)), False)
        if kind in ("menu", "related", "end"):
            return [((*path, *leaf), made_up_words(random, 1, 9, 0.3, (words, 0.5)), False)] * (kind == "end") + [
                short(True) for _ in range(random.integers(kind != "end", 9))
            ]
        said = [((*path, *leaf), made_up_words(random, 3, 40, 0.9, (words, pick([0.2, 0.4]))), False)]
        if kind == "comments":
            heading = ((*path, *leaf), made_up_words(random, 1, 3, 0, (words, 1)), False)
            return [heading] + [b for _ in range(random.integers(1, 5)) for b in (*said, short(True))]
        return said + [short(random.random() < 0.5) for _ in range(random.integers(0, 3))]

    own = (*outer, *(part for _ in range(random.integers(0, 3)) for part in styled("div")))
    text, article = pick([styled("p"), styled("p"), styled("div")]), []
    if random.random() < 0.8:
        article.append(((*own, *pick([("h1",), styled("h1"), styled("h2"), styled("div")])), made_up_words(random, 2, 14, 0.2), True))
    for _ in range(random.integers(1, pick([2, 14, 14]))):
        if article and random.random() < 0.1:
            article.append(((*own, *pick([("h2",), ("h3",), ("ul", "li")])), made_up_words(random, 1, 9, 0.2), True))
        telling = (_TELLING[pick(list(_TELLING))], 0.01)
        article.append(((*own, *text), made_up_words(random, 5, pick([20, 60, 150]), 0.95, telling), True))
    rows = [b for _ in range(random.integers(0, 4)) for b in around(["menu", "menu", "notice", "advert", "form"])] + article
    rows += [b for _ in range(random.integers(0, 4)) for b in around([k for k in _TELLING if k != "menu"])]
    return [(path, words) for path, words, _ in rows], np.array([main for *_, main in rows])


def numbered(blocks: list[tuple[tuple[str, ...], str]], buckets: Buckets) -> list[tuple[list[int], np.ndarray]]:
    """Hash buckets of the path parts and of the words of each block; one that ends as a sentence has a part ``.`` more."""
    return [
        ([hashed(part, PATH_BUCKETS) for part in (*path, *("." if _ENDS_SENTENCE.search(text[-9:]) else ""))], np.array([buckets[w] for w in text.split()], dtype=np.int64))
        for path, text in blocks
    ]


@lru_cache(maxsize=1)
def trained_labeller(pages: int = 6000, seed: int = 5) -> BlockLabeller:
    random = np.random.default_rng(seed)
    labeller, buckets = BlockLabeller.untrained(random), Buckets()
    made = [(plain_page if k % 2 else made_up_page)(random) for k in range(pages)]
    labeller.train([numbered(blocks, buckets) for blocks, _ in made], [labels for _, labels in made])
    return labeller


def main_texts(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (``page_id, url, html``).

    ``text`` joins the page's main blocks by line feeds; ``n_chars`` counts its code points. A null or empty page, and one
    without main text, gives an empty text. Repeated rows are read each; null ids and addresses stay null; an
    empty table gives no rows; other columns are ignored.
    """
    labeller = labeller or trained_labeller()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets()
        for batch in by_length(batches, "html"):
            pages = [blocks_of(p) for p in batch.column("html").to_pylist()]
            main = labeller.is_main([labeller.inputs(numbered(blocks, buckets)) for blocks in pages])
            texts = [
                "\n".join(text for (_, text), keep in zip(blocks, kept, strict=True) if keep)
                for blocks, kept in zip(pages, main, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )
