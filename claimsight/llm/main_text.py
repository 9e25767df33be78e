"""Main text of web pages by a recurrent labeller of text blocks.

A page is cut into blocks, runs of text between block-level tags.  Each block is
described by the tags and class names above it, its hashed words, its length and
its share of link text.  A bidirectional LSTM reads all blocks of the page in
order and labels each one as article text or not, so a block is judged with the
whole page in view.

The labeller learns from the pages themselves: markup that names its own role
(``article``, ``nav``, ``class="comments"`` and so on) labels a bounded sample,
extended with rearranged pages whose blocks sit in other usual containers.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.words import iter_words

#: Pages the labeller is fitted on, at most, and rearranged pages added to them.
SAMPLE_PAGES, REARRANGED = 300, 600
HIDDEN, STEPS, BATCH = 16, 250, 32
#: Blocks that training looks at together; longer pages are learned from in several stretches.
STRETCH = 200
#: Bytes of markup cut at a time, and blocks labelled at a time, padding included; a longer page is taken alone.
TOGETHER, LABELLED = 4 << 20, 1 << 15
PATH_SIZE, WORD_SIZE = 96, 16
SIZE = PATH_SIZE + WORD_SIZE + 3

INLINE = frozenset(("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small "
                    "span strike strong sub sup time tt u var wbr").split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TEXT = frozenset("script style noscript template title head textarea select option button svg iframe".split())
#: Containers usual for text beside the article, and for the article, as tag and class names.
ASIDE = ("nav", "header", "footer", "aside", "form", "menu", "div ad", "div ads", "div advert", "div sponsored",
         "div promo", "div banner", "div cookie notice", "div cookie banner", "div notice", "div sidebar", "div menu",
         "ul menu", "div nav", "div navigation", "div header", "div footer", "div comments", "section comments",
         "div comment", "ol comments", "div related", "div share", "div social", "div newsletter", "div subscribe",
         "div breadcrumb", "div popup", "div widget", "div login", "div search")
ARTICLE = ("article", "main", "div article", "div content", "div post", "section content", "div entry content",
           "div story", "div main", "div text", "div body")
_NAMED_ASIDE = frozenset(word for name in ASIDE for word in name.split()[-1:])


@dataclass
class Block:
    path: tuple[str, ...]
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class _Cutter(HTMLParser):
    """Cuts a page into blocks; tags that are never closed end with their parent or a new paragraph."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str]] = []
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.open = [("html", "html")]  # an unclosed head ends here
        if tag not in INLINE:
            self.fresh = True
            while self.open and (self.open[-1][0] in INLINE or self.open[-1][0] == "p" or
                                 self.open[-1][0] == tag == "li"):
                self.open.pop()
        elif tag == "br":
            self.handle_data(" ")
        if tag not in VOID:
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            self.open.append((tag, " ".join([tag, *re.findall(r"[a-z]+", named.lower())])))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.fresh = True
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if any(tag in HIDDEN_TEXT for tag, _ in self.open):
            return
        if self.fresh:
            self.blocks.append(Block(tuple(name for tag, name in self.open if tag not in INLINE)))
            self.fresh = False
        self.blocks[-1].parts.append(data)
        if any(tag == "a" for tag, _ in self.open):
            self.blocks[-1].linked += len(data)


def cut_blocks(html: str | None) -> list[tuple[tuple[str, ...], str, float]]:
    """``(path, text, link share)`` of every block with text; white space runs are one space."""
    cutter = _Cutter()
    cutter.feed(html or "")
    cutter.close()
    return [(b.path, text, b.linked / len(text)) for b in cutter.blocks if (text := b.text())]


@lru_cache(maxsize=20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Hashed names of the tags and classes above a block."""
    out = np.zeros(PATH_SIZE, np.float32)
    for word in {word for name in path for word in name.split()} - {"html", "body"}:
        out[zlib.crc32(word.encode()) % PATH_SIZE] = 1
    return out


def _vectors(blocks: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    out = np.zeros((len(blocks), SIZE), np.float32)
    for i, (path, text, linked) in enumerate(blocks):
        out[i, :PATH_SIZE] = _path_vector(path)
        out[i, -3:] = np.log2(len(text) + 1) / 10, min(linked, 1.0), text[-1] in ".!?"
    for words in iter_words(pa.array([text for _, text, _ in blocks], pa.string())):
        key = words.owners() * WORD_SIZE + (words.hashes % np.uint64(WORD_SIZE)).astype(np.int64)
        counts = np.bincount(key, minlength=len(words) * WORD_SIZE).reshape(-1, WORD_SIZE)
        out[words.first:words.first + len(words), PATH_SIZE:-3] = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(weights: np.ndarray, x: np.ndarray, mask: np.ndarray, traced: bool) -> tuple[np.ndarray, list]:
    """One LSTM direction over ``x`` (time, page, feature); padding keeps the state.  Only training needs a trace."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    states, trace = np.empty((len(x), x.shape[1], HIDDEN), np.float32), []
    for t in range(len(x)):
        joined = np.concatenate([x[t], h, np.ones((len(h), 1), np.float32)], axis=1)
        gates = joined @ weights
        i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
        g = np.tanh(gates[:, 3 * HIDDEN:])
        keep = mask[t][:, None]
        new = f * c + i * g
        squashed = np.tanh(new)
        if traced:
            trace.append((joined, i, f, o, g, c, squashed, keep))
        c, h = np.where(keep, new, c), np.where(keep, o * squashed, h)
        states[t] = h
    return states, trace


def _back(weights: np.ndarray, trace: list, slopes: np.ndarray) -> np.ndarray:
    """Gradient of one direction's weights from the gradients of its states."""
    out = np.zeros_like(weights)
    dh = dc = np.zeros(slopes.shape[1:], np.float32)
    for t in range(len(trace) - 1, -1, -1):
        joined, i, f, o, g, c, squashed, keep = trace[t]
        dh = dh + slopes[t]
        through = np.where(keep, dh, 0)
        d = np.where(keep, dc, 0) + through * o * (1 - squashed ** 2)
        gates = np.concatenate([d * g * i * (1 - i), d * c * f * (1 - f), through * squashed * o * (1 - o),
                                d * i * (1 - g ** 2)], axis=1)
        out += joined.T @ gates
        dh = np.where(keep, 0, dh) + (gates @ weights.T)[:, SIZE:SIZE + HIDDEN]
        dc = np.where(keep, d * f, dc)
    return out


@dataclass
class Labeller:
    """Weights of both directions and of the output; a few kilobytes, shipped with every task."""

    forward: np.ndarray
    backward: np.ndarray
    out: np.ndarray

    def margins(self, x: np.ndarray, mask: np.ndarray, traced: bool = False) -> tuple[np.ndarray, tuple]:
        ahead, trace = _run(self.forward, x, mask, traced)
        behind, back_trace = _run(self.backward, x[::-1], mask[::-1], traced)
        both = np.concatenate([ahead, behind[::-1], np.ones((*mask.shape, 1), np.float32)], axis=2)
        return both @ self.out, (both, trace, back_trace)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block is article text, page by page; pages of similar length run together."""
        found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            # From the longest page down, so that the first one tells how many fit.
            count = max(1, LABELLED // len(pages[order[-1]]))
            group, order = order[-count:], order[:-count]
            margins, _ = self.margins(*_padded([pages[i] for i in group]))
            for k, i in enumerate(group):
                found[i] = margins[:len(pages[i]), k] > 0
        return found


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), SIZE), np.float32)
    mask = np.zeros(x.shape[:2], bool)
    for k, page in enumerate(pages):
        x[:len(page), k], mask[:len(page), k] = page, True
    return x, mask


def markup_label(path: tuple[str, ...]) -> bool:
    """Whether the tags and classes above a block name it as article text."""
    words = {word for name in path for word in name.split()}
    return bool(words & {"article", "main"}) and not words & _NAMED_ASIDE


def _rearranged(pages: list[list], random: np.random.Generator) -> tuple[list, np.ndarray]:
    """A page put together from blocks of others, in usual containers; made up for training."""
    texts = [block for k in random.integers(0, len(pages), 3) for block in pages[k]]
    container = str(random.choice(ARTICLE))
    blocks, labels = [], []
    for _ in range(random.integers(3, 9)):
        article = random.random() < 0.45
        beside = str(random.choice(ASIDE))
        inside = () if article else (beside,)
        above = (container,) if article or random.random() < 0.3 else ()
        wrapped = ("div wrapper",) if random.random() < 0.3 else ()
        for k in random.integers(0, len(texts), random.integers(1, 6)):
            tag = str(random.choice(["p", "p", "h", "li", "div", "blockquote"]))
            blocks.append((("html", "body", *wrapped, *above, *inside, tag), texts[k][1],
                           0.0 if article or random.random() < 0.5 else 1.0))
            labels.append(article)
    return blocks, np.array(labels)


def fit(htmls: list[str | None], seed: int = 0) -> Labeller:
    """Fit a labeller to pages labelled by their own markup."""
    random = np.random.default_rng(seed)
    size = SIZE + HIDDEN + 1
    model = Labeller(*(random.normal(0, 0.1, (size, 4 * HIDDEN)).astype(np.float32) for _ in range(2)),
                     random.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32))
    pages = [blocks for blocks in map(cut_blocks, htmls) if blocks] or [[(("html", "body", "p"), "text.", 0.0)]]
    known = [(blocks, np.array([markup_label(path) for path, _, _ in blocks])) for blocks in pages]
    known += [_rearranged(pages, random) for _ in range(REARRANGED)]
    data = [(_vectors(blocks[i:i + STRETCH]), labels[i:i + STRETCH]) for blocks, labels in known
            for i in range(0, len(blocks), STRETCH)]
    weights = [model.forward, model.backward, model.out]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        picked = [data[i] for i in random.integers(0, len(data), BATCH)]
        x, mask = _padded([vectors for vectors, _ in picked])
        target = np.zeros(mask.shape, np.float32)
        for k, (_, labels) in enumerate(picked):
            target[:len(labels), k] = labels
        margins, (both, trace, back_trace) = model.margins(x, mask, traced=True)
        slope = np.where(mask, _sigmoid(margins) - target, 0) / mask.sum()
        states = slope[..., None] * model.out
        slopes = [_back(model.forward, trace, states[..., :HIDDEN]),
                  _back(model.backward, back_trace, states[::-1, :, HIDDEN:2 * HIDDEN]),
                  np.einsum("tp,tpk->k", slope, both)]
        for w, d, m, v in zip(weights, slopes, first, second, strict=True):
            m += 0.1 * (d - m)
            v += 0.01 * (d * d - v)
            w -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def extract_main_text(pages: DataFrame, model: Labeller, html_col: str = "html") -> DataFrame:
    """Replace the HTML of every page by ``text``, its article blocks joined by line feeds.

    Null and empty pages, and pages without an article, have an empty text.  Repeated rows each give one.  A column named
    ``text`` is replaced, all others stay.  Memory follows the longest page, not the number of pages.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            piece = (np.cumsum(size) - size) // TOGETHER
            for begin, end in zip(*(np.searchsorted(piece, np.unique(piece), side) for side in ("left", "right")), strict=True):
                part = batch.slice(begin, end - begin)
                cut = [cut_blocks(html) for html in part.column(0).to_pylist()]
                flat = _vectors([block for blocks in cut for block in blocks])
                ends = np.cumsum([len(blocks) for blocks in cut])
                labels = model.label(np.split(flat, ends[:-1]))
                texts = ["\n".join(text for (_, text, _), yes in zip(blocks, keep, strict=True) if yes)
                         for blocks, keep in zip(cut, labels, strict=True)]
                yield pa.record_batch([*part.columns[1:], pa.array(texts, pa.string())], names=[*kept, "text"])

    slim = pages.select(F.col(html_col), *kept)
    schema = slim.select(*kept, F.lit("").alias("text")).schema
    return slim.mapInArrow(run, schema)


def fit_on_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> Labeller:
    """Fit a labeller, in one task, to at most ``SAMPLE_PAGES`` pages picked by a hash of their ids."""
    ids = pages.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE_PAGES)
    picked = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html")).join(
        F.broadcast(ids.distinct().withColumnRenamed(id_col, "id")), "id").orderBy("id", "html").limit(SAMPLE_PAGES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit([html for batch in batches for html in batch.column("html").to_pylist()])
        weights = [model.forward, model.backward, model.out]
        yield pa.record_batch([pa.array([w.tobytes() for w in weights], pa.binary()), pa.array([0, 1, 2])], names=["w", "k"])

    found = picked.coalesce(1).mapInArrow(run, "w binary, k long").orderBy("k").collect()
    if not found:  # no pages
        return fit([])
    weights = [np.frombuffer(bytes(row["w"]), np.float32) for row in found]
    return Labeller(*(w.reshape(-1, 4 * HIDDEN) for w in weights[:2]), weights[2])


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    found = extract_main_text(pages.select("page_id", "url", "html"), fit_on_pages(pages))
    return found.withColumn("n_chars", F.length("text").cast("long"))
