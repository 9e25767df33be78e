"""Removing passages that an earlier document already has, with an FM-index per shard.

A passage is a run of ``WINDOW`` consecutive words.  Every window is assigned
an anchor, the smallest hash among its short word runs, so equal windows have
equal anchors wherever they stand.  Texts are cut into pieces of neighbouring
windows with one anchor, and pieces are dealt to shards by anchor: all copies
of a window meet in one shard, and no document is compared with every shard.

A shard drops pieces whose anchor only one document has, builds FM-indexes of
the others, some anchors at a time so that memory does not follow the shard, and
streams them through backwards, word by word.  Each step gives the suffix
interval of the longest match so far; once a match is as long as a window, the
interval tells the first document that has the window.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsight.llm.fm_index import FMIndex
from claimsight.llm.words import Words, iter_words, mix, odd_constants, windows

WINDOW = 13
ANCHOR_WORDS = 5
#: Longest run of windows in one piece; periodic text would otherwise make pieces of any length.
PIECE_WINDOWS = 32
#: Text bytes whose pieces are packed together; more pack better and take more memory.
TOGETHER = 12 << 20

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Pieces that are searched with one index; more only if one anchor has them.
SEARCHED = 1 << 15
#: Repeated spans that are dealt out together.
FOUND = 1 << 18
#: Word positions of piece copies that are looked at together.
COPIED = 1 << 20


def _pieces(words: Words, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces of some texts: anchor hash, document, first word, and the bytes of ``words.data`` where each begins and ends."""
    short, short_at = windows(words, ANCHOR_WORDS)
    counts = np.maximum(np.diff(words.offsets) - WINDOW + 1, 0)
    if not counts.sum():
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(4))
    span, lowest = 1, short
    while span * 2 <= WINDOW - ANCHOR_WORDS + 1:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    shift = WINDOW - ANCHOR_WORDS + 1 - span
    lowest = np.minimum(lowest[:len(lowest) - shift], lowest[shift:])
    text = np.repeat(np.arange(len(words)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    anchor = lowest[short_at[text] + within]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    begins = np.flatnonzero(fresh)
    fresh |= (np.arange(len(text)) - np.repeat(begins, np.diff(np.append(begins, len(text))))) % PIECE_WINDOWS == 0
    begins = np.flatnonzero(fresh)
    ends = np.append(begins[1:], len(text)) - 1
    first = words.offsets[text[begins]] + within[begins]
    return (anchor[begins], ids[text[begins]], within[begins],
            words.starts[first], words.ends[first + (ends - begins) + WINDOW - 1])


def _texts(data: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.StringArray:
    """The texts that stand at ``[low, high)`` in ``data``."""
    at = np.concatenate([[0], np.cumsum(high - low)])
    taken = np.repeat(low - at[:-1], high - low) + np.arange(at[-1])
    return pa.StringArray.from_buffers(len(low), pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data[taken]))


def _blocks(parts: list[tuple[np.ndarray, tuple[np.ndarray, ...]]], shards: int) -> pa.RecordBatch:
    """One compressed block of pieces per shard, in which equal texts stand once.

    Pieces overlap, so together they are several times as long as their texts: only one shard's are copied at a time.
    """
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=5))
    data = np.concatenate([d for d, _ in parts])
    before = np.repeat(np.cumsum([0, *(len(d) for d, _ in parts[:-1])]), [len(p[0]) for _, p in parts])
    anchor, doc, start, low, high = (np.concatenate(column) for column in zip(*(p for _, p in parts), strict=True))
    shard = (anchor >> np.uint64(32)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    numbers, starts = np.unique(shard[order], return_index=True)
    blocks = []
    for begin, end in zip(starts, np.append(starts[1:], len(order)), strict=True):
        own = order[begin:end]
        table = pa.table({
            "anchor": anchor[own].astype(np.uint32), "doc": doc[own], "start": start[own].astype(np.int32),
            "text": _texts(data, low[own] + before[own], high[own] + before[own]).dictionary_encode()})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(table)
        blocks.append(sink.getvalue().to_pybytes())
    return pa.record_batch([pa.array(numbers.astype(np.int32)), pa.array(blocks, pa.binary())],
                           names=["shard", "block"])


def _deal(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Compressed blocks of pieces for every shard, made from about ``TOGETHER`` bytes of text at a time."""
    parts, size = [], 0
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for words in iter_words(batch.column(1)):
            parts.append((words.data, _pieces(words, ids[words.first:words.first + len(words)])))
            size += len(words.data)
            if size >= TOGETHER:
                yield _blocks(parts, shards)
                parts, size = [], 0
    if parts:
        yield _blocks(parts, shards)


def _read(block: bytes, columns: list[int] | None = None) -> pa.Table:
    return pa.ipc.open_stream(block, options=pa.ipc.IpcReadOptions(included_fields=columns)).read_all()


def _some(pieces: pa.Table, keep: np.ndarray) -> pa.Table:
    """The pieces to keep, without texts that only others have."""
    kept = pieces.filter(pa.array(keep)).combine_chunks()
    if not len(kept):
        return kept.slice(0, 0).set_column(3, "text", pa.array([], pieces["text"].type))
    text = kept["text"].combine_chunks()
    used, code = np.unique(text.indices.to_numpy(), return_inverse=True)
    return kept.set_column(3, "text", pa.DictionaryArray.from_arrays(
        pa.array(code.astype(np.int32)), text.dictionary.take(pa.array(used))))


def _shared(blocks: list[bytes]) -> Iterator[pa.Table]:
    """Pieces of a shard whose anchor at least two documents have, all pieces of some anchors at a time."""
    keys = [_read(block, [0, 1]) for block in blocks]
    ends = np.cumsum([len(k) for k in keys])
    keys = pa.concat_tables(keys)
    anchor, doc = keys["anchor"].to_numpy(), keys["doc"].to_numpy()
    order = np.argsort(anchor, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(anchor[order]) != 0]))
    several = np.minimum.reduceat(doc[order], starts) < np.maximum.reduceat(doc[order], starts)
    keep = np.empty(len(order), bool)
    keep[order] = np.repeat(several, np.diff(np.append(starts, len(order))))
    groups = int(np.count_nonzero(keep)) // SEARCHED + 1
    del keys, doc, order
    tables = [_some(_read(block), own) for block, own in zip(blocks, np.split(keep, ends[:-1]), strict=True)]
    for group in range(groups):
        pieces = pa.concat_tables([_some(t, t["anchor"].to_numpy() % groups == group) for t in tables])
        if len(pieces):
            yield pieces.unify_dictionaries().combine_chunks()


def first_documents(symbols: np.ndarray, lengths: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each symbol position: the smallest document having the window that starts there.

    ``symbols`` are all pieces end to end, ``lengths`` their sizes and ``docs`` the first document of each.  Positions
    where no whole window starts get the largest integer.
    """
    n = len(lengths)
    ends = np.cumsum(lengths)
    text = np.zeros(len(symbols) + n, symbols.dtype)
    piece = np.repeat(np.arange(n), lengths)
    text[np.arange(len(symbols)) + piece] = symbols
    index = FMIndex(text, WINDOW)
    owner = np.repeat(docs, lengths + 1)
    first = np.minimum.reduceat(owner[index.suffixes], index.class_starts)
    found = np.full(len(symbols), np.iinfo(np.int64).max)
    longest_first = np.argsort(-lengths, kind="stable")
    ends, sizes = ends[longest_first], lengths[longest_first]
    low, high = np.zeros(n, np.int64), np.full(n, len(text))
    for step in range(int(sizes[0])):
        active = int(np.searchsorted(-sizes, -step, side="left"))  # pieces longer than ``step``
        at = ends[:active] - 1 - step
        low, high = index.extend(symbols[at], low[:active], high[:active])
        if step >= WINDOW - 1:
            classes, low, high = index.shorten(low)
            found[at] = first[classes]
    return found


def _spans(pieces: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Documents and word spans ``[from, to]`` that an earlier document also has.

    Equal pieces are searched once; what was found is then laid over their copies, some at a time.
    """
    doc, start, text = pieces["doc"].to_numpy(), pieces["start"].to_numpy(), pieces["text"].combine_chunks()
    used, code = np.unique(text.indices.to_numpy(), return_inverse=True)
    hashes, sizes = [], []
    for words in iter_words(text.dictionary.take(pa.array(used))):
        hashes.append(words.hashes)
        sizes.append(np.diff(words.offsets))
    hashes, sizes = np.concatenate(hashes), np.concatenate(sizes)
    # Texts may differ in their blanks only; what counts is the sequence of words.
    begins = np.cumsum(sizes) - sizes
    within = np.arange(len(hashes)) - np.repeat(begins, sizes)
    keys = mix(np.add.reduceat(hashes * odd_constants(PIECE_WINDOWS + WINDOW, 7)[within], begins))
    _, sample, same = np.unique(keys, return_index=True, return_inverse=True)
    code = same[code]
    docs = np.full(len(sample), np.iinfo(np.int64).max)
    np.minimum.at(docs, code, doc)
    sizes, begins = sizes[sample], begins[sample]
    own = np.cumsum(sizes) - sizes
    symbols = np.unique(hashes[np.repeat(begins - own, sizes) + np.arange(sizes.sum())], return_inverse=True)[1] + 1
    first = first_documents(symbols, sizes, docs)
    # Only copies of a piece with a window that a document before them has.
    hit = np.flatnonzero(np.minimum.reduceat(first, own)[code] < doc)
    for some in np.array_split(hit, len(hit) * (PIECE_WINDOWS + WINDOW) // COPIED + 1) if len(hit) else ():
        yield _laid_over(first, own[code[some]], sizes[code[some]], doc[some], start[some])


def _laid_over(first: np.ndarray, begins: np.ndarray, sizes: np.ndarray, doc: np.ndarray,
               start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of piece copies: runs of windows whose first document comes before the copy's own."""
    piece = np.repeat(np.arange(len(doc)), sizes)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hit = first[begins[piece] + within] < doc[piece]
    runs = np.flatnonzero(hit & ~(np.concatenate([[False], hit[:-1]]) & (within > 0)))
    last = np.flatnonzero(hit & ~(np.concatenate([hit[1:], [False]]) & np.concatenate([within[1:] > 0, [False]])))
    owner = piece[runs]
    return doc[owner], np.stack([start[owner] + within[runs], start[owner] + within[last] + WINDOW], axis=1)


def _search(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Find the repeated spans of every shard dealt to this task; one row for each part of the documents they go to."""
    blocks = defaultdict(list)
    for batch in batches:
        for shard, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            blocks[shard].append(block)
    found, size = [], 0
    for shard in list(blocks):
        for pieces in _shared(blocks.pop(shard)):
            for doc, spans in _spans(pieces):
                found.append(np.concatenate([doc[:, None], spans], axis=1))
                size += len(doc)
                if size >= FOUND:
                    yield _by_part(np.concatenate(found), shards)
                    found, size = [], 0
    if found:
        yield _by_part(np.concatenate(found), shards)


def _by_part(rows: np.ndarray, parts: int) -> pa.RecordBatch:
    """Rows of document and span, packed by the part that the document belongs to."""
    part = (mix(rows[:, 0].astype(np.uint64)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    numbers, at = np.unique(part[order], return_index=True)
    rows = rows[order]
    return pa.record_batch([pa.array(numbers), pa.array(
        [rows[i:j].tobytes() for i, j in zip(at, np.append(at[1:], len(rows)), strict=True)], pa.binary())],
        names=["part", "found"])


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All spans of each document in one row."""
    found = [np.frombuffer(x.as_buffer(), np.int64).reshape(-1, 3) for batch in batches for x in batch.column("found")]
    if found:
        rows = np.concatenate(found)
        rows = rows[np.argsort(rows[:, 0], kind="stable")]
        ids, at = np.unique(rows[:, 0], return_index=True)
        for i in range(0, len(ids), 10_000):
            bounds = np.append(at, len(rows))[i:i + 10_001]
            yield pa.record_batch([pa.array(ids[i:i + 10_000]), pa.ListArray.from_arrays(
                pa.array(((bounds - bounds[0]) * 2).astype(np.int32)),
                pa.array(rows[bounds[0]:bounds[-1], 1:].astype(np.int32).ravel()))], names=["id", "spans"])


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` of documents with windows that also start in a document of smaller id."""
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col)
    dealt = texts.mapInArrow(lambda batches: _deal(batches, shards), "shard int, block binary")
    found = dealt.repartitionById(shards, F.col("shard")).mapInArrow(
        lambda batches: _search(batches, shards), "part int, found binary")
    return found.repartitionById(shards, F.col("part")).mapInArrow(_gather, "id long, spans array<int>")


def _keep(raw: bytes, spans: list[int] | None, single_blanks: bool) -> tuple[bytes, int, int]:
    """The text without the spans' words, the number of words and how many went."""
    if not spans:
        words = raw.split()  # on bytes exactly the six ASCII blanks
        return b" ".join(words) if single_blanks else raw, len(words), 0
    places = [m.span() for m in _WORD.finditer(raw)]
    gone = np.zeros(len(places) + 1, np.int64)
    np.add.at(gone, spans[0::2], 1)
    np.add.at(gone, spans[1::2], -1)
    kept = np.flatnonzero(np.cumsum(gone)[:-1] == 0)
    if single_blanks:
        text = b" ".join(raw[places[i][0]:places[i][1]] for i in kept)
    else:
        out, before = [], -1
        for i in kept:
            gap = raw[places[before][1]:places[i][0]] if before >= 0 else b""
            if i != before + 1 and before >= 0:
                gap = b"\n" if b"\n" in gap else b" "
            out += [gap, raw[places[i][0]:places[i][1]]]
            before = i
        text = b"".join(out)
    return text, len(places), len(places) - len(kept)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             single_blanks: bool = False) -> DataFrame:
    """Remove every word covered by a window whose word sequence also starts in a document of smaller id.

    Windows are judged on the given texts, not on what is left of them.  Returns the rows of ``docs`` with the text
    shortened and ``n_words`` and ``n_removed`` added (columns with these names are replaced).  Blanks between kept
    words stay as they are, or become one space each with ``single_blanks``.  Texts of fewer words than a window and
    rows without an id stay whole; rows with the same id count as one document; a null text stays null.
    """
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    at = kept.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                rows = [(None, 0, 0) if text is None else _keep(text.encode("utf-8"), spans, single_blanks)
                        for text, spans in zip(part.column(at).to_pylist(), part.column(len(kept)).to_pylist(),
                                               strict=True)]
                columns = part.columns[:len(kept)]
                columns[at] = pa.array([None if r[0] is None else r[0].decode("utf-8") for r in rows],
                                       pa.string())
                yield pa.record_batch([*columns, *(pa.array([r[k] for r in rows], pa.int64()) for k in (1, 2))],
                                      names=[*kept, "n_words", "n_removed"])

    slim = docs.select(*kept)
    schema = T.StructType([*slim.schema.fields, *(T.StructField(c, T.LongType()) for c in ("n_words", "n_removed"))])
    # The documents' own columns stay in one struct for the join, and the spans get a name that none of them has.
    unused = "_" * (1 + max(map(len, kept)))
    joined = slim.select(F.struct(*kept).alias("doc"), F.col(id_col).alias("doc_id")).join(
        repeated_spans(docs, id_col, text_col), F.col("doc_id") == F.col("id"), "left").select(
        "doc.*", F.col("spans").alias(unused))
    return joined.mapInArrow(run, schema)


def unique_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each of all ``documents`` and a digest of those kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs, single_blanks=True).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
