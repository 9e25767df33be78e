"""Byte-level byte-pair encoding, decoding and token counts with published vocabularies.

A text is cut into pieces by the vocabulary's split pattern.  Inside a piece,
the neighbouring tokens whose merge has the lowest rank are merged, leftmost
first, until no neighbours merge; decoding concatenates the tokens' bytes.
Most pieces of a corpus are repeats, so a Python worker merges each distinct
piece once and remembers the result.  The memory is emptied when it is full,
which costs time but never changes a result.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import os
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Contractions, letters, digits, other signs and blanks; the middle three take one leading space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct pieces a worker remembers at a time, about 150 MB.
REMEMBERED = 800_000
#: From this length on a piece is merged with a heap instead of scans of its ranks.
LONG_PIECE = 200

_NONE = 1 << 62


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, and the merges: ``left << 32 | right`` in ``pairs``, by rank, giving ``merged``."""

    name: str
    tokens: tuple[bytes, ...]
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    whole_first: bool  # a piece that is a token is never cut
    specials: tuple[str, ...] = ()


def _read(spark: SparkSession, path: str) -> tuple[str, str]:
    """The text of a small file on any storage Spark can read, and a digest naming it."""
    content = bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    return content.decode("utf-8"), hashlib.sha256(content).hexdigest()


def read_ranks(spark: SparkSession, path: str) -> Vocabulary:
    """A rank file, one base64 token and its id per line; any two tokens that join to a third one merge."""
    text, name = _read(spark, path)
    ids = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in text.splitlines() if line)}
    tokens = [b""] * (max(ids.values()) + 1)
    merges = []
    for token, i in ids.items():
        tokens[i] = token
        merges += [(ids[token[:k]] << 32 | ids[token[k:]], i) for k in range(1, len(token))
                   if token[:k] in ids and token[k:] in ids]
    pairs, merged = np.array(merges, np.int64).reshape(-1, 2).T
    return Vocabulary(name, tuple(tokens), pairs, merged, merged, True)


def _written_bytes() -> dict[str, int]:
    """The byte behind each letter of a byte-level JSON vocabulary.

    Printable Latin-1 bytes stand for themselves, the others take the letters from U+0100 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_json_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """A JSON tokenizer file with a byte-level vocabulary, merges in rank order and special strings."""
    text, name = _read(spark, path)
    content = json.loads(text)
    ids = content["model"]["vocab"]
    letters = _written_bytes()
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = bytes(letters[c] for c in token)
    merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
    return Vocabulary(name, tuple(tokens), np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64),
                      np.arange(len(merges)), np.array([ids[a + b] for a, b in merges], np.int64), False,
                      tuple(t["content"] for t in content["added_tokens"]))


class Encoder:
    """Turns pieces into token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids = {token: i for i, token in enumerate(vocabulary.tokens) if token}
        self.bytes = [self.ids[bytes([b])] for b in range(256)]
        self.ranks = dict(zip(vocabulary.pairs.tolist(), vocabulary.ranks.tolist(), strict=True))
        self.merged = dict(zip(vocabulary.ranks.tolist(), vocabulary.merged.tolist(), strict=True))
        self.whole_first = vocabulary.whole_first

    def encode(self, piece: str) -> list[int]:
        raw = piece.encode("utf-8")
        if self.whole_first and (whole := self.ids.get(raw)) is not None:
            return [whole]
        parts = [self.bytes[b] for b in raw]
        return self._merge_long(parts) if len(parts) >= LONG_PIECE else self._merge(parts)

    def _merge(self, parts: list[int]) -> list[int]:
        get, merged = self.ranks.get, self.merged
        ranks = [get(a << 32 | b, _NONE) for a, b in zip(parts[:-1], parts[1:], strict=True)]
        while ranks and (lowest := min(ranks)) != _NONE:
            i = ranks.index(lowest)
            parts[i:i + 2] = [merged[lowest]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = get(parts[i] << 32 | parts[i + 1], _NONE)
            if i:
                ranks[i - 1] = get(parts[i - 1] << 32 | parts[i], _NONE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in n log n steps; -1 marks a part that was merged into the one before it."""
        n, get = len(parts), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1)
                if (r := get(parts[i] << 32 | parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = self.merged[rank], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < n and (r := get(parts[a] << 32 | parts[after[a]])) is not None:
                    heapq.heappush(heap, (r, a, parts[a], parts[after[a]]))
        return [p for p in parts if p >= 0]


class Remembered(dict):
    """Results by piece, made by ``make`` when first asked for."""

    def __init__(self, make: Callable[[str], object]):
        super().__init__()
        self.make = make

    def __missing__(self, piece: str) -> object:
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = found = self.make(piece)
        return found


#: What this Python process remembers, by use and vocabulary; workers are reused from task to task.
_MEMORY: dict[tuple[str, str], Remembered] = {}


def _packed_ids(vocabulary: Vocabulary) -> Remembered:
    """Piece to its ids as little-endian unsigned 32-bit integers."""
    key = ("ids", vocabulary.name)
    if key not in _MEMORY:
        encode = Encoder(vocabulary).encode
        _MEMORY[key] = Remembered(lambda piece: np.array(encode(piece), "<u4").tobytes())
    return _MEMORY[key]


def decode_ids(vocabulary: Vocabulary, packed: bytes) -> bytes:
    """The bytes behind ids packed as little-endian unsigned 32-bit integers."""
    return b"".join(map(vocabulary.tokens.__getitem__, array("I", np.frombuffer(packed, "<u4").tobytes())))


def _texts(column: pa.Array) -> Iterator[str]:
    """The column's texts one by one; null is empty."""
    return (text.as_py() or "" for text in column)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "ids",
                 decoded_col: str = "decoded") -> DataFrame:
    """Add the token ids of every text, and the bytes they decode to.

    ``ids_col`` is binary, four little-endian bytes per id; ``decoded_col`` is binary.  Special strings in a text are
    ordinary text.  A null or empty text has no ids.  Columns of ``docs`` with these two names are replaced.
    """
    kept = [c for c in docs.columns if c not in (ids_col, decoded_col)]
    at = kept.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, split = _packed_ids(vocabulary), regex.compile(SPLIT_PATTERN).findall
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [b"".join(map(pieces.__getitem__, split(text))) for text in _texts(part.column(at))]
                decoded = [decode_ids(vocabulary, packed) for packed in ids]
                yield pa.record_batch([*part.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                                      names=[*kept, ids_col, decoded_col])

    slim = docs.select(*kept)
    schema = T.StructType([*slim.schema.fields, *(T.StructField(c, T.BinaryType()) for c in (ids_col, decoded_col))])
    return slim.mapInArrow(run, schema)


def whole_tokens(vocabulary: Vocabulary) -> dict[str, int]:
    """Vocabulary strings that, met as a piece, encode to exactly one token; checked one by one."""
    encode, split = Encoder(vocabulary).encode, regex.compile(SPLIT_PATTERN).findall
    found = {}
    for token in vocabulary.tokens:
        try:
            text = token.decode("utf-8")
        except UnicodeDecodeError:
            continue
        if text and split(text) == [text] and len(encode(text)) == 1:
            found[text] = 1
    return found


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` of every row.

    Pieces known to be one token are counted directly, only the rest is merged.  A special string of the vocabulary
    in a text is one token and splits the text around it.  A null text counts as empty.
    """
    single = whole_tokens(vocabulary)
    special = regex.compile("|".join(regex.escape(s) for s in sorted(vocabulary.specials, key=len, reverse=True)) or
                            r"(?!)")
    key = ("counts", vocabulary.name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _MEMORY:
            encode = Encoder(vocabulary).encode
            _MEMORY[key] = Remembered(lambda piece: single.get(piece) or len(encode(piece)))
        counts, split = _MEMORY[key], regex.compile(SPLIT_PATTERN).findall
        for batch in batches:
            sizes, tokens = [], []
            for text in _texts(batch.column(1)):
                spans = special.split(text)
                sizes.append(len(text.encode("utf-8")))
                tokens.append(len(spans) - 1 + sum(sum(map(counts.__getitem__, split(span))) for span in spans))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                                  names=["id", "n_bytes", "n_tokens"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def vocabulary_file(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def encoded_digests_job(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of all ``documents``."""
    vocabulary_path = vocabulary_path or vocabulary_file("byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, read_ranks(spark, vocabulary_path)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts_job(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None,
                     limit: int = 1024) -> DataFrame:
    """Bytes and tokens of all ``documents``, and whether a text exceeds ``limit`` tokens."""
    vocabulary_path = vocabulary_path or vocabulary_file("byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs, read_json_vocabulary(spark, vocabulary_path)).withColumn(
        "over_limit", F.col("n_tokens") > limit)
