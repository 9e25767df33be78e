"""Licence scans: texts matched against templates with optional and replaceable regions.

All templates are compiled into one automaton over words.  Every place of a
text whose word can open a template starts a run; the runs of a piece of text
advance together, one word a step, and end when a mandatory word is missing.
So a template matches only where all of its mandatory wording stands, in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.license_texts import PHRASES, TEMPLATES
from claimsight.llm.words import Words, iter_words

#: Bytes between words: all of ASCII but letters and digits.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_PIECE = re.compile(r"\[\[|\]\]|\{\{\d+\}\}|[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_MATCH = "struct<template: int, first: long, words: long>"
_FOUND = f"n_words long, covered long, matches array<{_MATCH}>"


@dataclass
class Automaton:
    """States are the words of all templates; a run in a state has just read that word."""

    words: np.ndarray  # hash each state reads
    free: np.ndarray  # states that read any word
    begins: np.ndarray  # states a run may start in
    onward: np.ndarray  # states that may follow, those of state i from bounds[i] to bounds[i + 1]
    bounds: np.ndarray
    template: np.ndarray  # template that a state belongs to
    last: np.ndarray  # states that complete their template


class _Compiler:
    def __init__(self):
        self.words: list[str | None] = []
        self.template: list[int] = []
        self.links: list[tuple[int, int]] = []  # from -1: begins a template
        self.last: set[int] = set()

    def _read(self, word: str | None, before: set[int], template: int) -> set[int]:
        state = len(self.words)
        self.words.append(word)
        self.template.append(template)
        self.links += [(b, state) for b in before]
        return {state}

    def _region(self, pieces: Iterator[str], before: set[int], template: int) -> set[int]:
        """Add the pieces up to the end of the region; returns the states it may end in."""
        for piece in pieces:
            if piece == "]]":
                break
            if piece == "[[":
                before = before | self._region(pieces, before, template)
            elif piece.startswith("{{"):
                reached = before
                for _ in range(int(piece[2:-2])):
                    reached = self._read(None, reached, template)
                    before = before | reached
            else:
                before = self._read(piece.lower(), before, template)
        return before

    def add(self, text: str, template: int) -> None:
        self.last |= self._region(iter(_PIECE.findall(text)), {-1}, template) - {-1}


def compile_templates(texts: Sequence[str]) -> Automaton:
    """One automaton for all templates; ``[[...]]`` may be missing, ``{{n}}`` stands for up to ``n`` words."""
    compiler = _Compiler()
    for template, text in enumerate(texts):
        compiler.add(text, template)
    n = len(compiler.words)
    hashes = np.concatenate([w.hashes for w in iter_words(pa.array([w or "any" for w in compiler.words]), between=_BETWEEN)]
                            + [np.zeros(0, np.uint64)])
    links = np.array(sorted(compiler.links), dtype=np.int64).reshape(-1, 2)
    begins, links = links[links[:, 0] < 0, 1], links[links[:, 0] >= 0]
    return Automaton(hashes, np.array([w is None for w in compiler.words], dtype=bool), begins, links[:, 1],
                     np.searchsorted(links[:, 0], np.arange(n + 1)), np.array(compiler.template, dtype=np.int64),
                     np.isin(np.arange(n), list(compiler.last)))


def _runs(words: Words, automaton: Automaton) -> np.ndarray:
    """Rows ``(first word, template, number of words)`` of all matches, the longest for each place and template."""
    stop = np.repeat(words.offsets[1:], np.diff(words.offsets))
    opening = np.unique(automaton.words[automaton.begins])
    at = np.minimum(np.searchsorted(opening, words.hashes), len(opening) - 1)
    places = np.flatnonzero(opening[at] == words.hashes) if len(opening) else np.zeros(0, np.int64)
    if automaton.free[automaton.begins].any():
        places = np.arange(len(words.hashes))
    first, state = np.repeat(places, len(automaton.begins)), np.tile(automaton.begins, len(places))
    found, length = [], 0
    while len(first):
        here = first + length
        fits = here < stop[first]
        first, state, here = first[fits], state[fits], here[fits]
        fits = automaton.free[state] | (automaton.words[state] == words.hashes[here])
        first, state = first[fits], state[fits]
        length += 1
        done = automaton.last[state]
        found.append(np.stack([first[done], automaton.template[state[done]], np.full(done.sum(), length)], axis=1))
        begin, ways = automaton.bounds[state], np.diff(automaton.bounds)[state]
        step = np.arange(ways.sum()) - np.repeat(np.cumsum(ways) - ways, ways)
        following = np.stack([np.repeat(first, ways), automaton.onward[np.repeat(begin, ways) + step]])
        first, state = np.unique(following, axis=1)
    longest = np.concatenate([*reversed(found), np.zeros((0, 3), np.int64)])
    _, kept = np.unique(longest[:, :2], axis=0, return_index=True)
    return longest[kept]


def _scan(batches: Iterator[pa.RecordBatch], automaton: Automaton) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in iter_words(batch.column(1), lower=True, between=_BETWEEN):
            found = _runs(words, automaton)
            change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            np.add.at(change, found[:, 0], 1)
            np.add.at(change, found[:, 0] + found[:, 2], -1)
            covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])[words.offsets]
            owner = np.searchsorted(words.offsets, found[:, 0], side="right") - 1
            matches = pa.StructArray.from_arrays(
                [pa.array(found[:, 1].astype(np.int32)), pa.array(found[:, 0] - words.offsets[owner]), pa.array(found[:, 2])],
                names=["template", "first", "words"])
            bounds = np.searchsorted(found[:, 0], words.offsets).astype(np.int32)
            yield pa.record_batch([
                batch.column(0).slice(words.first, len(words)), pa.array(np.diff(words.offsets)),
                pa.array(np.diff(covered)), pa.ListArray.from_arrays(pa.array(bounds), matches),
            ], names=["id", "n_words", "covered", "matches"])


def scan_licenses(docs: DataFrame, templates: Mapping[str, Sequence[str]], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Find every place where the wording of a template stands in a text.

    ``templates`` maps labels to templates (see :func:`compile_templates`).  Words are runs of letters, digits and
    non-ASCII characters, A-Z folded to a-z.  Returns one row per input row: the id, ``n_words``, ``covered`` (words inside
    any match) and ``matches``, an array of ``(label, template, first, words)`` by place: the template's number within
    its label, the first word (from 0) and the number of words.  A null or empty text has no words and no matches.
    Repeated rows and null ids give a row each; other columns are ignored.
    """
    listed = [(label, k, text) for label, texts in templates.items() for k, text in enumerate(texts)]
    automaton = compile_templates([text for _, _, text in listed])
    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        lambda batches: _scan(batches, automaton), f"id {id_type}, {_FOUND}")
    names = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(k).alias("template")) for label, k, _ in listed])
    return found.select(F.col("id").alias(id_col), "n_words", "covered", F.transform("matches", lambda m: F.struct(
        names[m["template"]]["label"].alias("label"), names[m["template"]]["template"].alias("template"),
        m["first"].alias("first"), m["words"].alias("words"))).alias("matches"))


def _labels(matches: str) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")


def license_labels(docs: DataFrame) -> DataFrame:
    """Licences named or quoted in each document.

    Returns per row: ``doc_id``, ``n_words``; for the short phrases ``n_base`` (places), ``first_word``, ``last_word``
    (null if none) and ``base_labels``; ``labels`` of phrases and templates together; and ``score``, the share of the
    text's words that is licence wording, 0 for an empty text.
    """
    both = {label: [*PHRASES.get(label, []), *TEMPLATES.get(label, [])] for label in PHRASES | TEMPLATES}
    sizes = F.create_map(*[F.lit(x) for label in both for x in (label, len(PHRASES.get(label, [])))])
    base = F.filter("matches", lambda m: m["template"] < sizes[m["label"]])
    return scan_licenses(docs, both).withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda m: m["first"])).alias("first_word"),
        F.array_max(F.transform("base", lambda m: m["first"])).alias("last_word"),
        _labels("base").alias("base_labels"), _labels("matches").alias("labels"),
        F.when(F.col("n_words") > 0, F.col("covered") / F.col("n_words")).otherwise(0.0).alias("score"))


def license_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of all ``documents``."""
    return license_labels(spark.read.parquet(f"{data_dir}/documents.parquet"))
