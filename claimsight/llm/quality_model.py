"""Document quality classifier: a factorisation machine over hashed words and structure statistics.

A text is described by its words, hashed into buckets and weighted by their
share of the text, and by structure statistics (length, line length, shares of
capitals, digits, symbols, repeated words and so on), each cut into bins.  The
machine adds a weight per feature and a low-rank interaction for every pair of
features; by the sum-of-squares identity all pairs cost one pass over the
features.  It is fitted on a bounded sample of labelled documents and scores
whole texts inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsight.llm.words import Words, iter_words

#: Labelled documents the model is fitted on, at most; a hash of the id picks them.
TRAINING_DOCS = 6000
BUCKET_BITS = 15
FACTORS = 8
STEPS = 1000
BATCH = 64
BINS = 16

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "symbol": b"#*$%&|<>^~=+_\\/@{}[]",
    "mark": b"!?", "stop": b".,;:", "line": b"\n", "other": bytes(range(128, 256)),
}
STATISTICS = ("words", "word_length", "distinct_words", "longest_word", *_CLASSES)
_TABLES = {name: np.isin(np.arange(256), list(members)) for name, members in _CLASSES.items()}


@dataclass
class Model:
    """Weights of word buckets and statistic bins, and the bin edges; small enough to ship with every task."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    edges: np.ndarray


def _statistics(words: Words) -> np.ndarray:
    """One row of structure statistics per text; all zero for texts without words."""
    counts = np.diff(words.offsets)
    at = words.bounds
    size = np.maximum(np.diff(at), 1)
    lengths = (words.ends - words.starts).astype(np.float64)
    out = np.zeros((len(words), len(STATISTICS)))
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    starts = words.offsets[full]
    owners = words.owners()
    order = np.lexsort((words.hashes, owners))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (np.diff(owners[order]) != 0) | (np.diff(words.hashes[order]) != 0)
    out[full, 0] = np.log2(counts[full])
    out[full, 1] = np.add.reduceat(lengths, starts) / counts[full]
    out[full, 2] = np.bincount(owners, weights=fresh, minlength=len(words))[full] / counts[full]
    out[full, 3] = np.log2(np.maximum.reduceat(lengths, starts))
    for k, name in enumerate(_CLASSES, start=4):
        found = _TABLES[name][words.data]
        if name == "upper":
            found[words.starts] = False  # capitals inside words; short texts are rich in initial ones
        out[full, k] = np.add.reduceat(found, at[full], dtype=np.int64) / size[full]
    return out


def _features(column: pa.Array) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per piece of texts: the words, statistics, and the (text, bucket, value) triples of hashed words."""
    for words in iter_words(column):
        keys = (words.owners() << BUCKET_BITS) | (words.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        keys, counts = np.unique(keys, return_counts=True)
        text = keys >> BUCKET_BITS
        norm = np.sqrt(np.bincount(text, weights=counts.astype(np.float64) ** 2, minlength=len(words)))
        yield (words, _statistics(words), text, keys & ((1 << BUCKET_BITS) - 1),
               (counts / norm[text]).astype(np.float32))


def _binned(statistics: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Feature number of each statistic's bin, one row per text."""
    bins = np.stack([np.searchsorted(edges[k], statistics[:, k], side="right") for k in range(len(STATISTICS))], axis=1)
    return (1 << BUCKET_BITS) + np.arange(len(STATISTICS)) * (BINS + 1) + bins


def _margins(model: Model, n: int, text: np.ndarray, feature: np.ndarray, value: np.ndarray) -> tuple:
    """Score before the logistic function for each of ``n`` texts, and the factor sums; ``text`` is sorted."""
    starts = np.searchsorted(text, np.arange(n))
    weighted = model.factors[feature] * value[:, None]
    sums = np.add.reduceat(weighted, starts, axis=0)
    squares = np.add.reduceat((weighted ** 2).sum(axis=1), starts)
    linear = np.add.reduceat(model.weights[feature] * value, starts)
    return model.bias + linear + ((sums ** 2).sum(axis=1) - squares) / 2, sums, weighted


def _join(n: int, text: np.ndarray, feature: np.ndarray, value: np.ndarray, bins: np.ndarray) -> tuple:
    """Merge word and statistic features, sorted by text; every text has its statistics, so none is empty."""
    text = np.concatenate([text, np.repeat(np.arange(n), bins.shape[1])])
    order = np.argsort(text, kind="stable")
    weight = np.ones(bins.size, np.float32)
    return text[order], np.concatenate([feature, bins.ravel()])[order], np.concatenate([value, weight])[order]


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> Model:
    """Fit a model to texts labelled 0 or 1.  Without both labels every text scores the label's share."""
    random = np.random.default_rng(seed)
    size = (1 << BUCKET_BITS) + len(STATISTICS) * (BINS + 1)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = Model(float(np.log(share / (1 - share))), np.zeros(size, np.float32),
                  random.normal(0, 0.05, (size, FACTORS)).astype(np.float32), np.zeros((len(STATISTICS), BINS)))
    if len(np.unique(labels)) < 2:
        model.factors[:] = 0
        return model
    docs, statistics = [], []
    for words, stats, text, feature, value in _features(texts):
        statistics.append(stats)
        cuts = np.searchsorted(text, np.arange(len(words) + 1))
        docs += [(feature[a:b], value[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    statistics = np.concatenate(statistics)
    model.edges = np.quantile(statistics, np.arange(1, BINS + 1) / (BINS + 1), axis=0).T.copy()
    bins = _binned(statistics, model.edges)
    speed_w, speed_v = np.full(size, 1e-2, np.float32), np.full((size, FACTORS), 1e-2, np.float32)
    for _ in range(max(1, STEPS * BATCH // len(docs))):
        for picked in np.array_split(random.permutation(len(docs)), max(1, len(docs) // BATCH)):
            text = np.repeat(np.arange(len(picked)), [len(docs[i][0]) for i in picked])
            text, feature, value = _join(len(picked), text, np.concatenate([docs[i][0] for i in picked]),
                                         np.concatenate([docs[i][1] for i in picked]), bins[picked])
            margin, sums, weighted = _margins(model, len(picked), text, feature, value)
            slope = ((_logistic(margin) - labels[picked]) / len(picked)).astype(np.float32)
            model.bias -= 0.1 * float(slope.sum())
            order = np.argsort(feature, kind="stable")
            feature, starts = np.unique(feature[order], return_index=True)
            outer = (slope[text] * value)[order]
            step_w = np.add.reduceat(outer, starts) + 1e-5 * model.weights[feature]
            step_v = np.add.reduceat(outer[:, None] * (sums[text] - weighted)[order], starts, axis=0)
            step_v += 1e-5 * model.factors[feature]
            speed_w[feature] += step_w ** 2
            speed_v[feature] += step_v ** 2
            model.weights[feature] -= 0.1 * step_w / np.sqrt(speed_w[feature])
            model.factors[feature] -= 0.03 * step_v / np.sqrt(speed_v[feature])
    return model


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def score_texts(model: Model, column: pa.Array) -> np.ndarray:
    """Probability of label 1 for every text of an Arrow column."""
    scores = []
    for words, statistics, text, feature, value in _features(column):
        joined = _join(len(words), text, feature, value, _binned(statistics, model.edges))
        scores.append(_logistic(_margins(model, len(words), *joined)[0].astype(np.float64)))
    return np.concatenate([*scores, np.zeros(0)])


def fit_on_labels(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
                  text_col: str = "text", limit: int = TRAINING_DOCS) -> Model:
    """Fit a model on at most ``limit`` labelled documents, picked by a hash of their ids."""
    known = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.max(label_col).cast("int").alias("_label"))
    sample = known.orderBy(F.xxhash64(F.col(id_col)), F.col(id_col)).limit(limit)
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        sample.select(F.col(id_col).alias("id"), "_label"), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows).sort_by([("id", "ascending"), ("text", "ascending")])
        model = fit(pa.array(table.column("text").to_pylist(), pa.string()), table.column("_label").to_numpy())
        yield pa.record_batch([pa.array([model.bias])] + [pa.array([x.tobytes()], pa.binary()) for x in (
            model.weights, model.factors, model.edges)], names=["bias", "weights", "factors", "edges"])

    # The sample is small and bounded, so one task fits the model; only its weights reach the driver.
    found = chosen.repartition(1).mapInArrow(run, "bias double, weights binary, factors binary, edges binary").first()
    if found is None:
        return fit(pa.array([], pa.string()), np.zeros(0))
    return Model(found["bias"], np.frombuffer(found["weights"], np.float32),
                 np.frombuffer(found["factors"], np.float32).reshape(-1, FACTORS),
                 np.frombuffer(found["edges"], np.float64).reshape(len(STATISTICS), BINS))


def score_documents(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability of label 1 to every row, replacing a column of that name.

    A null or empty text is scored from its (zero) statistics.
    """
    kept = [c for c in docs.columns if c != score_col]
    at = kept.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, pa.array(score_texts(model, batch.column(at)), pa.float64())],
                                  names=[*kept, score_col])

    slim = docs.select(*kept)
    return slim.mapInArrow(run, T.StructType([*slim.schema.fields, T.StructField(score_col, T.DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in three, by its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of all ``documents``, learned from the labels of those not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    scored = score_documents(docs.select("doc_id", "text"), fit_on_labels(docs, labels, "quality"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
