"""Hard negatives: rows of other labels that score close to an anchor's own positives.

Vectors are rounded down to whole steps, so inner products are exact and ties are real.  One more coordinate gives all
rows the same length; then a window of scores is a ring of distances around the anchor.

The index is a tree: every node has several split points, and a row goes to the nearest one's subtree.  A split point
knows the range of its distances to the rows of each subtree beside it, over all rows.  A search skips the subtrees
whose ranges cannot meet its ring, and compares the rows of the remaining leaves exactly, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.session import checkpoint_root

#: Rows that split points are chosen from; they also give each search a first bound.
SAMPLE = 4096
#: Split points of a node, and the rows a leaf should hold.
WAYS, LEAF = 8, 1024
#: Rows and anchors compared at once.
BLOCK, ASKED = 2048, 256

_ASK = "id long, label long, vector binary, windows array<struct<positive: long, least: double, most: double>>"


def _pack(batches: Iterator[pa.RecordBatch], size: int, steps: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column(2)
        lengths = np.diff(column.offsets.to_numpy())
        vectors = np.zeros((len(column), size))
        vectors[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
        vectors = np.floor(steps * vectors)
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array([v.tobytes() for v in vectors], pa.binary()),
                               pa.array((vectors ** 2).sum(axis=1))], names=["id", "label", "vector", "square"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


@dataclass
class _Node:
    points: np.ndarray  # split points, lengthened
    below: list[_Node | int]  # one subtree or leaf number for each
    number: int
    near: np.ndarray = field(default=None)  # near[i, j], far[i, j]: distances from point i to the rows of subtree j
    far: np.ndarray = field(default=None)


class _Tree:
    """The upper part of the index, built from a sample of rows; small enough to send to every task."""

    def __init__(self, sample: np.ndarray, square: float, rows: int, leaf: int):
        self.square, self.nodes, self.leaves = square, [], 0
        self.root = self._grow(np.unique(self.lengthen(sample), axis=0), rows / max(1, len(sample)), leaf)

    def lengthen(self, vectors: np.ndarray) -> np.ndarray:
        """Rows with one more coordinate, all of the same length."""
        rest = np.maximum(self.square - (vectors ** 2).sum(axis=1, keepdims=True), 0)
        return np.concatenate([vectors, np.sqrt(rest)], axis=1)

    def _grow(self, sample: np.ndarray, scale: float, leaf: int) -> _Node | int:
        if len(sample) * scale <= leaf or len(sample) < 2 * WAYS:
            self.leaves += 1
            return self.leaves - 1
        chosen, nearest = [0], _distances(sample, sample[:1])[:, 0]
        while len(chosen) < WAYS:  # each next point is the one farthest from all before
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
        node = _Node(sample[chosen], [], len(self.nodes))
        self.nodes.append(node)
        owner = _distances(sample, node.points).argmin(axis=1)
        node.below = [self._grow(sample[owner == way], scale, leaf) for way in range(WAYS)]
        return node

    def descend(self, rows: np.ndarray) -> Iterator[tuple[_Node | int, np.ndarray, np.ndarray | None]]:
        """Every node and leaf with the numbers of its rows and their distances to the node's points."""
        waiting = [(self.root, np.arange(len(rows)))]
        while waiting:
            node, own = waiting.pop()
            if isinstance(node, int):
                yield node, own, None
                continue
            distances = _distances(rows[own], node.points)
            yield node, own, distances
            owner = distances.argmin(axis=1)
            waiting += [(below, own[owner == way]) for way, below in enumerate(node.below)]

    def meets(self, asked: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """For each asked vector and leaf: whether the leaf may hold rows that score from ``least`` to ``most``."""
        squares = (asked ** 2).sum(axis=1) + self.square
        inner, outer = (np.sqrt(np.maximum(squares - 2 * score, 0)) for score in (most, least))
        slack = 1e-6 * np.sqrt(squares) + 1e-9
        found = np.zeros((len(asked), self.leaves), dtype=bool)
        waiting = [(self.root, np.arange(len(asked)))]
        while waiting:
            node, own = waiting.pop()
            if isinstance(node, int):
                found[own, node] = True
                continue
            to_point = np.sqrt(np.maximum(squares[own, None] - 2 * asked[own] @ node.points[:, :-1].T, 0))[:, :, None]
            closest = np.maximum(np.maximum(node.near - to_point, to_point - node.far), 0).max(axis=1)
            farthest = (to_point + node.far).min(axis=1)
            open_ways = (closest <= (outer + slack)[own, None]) & (farthest >= (inner - slack)[own, None])
            waiting += [(below, own[open_ways[:, way]]) for way, below in enumerate(node.below)]
        return found


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows ** 2).sum(axis=1)[:, None] + (points ** 2).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def _place(batches: Iterator[pa.RecordBatch], tree: _Tree) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaf = np.zeros(batch.num_rows, dtype=np.int32)
        for node, own, _ in tree.descend(tree.lengthen(_matrix(batch.column("vector")))):
            if isinstance(node, int):
                leaf[own] = node
        yield pa.record_batch([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])


def _ranges(batches: Iterator[pa.RecordBatch], tree: _Tree) -> Iterator[pa.RecordBatch]:
    near = np.full((len(tree.nodes), WAYS, WAYS), np.inf)
    far = np.full(near.shape, -np.inf)
    for batch in batches:
        for node, _, distances in tree.descend(tree.lengthen(_matrix(batch.column("vector")))):
            if distances is not None and len(distances):
                owner = distances.argmin(axis=1)
                for way in np.unique(owner):
                    own, at = distances[owner == way], (node.number, slice(None), way)
                    near[at], far[at] = np.minimum(near[at], own.min(axis=0)), np.maximum(far[at], own.max(axis=0))
    node, point, way = np.nonzero(np.isfinite(near))
    yield pa.record_batch([pa.array(x) for x in (node, point, way, near[node, point, way], far[node, point, way])],
                          names=["node", "point", "way", "near", "far"])


def _grow_index(rows: DataFrame, leaf: int) -> tuple[_Tree, DataFrame, list]:
    """The tree with the distance ranges of all rows, the rows with their leaf, and the sample it was built from."""
    total, square = rows.agg(F.count(F.lit(1)), F.max("square")).first()
    sample = rows.select("id", "label", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    vectors = np.array([np.frombuffer(bytes(r["vector"])) for r in sample])
    tree = _Tree(vectors, square, total, leaf)
    for node in tree.nodes:
        node.near, node.far = np.full((WAYS, WAYS), np.inf), np.full((WAYS, WAYS), -np.inf)
    placed = rows.drop("square").mapInArrow(
        lambda batches: _place(batches, tree), "id long, label long, vector binary, leaf int").checkpoint()
    ranges = placed.select("vector").mapInArrow(
        lambda batches: _ranges(batches, tree), "node long, point long, way long, near double, far double")
    for r in ranges.groupBy("node", "point", "way").agg(F.min("near").alias("near"), F.max("far").alias("far")).collect():
        tree.nodes[r["node"]].near[r["point"], r["way"]] = r["near"]
        tree.nodes[r["node"]].far[r["point"], r["way"]] = r["far"]
    return tree, placed, sorted(sample, key=lambda r: r["id"])


@dataclass
class _Rows:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _best(rows: _Rows, scores: np.ndarray, ask: dict, window: dict, same: bool, most: int) -> np.ndarray:
    """Numbers of the best rows for one window of one anchor; ``rows`` are in the order of their ids."""
    fits = (scores >= window["least"]) & (scores <= window["most"]) & ((rows.labels == ask["label"]) == same)
    found = np.flatnonzero(fits & (rows.ids != ask["id"]))
    return found[np.argsort(-scores[found], kind="stable")[:most]]


def _route(batches: Iterator[pa.RecordBatch], tree: _Tree, sample: _Rows, same: bool, most: int) -> Iterator[pa.RecordBatch]:
    """Raise each window's lower end to what the sample already offers, and list the leaves to search."""
    for batch in batches:
        for begin in range(0, batch.num_rows, ASKED):
            part = batch.slice(begin, ASKED)
            asked, asks = _matrix(part.column("vector")), part.to_pylist()
            meets = np.zeros((len(asks), tree.leaves), dtype=bool)
            for i, (ask, scores) in enumerate(zip(asks, asked @ sample.vectors.T, strict=True)):
                for window in ask["windows"]:
                    best = _best(sample, scores, ask, window, same, most)
                    if len(best) == most:
                        window["least"] = float(scores[best[-1]])
                ends = np.array([(w["least"], w["most"]) for w in ask["windows"]]).reshape(-1, 2)
                meets[i] = tree.meets(np.repeat(asked[i:i + 1], len(ends), axis=0), ends[:, 0], ends[:, 1]).any(axis=0)
            row, leaf = np.nonzero(meets)
            routed = pa.RecordBatch.from_pylist(asks, schema=batch.schema).take(pa.array(row))
            yield pa.record_batch([*routed.columns, pa.array(leaf.astype(np.int32))], names=[*batch.schema.names, "leaf"])


def _compare(batches: Iterator[pa.RecordBatch], same: bool, most: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for asks, block in zip(batch.column("asks"), batch.column("block"), strict=True):
            block = block.values
            order = np.argsort(block.field("id").to_numpy())
            rows = _Rows(block.field("id").to_numpy()[order], block.field("label").to_numpy()[order],
                         _matrix(block.field("vector"))[order])
            scores = _matrix(asks.values.field("vector")) @ rows.vectors.T
            for ask, own in zip(asks.as_py(), scores, strict=True):
                for window in ask["windows"]:
                    for i in _best(rows, own, ask, window, same, most):
                        found.append((ask["id"], window["positive"], int(rows.ids[i]), int(own[i])))
        columns = list(zip(*found, strict=True)) or [[]] * 4
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["anchor", "positive", "other", "score"])


def _search(asks: DataFrame, blocks: DataFrame, sizes: DataFrame, tree: _Tree, sample: _Rows, same: bool,
            most: int) -> DataFrame:
    """The ``most`` best rows ``(anchor, positive, other, score, rank)`` of every window, of the same label or of others.

    ``sizes`` holds the number of ``blocks`` of every leaf.
    """
    routed = asks.mapInArrow(lambda batches: _route(batches, tree, sample, same, most), f"{_ASK}, leaf int").checkpoint()
    packs = routed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / ASKED).alias("packs"))
    packed = routed.join(F.broadcast(packs), "leaf").groupBy("leaf", F.pmod(F.xxhash64("id"), "packs").alias("pack")).agg(
        F.collect_list(F.struct("id", "label", "vector", "windows")).alias("asks"))
    dealt = packed.join(F.broadcast(sizes), "leaf").select(
        "leaf", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("number"), "asks")
    compared = dealt.join(blocks, ["leaf", "number"]).select("asks", "block").mapInArrow(
        lambda batches: _compare(batches, same, most), "anchor long, positive long, other long, score long")
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "other")
    return compared.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(embeddings: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), steps: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", leaf: int = LEAF) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels within a window of scores.

    ``anchor`` tells which rows are anchors.  A component ``x`` counts as ``floor(steps * x)``; the score of two rows is
    their inner product, exact below 2**53 / 100.  Higher scores come first, equal ones by the smaller id.  An anchor's
    positives are its best ``positives`` other rows of the same label; a negative's score lies between both ``percent`` of
    the positive's.  Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null id, label, vector or component, or a component that is not finite, take no part.  A shorter vector
    counts as padded with zeros.  Rows that share an id must be equal and count once.  Other columns are ignored.
    """
    checkpoint_root(embeddings.sparkSession)
    rows = embeddings.filter(F.coalesce(anchor, F.lit(False))).select(F.lit(True).alias("asks"), F.col(id_col).alias("id"))
    known = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                              F.col(vector_col).cast("array<double>").alias("v"))
    whole = known.filter("id is not null and label is not null and v is not null").filter(
        F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))).dropDuplicates(["id"])
    size = whole.agg(F.max(F.size("v"))).first()[0] or 1
    packed = whole.mapInArrow(lambda batches: _pack(batches, size, steps),
                              "id long, label long, vector binary, square double").checkpoint()
    if packed.isEmpty():
        return packed.select(*[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("anchor_id", "long"), ("positive_id", "long"), ("rank", "int"), ("negative_id", "long"),
            ("positive_score", "long"), ("negative_score", "long"))])
    tree, placed, drawn = _grow_index(packed, leaf)
    sample = _Rows(np.array([r["id"] for r in drawn]), np.array([r["label"] for r in drawn]),
                   np.array([np.frombuffer(bytes(r["vector"])) for r in drawn]))
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).checkpoint()
    blocks = placed.join(F.broadcast(sizes), "leaf").groupBy(
        "leaf", F.pmod(F.xxhash64("id"), "blocks").alias("number")).agg(
        F.collect_list(F.struct("id", "label", "vector")).alias("block")).checkpoint()
    anchors = placed.drop("leaf").join(rows.select("id").distinct(), "id", "left_semi")
    window = F.struct(F.lit(None).cast("long").alias("positive"), F.lit(float("-inf")).alias("least"),
                      F.lit(float("inf")).alias("most"))
    own = _search(anchors.withColumn("windows", F.array(window)), blocks, sizes, tree, sample, True, positives).select(
        "anchor", F.col("other").alias("positive"), F.col("score").alias("positive_score")).checkpoint()
    low, high = percent
    windows = own.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct(
        "positive", F.ceil(F.col("positive_score") * low / 100).cast("double").alias("least"),
        F.floor(F.col("positive_score") * high / 100).cast("double").alias("most"))).alias("windows"))
    found = _search(anchors.join(windows, "id"), blocks, sizes, tree, sample, False, negatives)
    return found.join(own, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
