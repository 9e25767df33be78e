"""Near-duplicate embeddings through a refined neighbour graph.

The graph starts from short stretches of a few random orders, in which close
vectors tend to stand together, and is refined by comparing every vector with
the neighbours of its neighbours.  A list whose places are all taken by links
grows.  Links join vectors into components; a link that no list has room for
still counts for them, unless other links are known to join its ends.  Links are
then counted exactly inside each component, block against block.
A sample of vectors is compared with all others to measure the recall, and
further random orders are added until it suffices.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.operators.components import star_components
from claimsight.session import checkpoint_root

#: Neighbours kept per vector; lists full of links hold up to ``GROWTH`` times as many.
NEIGHBOURS, GROWTH = 8, 4
ORDERS, ROUNDS = 6, 2
STRETCH = 512
#: Neighbours less similar than this lead to no links and are dropped.
USEFUL = 0.8
#: Vectors with links that an audit needs, and how many vectors it draws at a time to find them.
AUDITED, DRAWN, RECALL = 200, 2000, 0.99
#: Vectors per block when links of a component are counted, on average.
BLOCK = 256


def _unit_vectors(batches: Iterator[pa.RecordBatch], size: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Vectors of length one as packed doubles, with their place in each random order."""
    planes = np.random.default_rng(seed).normal(size=(size, ORDERS * 32))
    bits = 1 << np.arange(31, -1, -1, dtype=np.int64)
    for batch in batches:
        vectors = np.zeros((batch.num_rows, size))
        for i, vector in enumerate(batch.column(1)):
            if vector.is_valid:
                own = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                vectors[i, :len(own)] = own
        vectors /= np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-300)  # squares cannot overflow
        lengths = np.linalg.norm(vectors, axis=1)
        good = np.flatnonzero(np.isfinite(lengths) & (lengths > 0))
        vectors = vectors[good] / lengths[good, None]
        places = ((vectors @ planes > 0).reshape(len(good), ORDERS, 32) * bits).sum(axis=2)
        yield pa.record_batch([
            batch.column(0).take(pa.array(good)), pa.array([v.tobytes() for v in vectors], pa.binary()),
            pa.ListArray.from_arrays(pa.array(np.arange(0, places.size + 1, ORDERS, dtype=np.int32)),
                                     pa.array(places.ravel()))], names=["id", "vector", "places"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _joined(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix: the first row that any chain of links leads to."""
    linked = linked | np.eye(len(linked), dtype=bool)
    lowest = np.arange(len(linked))
    while True:
        fresh = np.where(linked, lowest, len(linked)).min(axis=1, initial=len(linked))
        fresh = fresh[fresh]
        if (fresh == lowest).all():
            return lowest
        lowest = fresh


def _stretches(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Nearest neighbours within overlapping stretches of sorted vectors, and one link per vector if it has any.

    Rows without a cosine tell which vectors the links of a stretch join, directly or not.
    """
    for batch in batches:
        for begin in range(0, max(1, batch.num_rows - STRETCH // 2), STRETCH // 2):
            part = batch.slice(begin, STRETCH)
            ids, vectors = part.column("id").to_numpy(), _matrix(part.column("vector"))
            cosine = vectors @ vectors.T
            cosine[ids[:, None] == ids] = -1
            nearest = np.argsort(-cosine, axis=1)[:, :NEIGHBOURS]
            first = np.argmax(cosine >= least, axis=1)[:, None]
            other = np.concatenate([nearest, first], axis=1)
            near = np.take_along_axis(cosine, other, axis=1)
            row, place = np.nonzero(near >= min(USEFUL, least))
            yield pa.record_batch([pa.array(ids[row]), pa.array(ids[other[row, place]]), pa.array(near[row, place])],
                                  names=["id", "other", "cosine"])
            linked = cosine >= least
            lowest = _joined(linked | linked.T)
            row = np.flatnonzero(lowest != np.arange(len(lowest)))
            yield pa.record_batch([pa.array(ids[row]), pa.array(ids[lowest[row]]), pa.nulls(len(row), pa.float64())],
                                  names=["id", "other", "cosine"])


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            cosine = (_matrix(batch.column("vector")) * _matrix(batch.column("other_vector"))).sum(axis=1)
            yield pa.record_batch([batch.column("id"), batch.column("other"), pa.array(cosine), batch.column("joined")],
                                  names=["id", "other", "cosine", "joined"]).filter(pa.array(cosine >= min(USEFUL, least)))


def _refine(graph: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """Add neighbours of neighbours; keep the nearest of each vector and every link that may join components.

    The links of ``graph`` must be known already: a new link between the ends of two of them joins nothing.
    """
    near = graph.select("id", "other", (F.col("cosine") >= least).alias("linked"))
    onward = near.select(F.col("id").alias("other"), F.col("other").alias("next"), F.col("linked").alias("next_linked"))
    pairs = near.join(onward, "other").filter("id <> next").groupBy("id", F.col("next").alias("other")).agg(
        F.bool_or(F.col("linked") & F.col("next_linked")).alias("joined")).join(
        graph.select("id", "other"), ["id", "other"], "left_anti")
    compared = pairs.join(vectors.select("id", "vector"), "id").join(
        vectors.select(F.col("id").alias("other"), F.col("vector").alias("other_vector")), "other").mapInArrow(
        lambda batches: _compare(batches, least), "id long, other long, cosine double, joined boolean")
    return _nearest(graph.select("id", "other", "cosine", F.lit(True).alias("joined")).unionByName(compared), least).checkpoint()


def _nearest(edges: DataFrame, least: float) -> DataFrame:
    """The nearest of each vector, ``listed``, and links beyond them whose ends are not ``joined`` otherwise."""
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("cosine"), "other"))
    link = F.col("cosine") >= least
    listed = (F.col("place") <= NEIGHBOURS) | (link & (F.col("place") <= GROWTH * NEIGHBOURS))
    return edges.distinct().withColumn("place", place).withColumn("listed", listed).filter(
        F.col("listed") | (link & ~F.col("joined"))).select("id", "other", "cosine", "listed")


def _count_blocks(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links from every vector of one block to the vectors of another; equal vectors count by their number."""
    for batch in batches:
        for one, other in zip(batch.column("block"), batch.column("other_block"), strict=True):
            a, b = one.values, other.values
            linked = _matrix(a.field("vector")) @ _matrix(b.field("vector")).T >= least
            linked |= a.field("id").to_numpy()[:, None] == b.field("id").to_numpy()
            yield pa.record_batch([a.field("id"), pa.array(linked @ b.field("copies").to_numpy())],
                                  names=["id", "n"])


def _count_links(vectors: DataFrame, components: DataFrame, least: float) -> DataFrame:
    """``(id, component, n)``: the component, and the vectors within reach of one link, the own ones included."""
    placed = vectors.select("id", "vector", "copies").join(components, F.col("id") == F.col("node")).drop("node")
    sizes = placed.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    blocks = placed.join(sizes, "component").groupBy(
        "component", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("number")).agg(
        F.collect_list(F.struct("id", "vector", "copies")).alias("block")).drop("number").checkpoint()
    counted = blocks.join(blocks.withColumnRenamed("block", "other_block"), "component").select(
        "block", "other_block").mapInArrow(lambda batches: _count_blocks(batches, least), "id long, n long")
    return counted.groupBy("id").agg(F.sum("n").alias("n")).join(
        components.withColumnRenamed("node", "id"), "id").checkpoint()


def _recall(vectors: DataFrame, counted: DataFrame, least: float) -> float:
    """Share of a vector's links that were found, on average over random vectors with links.

    Vectors are compared with all others until ``AUDITED`` with links lie outside components of more than ``BLOCK``
    vectors, or none are left to draw.  Large components are averaged apart, and the lower average counts, so their
    many links hide nothing.
    """
    sizes = counted.groupBy("component").agg((F.count(F.lit(1)) > BLOCK).alias("large"))
    total = vectors.count()
    drawn = vectors.withColumn("ticket", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(max(total, 1))))
    shares: dict[bool, list[float]] = {False: [], True: []}
    for begin in range(0, total, DRAWN):
        sample = drawn.filter(F.col("ticket").between(begin, begin + DRAWN - 1)).join(
            counted.join(sizes, "component").select("id", "n", "large"), "id", "left").select(
            "vector", "copies", F.coalesce("n", "copies").alias("n"), F.coalesce("large", F.lit(False)).alias("large")).collect()
        if not sample:
            continue
        asked = np.frombuffer(b"".join(bytes(r["vector"]) for r in sample), np.float64).reshape(len(sample), -1)

        def scan(batches: Iterator[pa.RecordBatch], asked: np.ndarray = asked) -> Iterator[pa.RecordBatch]:
            found = np.zeros(len(asked), np.int64)
            for batch in batches:
                for first in range(0, batch.num_rows, 1000):
                    part = batch.slice(first, 1000)
                    found += part.column("copies").to_numpy() @ (_matrix(part.column("vector")) @ asked.T >= least)
            yield pa.record_batch([pa.array(np.arange(len(asked))), pa.array(found)], names=["row", "n"])

        true = vectors.select("vector", "copies").mapInArrow(scan, "row long, n long").groupBy("row").agg(F.sum("n"))
        for row, n in true.collect():
            own = sample[row]
            if n > own["copies"]:
                shares[own["large"]].append((own["n"] - own["copies"]) / (n - own["copies"]))
        if len(shares[False]) >= AUDITED:
            break
    return min((sum(found) / len(found) for found in shares.values() if found), default=1.0)


def embedding_links(embeddings: DataFrame, least: float = 0.95, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``least``.

    Returns per row: the id, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id reachable, the
    own id included) and ``kept`` (whether that is the own id).  Null and zero vectors and vectors with null or
    non-finite components have no links.  A shorter vector counts as padded with zeros.  Rows with the same id must
    hold the same vector; a null id has no links, a null ``component_id`` and is kept.
    """
    checkpoint_root(embeddings.sparkSession)
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    whole = rows.filter("id is not null and size(v) > 0").filter(~F.exists("v", lambda x: x.isNull() | F.isnan(x)))
    size = whole.agg(F.max(F.size("v"))).first()[0] or 1
    graph = links = None
    for attempt in count():
        unit = whole.dropDuplicates(["id"]).mapInArrow(
            lambda batches, seed=attempt: _unit_vectors(batches, size, seed),
            "id long, vector binary, places array<long>").checkpoint()
        vectors = unit.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                             F.first("places").alias("places")).checkpoint()
        turns = vectors.select("id", "vector", F.posexplode("places").alias("turn", "place"))
        start = turns.repartitionByRange("turn", "place").sortWithinPartitions("turn", "place").select(
            "id", "vector").mapInArrow(lambda batches: _stretches(batches, least), "id long, other long, cosine double")
        start = start.checkpoint()
        fresh = start.filter("cosine is null").select("id", "other")
        links = fresh if links is None else links.unionByName(fresh)
        start = start.filter("cosine is not null")
        graph = _nearest((start if graph is None else start.unionByName(graph)).withColumn("joined", F.lit(True)),
                         least).drop("listed").checkpoint()
        for _ in range(ROUNDS):
            refined = _refine(graph, vectors, least)
            links = links.unionByName(refined.filter(F.col("cosine") >= least).select("id", "other"))
            graph = refined.filter("listed").drop("listed")
        components = star_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
        counted = _count_links(vectors, components, least)
        if _recall(vectors, counted, least) >= RECALL:
            break
    merged = vectors.join(counted, "id", "left").select(
        "vector", (F.coalesce("n", "copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    found = unit.select("id", "vector").join(merged, "vector").drop("vector")
    return rows.select("id").join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def embedding_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links among all ``embeddings``."""
    return embedding_links(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
