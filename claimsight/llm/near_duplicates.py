"""Near-duplicate documents by MinHash banding, confirmed on full shingle sets.

Each text is turned into its set of word shingles, and the set into many
universal hash minima.  Groups of minima form bands; documents that share a
band are candidates.  Candidates are screened on their signatures, confirmed
on their full shingle sets, and joined into groups by connected components.

Documents with equal shingle sets are merged first and compared as one.
Inside a band's bucket no list of all pairs is made: every document is compared
with one pivot, and pairs across groups that are still apart afterwards are
compared with further pivots as long as these help; what is left is compared block
by block, on full shingle sets.  No link that could join two groups is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.llm.words import Words, iter_words, mix, odd_constants, windows
from claimsight.operators.components import both_ways, star_components
from claimsight.session import checkpoint_root, freed_shuffles

SHINGLE_WORDS = 5
BANDS = 40
ROWS = 6
#: A pair of similarity 0.75 shares no band with probability (1 - 0.75**6)**40, 4 in 10,000.

#: Documents in one block that another document is compared with, on average.
BLOCK = 256
#: Shingles in one block, on average; long documents make smaller blocks.
BLOCK_SHINGLES = 1 << 19

_SKETCH = "id long, shingles long, set_hash binary, bands array<long>, signature binary"
_SETS = "id long, shingles long, members binary"


def _sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of every text, with ``len + 1`` offsets; a shorter text is one shingle."""
    found, offsets = windows(words, SHINGLE_WORDS)
    rows = []
    for i in range(len(words)):
        own = found[offsets[i]:offsets[i + 1]]
        if len(own) == 0 and words.offsets[i] < words.offsets[i + 1]:
            short = words.hashes[words.offsets[i]:words.offsets[i + 1]]
            own = mix((short * odd_constants(len(short), 3)).sum(keepdims=True))
        rows.append(np.unique(own))
    return np.concatenate([*rows, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(r) for r in rows])])


def _minima(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of ``BANDS * ROWS`` hash minima per text that has shingles."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    factors = (odd_constants(BANDS * ROWS, 4) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    shifts = (odd_constants(BANDS * ROWS, 5) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), len(factors)), dtype=np.uint32)
    hashed = np.empty_like(low)
    for k, (factor, shift) in enumerate(zip(factors, shifts, strict=True)):
        np.multiply(low, factor, out=hashed)
        hashed += shift
        out[:, k] = np.minimum.reduceat(hashed, starts)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = odd_constants(ROWS, 6)
    for batch in batches:
        ids = batch.column(0)
        for words in iter_words(batch.column(1), lower=True):
            shingles, offsets = _sets(words)
            filled = np.flatnonzero(np.diff(offsets))
            if not len(filled):
                continue
            starts = offsets[filled]
            minima = _minima(shingles, starts)
            bands = mix((minima.reshape(-1, BANDS, ROWS) * factors).sum(axis=2, dtype=np.uint64)
                        + np.arange(BANDS, dtype=np.uint64))
            sums = np.stack([np.add.reduceat(shingles, starts), np.add.reduceat(mix(shingles), starts)], axis=1)
            signature = mix(minima.astype(np.uint64)).astype(np.uint8)
            flat = pa.array(bands.view(np.int64).ravel())
            yield pa.record_batch([
                ids.take(pa.array(filled + words.first)), pa.array(np.diff(offsets)[filled]),
                pa.array([x.tobytes() for x in sums], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32)), flat),
                pa.array([x.tobytes() for x in signature], pa.binary()),
            ], names=["id", "shingles", "set_hash", "bands", "signature"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in iter_words(batch.column(1), lower=True):
            shingles, offsets = _sets(words)
            yield pa.record_batch([
                batch.column(0).slice(words.first, len(words)), pa.array(np.diff(offsets)),
                pa.array([shingles[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary()),
            ], names=["id", "shingles", "members"])


def _screen(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose signatures agree in fewer than the share ``least`` of all places."""
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                    for c in ("sa", "sb"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= least))


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose full sets overlap by at least ``percent`` of their union."""
    for batch in batches:
        keep = []
        for one, other in zip(batch.column("ma"), batch.column("mb"), strict=True):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= percent * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _overlaps(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets overlap by at least ``percent`` of their union."""
    if 100 * min(len(one), len(other)) < percent * max(len(one), len(other)):
        return False
    both = int((other[np.minimum(np.searchsorted(other, one), len(other) - 1)] == one).sum())
    return 100 * both >= percent * (len(one) + len(other) - both)


class _Block:
    """Some documents of one bucket with all that is needed to compare them."""

    def __init__(self, rows: pa.StructArray):
        self.ids, self.parts = (rows.field(name).to_numpy() for name in ("id", "part"))
        self.apart = rows.field("apart").to_numpy(zero_copy_only=False)
        self.signatures = np.frombuffer(b"".join(rows.field("signature").to_pylist()), np.uint8).reshape(len(rows), -1)
        self.earlier = rows.field("earlier").flatten().to_numpy().reshape(len(rows), -1)
        self.rows = rows

    def sets(self) -> list[np.ndarray]:
        return [np.frombuffer(x.as_buffer(), np.uint64) for x in self.rows.field("members")]

    def likely(self, i: int, others: _Block, least: float) -> np.ndarray:
        """Documents of another block and part whose signatures agree with those of document ``i``.

        Similar documents share several bands; a pair is likely only in the first one, where no earlier band is equal.
        """
        found = (others.signatures == self.signatures[i]).mean(axis=1) >= least
        found &= (others.parts != self.parts[i]) & ~(others.earlier == self.earlier[i]).any(axis=1)
        return found & (~others.apart | (others.ids > self.ids[i]))  # of two asked documents the smaller id asks


def _likely_documents(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Documents in any likely pair of two blocks, each once."""
    for batch in batches:
        for bucket, asks, block in zip(*(batch.column(c) for c in ("bucket", "asks", "block")), strict=True):
            asked, others = _Block(asks.values), _Block(block.values)
            likely = np.array([asked.likely(i, others, least) for i in range(len(asked.ids))]).reshape(len(asked.ids), -1)
            ids = np.union1d(asked.ids[likely.any(axis=1)], others.ids[likely.any(axis=0)])
            yield pa.record_batch([pa.array(np.full(len(ids), bucket.as_py())), pa.array(ids)], names=["bucket", "id"])


def _link_blocks(batches: Iterator[pa.RecordBatch], least: float, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between two blocks that join parts, confirmed on full sets; parts already joined are not compared again."""
    for batch in batches:
        links = []
        for asks, block in zip(batch.column("asks"), batch.column("block"), strict=True):
            asked, others = _Block(asks.values), _Block(block.values)
            own, sets, joined = asked.sets(), others.sets(), {}

            def root(part: int, joined: dict = joined) -> int:
                while part in joined:
                    part = joined[part]
                return part

            for i, part in enumerate(asked.parts):
                for j in np.flatnonzero(asked.likely(i, others, least)):
                    a, b = root(part), root(others.parts[j])
                    if a != b and _overlaps(own[i], sets[j], percent):
                        joined[a] = b
                        links.append(sorted((int(asked.ids[i]), int(others.ids[j]))))
        yield pa.record_batch([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], names=["a", "b"])


class _Verifier:
    """Checks candidate pairs of merged documents, first on signatures, then on full shingle sets."""

    def __init__(self, texts: DataFrame, sketches: DataFrame, members: DataFrame, percent: int):
        """``members`` holds the ids of all documents that may occur in a pair."""
        self.percent = percent
        ids = members.select("id").distinct()
        # Most documents share no bucket: the sketches of the others are picked once, not for every comparison.
        self.sketches = sketches.select("id", "bands", "signature").join(ids, "id", "left_semi").checkpoint()
        self.sets = texts.join(ids, "id", "left_semi").mapInArrow(
            _full_sets, _SETS).dropDuplicates(["id"]).checkpoint()
        # Four standard errors below the threshold: of pairs right at it, fewer than one in ten thousand are lost.
        share = percent / 100
        self.least = share - 4 * (share * (1 - share) / (BANDS * ROWS)) ** 0.5

    def __call__(self, pairs: DataFrame) -> DataFrame:
        def with_both(left: DataFrame, right: DataFrame, value: str, short: str) -> DataFrame:
            for side in ("a", "b"):
                left = left.join(right.select(F.col("id").alias(side), F.col(value).alias(short + side)), side)
            return left.select("a", "b", short + "a", short + "b")

        least, percent = self.least, self.percent
        likely = with_both(pairs, self.sketches, "signature", "s").mapInArrow(
            lambda batches: _screen(batches, least), "a long, b long").checkpoint()
        return with_both(likely, self.sets, "members", "m").mapInArrow(
            lambda batches: _confirm(batches, percent), "a long, b long")


    def across_parts(self, apart: DataFrame, parts: DataFrame) -> DataFrame:
        """Links ``(a, b)`` that join the parts of each bucket as far as true links do.

        Documents outside their bucket's largest part are compared with all others.  Both sides lie in blocks of about
        ``BLOCK`` documents or ``BLOCK_SHINGLES`` shingles, which are compared whole, so pairs are never listed.
        """
        least, percent = self.least, self.percent
        main = parts.groupBy("bucket").agg(F.max_by("part", F.struct("n", "part")).alias("main"))
        signed = apart.join(main, "bucket").join(self.sketches, "id").select(
            "bucket", "id", "part", "signature", F.slice("bands", F.lit(1), F.col("band")).alias("earlier"),
            (F.col("part") != F.col("main")).alias("apart")).checkpoint()

        def blocks(rows: DataFrame, name: str, number: str) -> DataFrame:
            share = F.count(F.lit(1)) / BLOCK
            if "shingles" in rows.columns:
                share = F.greatest(share, F.sum("shingles") / BLOCK_SHINGLES)
            sizes = rows.groupBy("bucket").agg(F.ceil(share).alias("_blocks"))
            return rows.join(sizes, "bucket").groupBy(
                "bucket", "_blocks", F.pmod(F.xxhash64("id"), "_blocks").alias(number)).agg(
                F.collect_list(F.struct(*[c for c in rows.columns if c != "bucket"])).alias(name))

        def dealt(rows: DataFrame) -> DataFrame:
            others = blocks(rows, "block", "number")
            asks = blocks(rows.filter("apart"), "asks", "_asked").drop("_blocks").join(
                others.select("bucket", "_blocks").distinct(), "bucket").select(
                "bucket", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("number"), "asks")
            return asks.join(others, ["bucket", "number"]).select("bucket", "asks", "block")

        # Full sets are large: only documents that look like one of another part get theirs.
        likely = dealt(signed).mapInArrow(lambda batches: _likely_documents(batches, least), "bucket long, id long").distinct()
        whole = signed.join(likely, ["bucket", "id"]).join(self.sets, "id").checkpoint()
        return dealt(whole).mapInArrow(lambda batches: _link_blocks(batches, least, percent), "a long, b long")


def _group_links(members: DataFrame, verify: _Verifier) -> DataFrame:
    """Confirmed links ``(a, b)`` that join all bucket members which any chain of true links joins.

    ``members`` has one row ``(bucket, band, id)`` per document and band, of buckets with several documents.
    """
    links = tried = members.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    apart, before = members.withColumn("part", F.col("id")), None
    # Links are few: adding those of each turn must not add tasks to all later steps.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for turn in count():
        rank = F.col("id") if turn == 0 else F.xxhash64("id", F.lit(turn))
        parts = apart.groupBy("bucket", "part").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct(rank.alias("rank"), F.col("id").alias("other"))).alias("first"))
        # Pairs of one bucket that are still in different parts, counted without listing them, and the bucket's pivot.
        open_buckets = parts.groupBy("bucket").agg(
            F.expr("(sum(n) * sum(n) - sum(n * n)) / 2").alias("pairs"),
            F.min(F.struct("first", F.col("part").alias("other_part"))).alias("pivot")).filter("pairs > 0").checkpoint()
        pairs = open_buckets.agg(F.sum("pairs")).first()[0]
        if not pairs:
            return links
        apart = apart.join(open_buckets.select("bucket", "pivot.first.other", "pivot.other_part"), "bucket").checkpoint()
        # Pivots pay as long as each halves what is left; then the rest is compared block by block.
        last = before is not None and 2 * pairs > before
        before = pairs
        if last:
            parts = apart.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n"))
            return links.unionByName(verify.across_parts(apart, parts)).coalesce(tasks).checkpoint()
        fresh = apart.filter("part <> other_part").select(
            F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
        fresh = fresh.distinct().join(tried, ["a", "b"], "left_anti").checkpoint()
        links = links.unionByName(verify(fresh)).coalesce(tasks).checkpoint()
        tried = tried.unionByName(fresh)
        # Documents with the same smallest neighbour are connected; what one step leaves apart is compared again.
        nearest = both_ways(links).groupBy(F.col("hub").alias("id")).agg(F.min("far").alias("nearest"))
        apart = apart.select("bucket", "band", "id").join(nearest, "id", "left").select(
            "bucket", "band", "id", F.least("id", "nearest").alias("part")).checkpoint()
    raise AssertionError("unreachable")


def near_duplicate_groups(docs: DataFrame, percent: int = 75, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Group documents whose 5-word shingle sets overlap by at least ``percent`` percent of their union.

    Returns one row per input row: the id, ``n_shingles`` (size of the set), ``component_id`` (smallest id
    reachable through links, the own id included) and ``kept`` (whether that is the own id).  Words are compared
    with A-Z folded to a-z.  A text with fewer words than a shingle is one shingle.  Empty and null texts have no
    shingles and form groups of one.  Rows with the same id must hold the same document and get the same group;
    a null id is in no group: its ``component_id`` is null and ``kept`` is true.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    with freed_shuffles(docs.sparkSession):
        sketches = texts.filter("id is not null").mapInArrow(_sketch, _SKETCH).checkpoint()
        same_set = ["set_hash", "shingles"]
        merged = sketches.groupBy(*same_set).agg(F.min("id").alias("id"))
        lone = sketches.join(merged.select("id"), "id", "left_semi").dropDuplicates(["id"]).select("id", "bands", "signature")
        dealt = lone.select("id", F.posexplode("bands").alias("band", "bucket"))
        shared = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
        members = dealt.join(shared, "bucket").checkpoint()
        links = _group_links(members, _Verifier(texts, lone, members, percent))
        components = star_components(links)
    groups = merged.join(components, F.col("id") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "id").alias("component_id"))
    grouped = sketches.select("id", *same_set).join(groups, same_set).select("id", "shingles", "component_id")
    return texts.select("id").join(grouped.dropDuplicates(["id"]), "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("shingles", F.lit(0)).alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def near_duplicates_job(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
