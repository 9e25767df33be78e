"""Hard negatives against all pairs of made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from claimsight.llm import hard_negatives as module

SCHEMA = "vec_id long, embedding array<float>, label int, score double, leaf string"


@pytest.fixture(scope="module")
def vectors():
    """Groups around random centres, a third of all rows equal, and odd rows."""
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = []
    for i in range(900):
        label = rng.randrange(5)
        vector = centres[0] if i % 3 == 0 else [c + rng.gauss(0, 0.4) for c in centres[label + (i % 2)]]
        rows.append((i, vector, label))
    odd = [(None, centres[1], 1), (900, None, 1), (901, [1.0, None], 1), (902, [math.nan] * 8, 1), (903, [math.inf] * 8, 1),
           (904, centres[1], None), (905, [], 2), (906, [1.0, 2.0], 2), (907, [0.0] * 8, 2), rows[30], rows[31]]
    return rows + odd


def expected(vectors, anchors):
    rows = {}
    for i, vector, label in vectors:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            # Values are stored in single precision.
            rows[i] = (label, [math.floor(256 * x) for x in vector])
    found = set()
    for a in filter(anchors, rows):
        scores = {i: sum(x * y for x, y in zip(v, rows[a][1], strict=False)) for i, (_, v) in rows.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if i != a and rows[i][0] == rows[a][0]][:5]:
            fits = [i for i in order if rows[i][0] != rows[a][0] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found |= {(a, p, k, i, scores[p], scores[i]) for k, i in enumerate(fits[:10], start=1)}
    return found


def test_negatives_equal_all_pairs(spark, vectors, monkeypatch):
    table = spark.createDataFrame([(*row, 0.5, "x") for row in vectors], SCHEMA).repartition(3)
    exact = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    monkeypatch.setattr(module, "BLOCK", 100)
    monkeypatch.setattr(module, "SAMPLE", 300)
    right = expected(exact, lambda i: i % 20 == 0 or i > 900)
    for leaf in (30, 10_000):
        found = module.hard_negatives(table, (F.col("vec_id") % 20 == 0) | (F.col("vec_id") > 900), leaf=leaf).collect()
        assert len(found) == len(right)
        assert {tuple(r) for r in found} == right


def test_the_tree_leaves_out_distant_subtrees(spark):
    rng = random.Random(3)
    rows = [(i, [100.0 * (k == i % 8) + rng.random() for k in range(8)], i % 2) for i in range(800)]
    packed = spark.createDataFrame(rows, "id long, v array<double>, label long").select("id", "label", "v").mapInArrow(
        lambda batches: module._pack(batches, 8, 10), "id long, label long, vector binary, square double")
    tree, _, _ = module._grow_index(packed.checkpoint(), 50)
    asked = module.np.floor([[10 * x for x in rows[0][1]]])
    meets = tree.meets(asked, module.np.array([900_000.0]), module.np.array([module.np.inf]))
    assert tree.leaves > 8 and 0 < meets.sum() <= tree.leaves / 4


def test_no_vectors(spark):
    assert module.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
