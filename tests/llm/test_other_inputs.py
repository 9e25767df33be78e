"""Chat formatting, page text, embeddings, the FM-index and the whole pipeline."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimsight.llm import chat, embedding_links, main_text
from claimsight.llm.fm_index import FMIndex


def test_best_branch_of_a_reply_tree(spark):
    # Made up for the test: a tree with two branches, a circle of replies and an answer to a missing message.
    rows = [(1, 1, None, "user", "root", 0.0), (1, 2, 1, "assistant", "good <b>", 2.0), (1, 3, 1, "assistant", "bad", 1.0),
            (1, 4, 2, "user", "next", None), (1, 5, 4, "assistant", "a</turn>&lt;", 0.0),
            (2, 1, 2, "user", "circle", 1.0), (2, 2, 1, "user", "circle", 1.0), (3, 9, 8, None, None, 1.0)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    paths = chat.best_paths(messages, per_tree=2)
    formatted = chat.format_paths(paths).select(
        "tree", "branch", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("learned")).alias("learned")).collect()
    found = {(r.tree, r.branch): ([tuple(t) for t in r.turns], r.learned) for r in formatted}
    assert found == {
        (1, 1): ([("user", "root"), ("assistant", "good <b>"), ("user", "next"), ("assistant", "a</turn>&lt;")],
                 "good <b>a</turn>&lt;"),
        (1, 2): ([("user", "root"), ("assistant", "bad")], "bad"), (3, 1): ([("", "")], "")}


def test_turns_without_a_conversation_id_form_one_conversation(spark):
    # Made-up chat turns.
    rows = [(None, 0, "user", "hello"), (None, 1, "assistant", "hi"), (None, 2, "user", "bye"), (5, 0, "user", "alone")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.conversation_digests(turns).collect()}
    assert found == {None: (3, 2), 5: (1, 0)}


def test_page_text_leaves_out_everything_around_the_article(spark):
    # Made-up pages with the usual parts.
    page = ('<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Menu</a></nav>'
            '<div class="ad">Buy now.</div><article><h1>Head &amp; line</h1><p>First  text<br>goes on, <b>here</b>.'
            "<p>Second\n text.</p></article><section class=\"comments\"><p>I like it.</p></section>"
            "<footer>&copy; us</footer><script>var x = '<p>no</p>';</script></body></html>")
    pages = spark.createDataFrame([(1, page, "old"), (2, None, None), (3, "", None)], "page_id long, html string, text string")
    model = main_text.fit([page] * 20)
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages, model).collect()}
    assert found == {1: "Head & line\nFirst text goes on, here.\nSecond text.", 2: "", 3: ""}


def test_embedding_links_equal_brute_force(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(40, 16))
    vectors = np.concatenate([centres[random.integers(0, 40, 500)] + random.normal(0, 0.12, (500, 16)),
                              np.repeat(centres[:1], 60, axis=0), random.normal(size=(100, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, []), (None, [1.0] * 16)]
    found = embedding_links.embedding_links(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = ((unit @ unit.T) >= 0.95).sum(axis=1) - 1
    links = {r.vec_id: r.n_links for r in found.collect()}
    assert sum(links[i] for i in range(len(vectors))) >= 0.98 * true.sum()
    assert all(links[i] <= true[i] for i in range(len(vectors)))
    assert all(links[i] == 0 for i, _ in odd)


def test_links_between_dense_groups_are_not_lost(spark):
    """Two groups of 45 vectors: only the last of one and the first of the other are linked."""
    angles = np.concatenate([np.linspace(0, 0.02, 45), np.linspace(0.3373, 0.3573, 45)])
    unit = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    cosine = unit @ unit.T
    assert (cosine[:45, 45:] >= 0.95).sum() == 1

    def batch(ids):
        return pa.record_batch([pa.array(ids), pa.array([unit[i].tobytes() for i in ids])], names=["id", "vector"])

    # Side by side in one stretch, the far ends first.
    found = [r for b in embedding_links._stretches(iter([batch([0, 89, *range(1, 89)])]), 0.95) for r in b.to_pylist()]
    assert any((r["id"] < 45) != (r["other"] < 45) and (r["cosine"] is None or r["cosine"] >= 0.95) for r in found)

    # Reached over a neighbour that is no link, when nearer vectors fill the list.
    vectors = spark.createDataFrame([(i, bytearray(v.tobytes())) for i, v in enumerate(unit)], "id long, vector binary")
    edges = [(44, 46), (46, 45), (44, 43), *((43, i) for i in range(43))]
    graph = spark.createDataFrame([(a, b, float(cosine[a, b])) for a, b in edges], "id long, other long, cosine double")
    refined = embedding_links._refine(graph, vectors, 0.95).filter("cosine >= 0.95")
    assert refined.filter("id = 44 and other = 45").count() == 1


@pytest.mark.parametrize("spread", [0.001, 1.0])
def test_audit_sees_a_missed_pair_beside_a_crowd(spark, spread):
    """The crowd is one large group with all links found, or has no links at all."""
    random = np.random.default_rng(3)
    crowd = random.normal(size=16) * (spread < 1) + random.normal(0, spread, (1500, 16))
    pair = random.normal(size=16) + random.normal(0, 0.001, (2, 16))
    unit = np.concatenate([crowd, pair])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, bytearray(v.tobytes()), 1) for i, v in enumerate(unit)],
                                    "id long, vector binary, copies long")
    counted = spark.createDataFrame([(i, 0, 1500) for i in range(1500)] if spread < 1 else [],
                                    "id long, component long, n long")
    assert embedding_links._recall(vectors, counted, 0.95) < 0.5


@pytest.mark.parametrize("symbols", [3, 60])
def test_fm_index_finds_every_occurrence(symbols):
    random = np.random.default_rng(4)
    text = np.append(random.integers(1, symbols, 1500), 0)
    text[700] = 0
    index, plain = FMIndex(text, 13), text.tolist()
    for length in (1, 3, 13):
        patterns = np.array([p for i in range(0, 1400, 97) if 0 not in (p := plain[i:i + length])])
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(text))
        for k in range(length - 1, -1, -1):
            low, high = index.extend(patterns[:, k], low, high)
        for pattern, a, b in zip(patterns.tolist(), low, high, strict=True):
            assert sorted(index.suffixes[a:b]) == [i for i in range(len(plain)) if plain[i:i + length] == pattern]


def test_pipeline(spark, data_root):
    import corpus_pipeline
    folder = os.path.join(data_root, "odd")
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.count() > 0
    assert encoded.filter(F.octet_length("ids") != 4 * F.col("n_tokens")).count() == 0
