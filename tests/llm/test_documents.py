"""Document operators against brute force, on small rows that include odd ones."""

import hashlib
import itertools
import os
import random
import re
import time
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimsight.llm import byte_pairs, mixing, near_duplicates, passages, quality_model, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, score double, n_words long, size string"


def words_of(text):
    return WORD.findall(text or "")


def shuffled_text(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, repeats, blanks, null, empty, very long and short ones."""
    rng = random.Random(5)
    base, shared = shuffled_text(rng, 300), shuffled_text(rng, 40)
    near = []
    for _ in range(12):
        words = base.split()
        for _ in range(rng.randrange(1, 12)):
            words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    odd = [None, "", " \n\t ", "one", "One", "two words", base, base, base.upper(), "a b c d e f " * 30,
           "line one\nline one\n\nline two\nline one", " nbsp wide \x1f sep", shuffled_text(rng, 30_000)]
    mixed = [f"{shuffled_text(rng, 25)} {shared}\n{shuffled_text(rng, 25)}" for _ in range(8)]
    return near + odd + mixed + [shuffled_text(rng, rng.randrange(5, 80)) for _ in range(30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that the operators add or use themselves."""
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 5}", 0.5, 9, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates_equal_brute_force(docs, texts):
    def shingles(text):
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = [shingles(text) for text in texts]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in rows.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(sets))}


def test_grouping_leaves_no_shuffle_files_behind(spark, docs):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffle_files()
    near_duplicates.near_duplicate_groups(docs)
    end = time.monotonic() + 20
    while (left := shuffle_files() - before) and time.monotonic() < end:
        time.sleep(0.2)  # files are deleted in the background
    assert not left


def test_pairs_are_compared_in_the_first_band_they_really_share(spark):
    # Made-up sketches: all signature places agree, but only the last of all bands is equal.
    bands = near_duplicates.BANDS
    sketches = spark.createDataFrame(
        [(i, [100 * i + k for k in range(bands - 1)] + [7], bytearray(bands * near_duplicates.ROWS)) for i in (1, 2)],
        "id long, bands array<long>, signature binary")
    apart = spark.createDataFrame([(7, bands - 1, i, i) for i in (1, 2)], "bucket long, band int, id long, part long")
    texts = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e")], "id long, text string")
    parts = apart.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n"))
    verify = near_duplicates._Verifier(texts, sketches, apart, 75)
    assert {tuple(r) for r in verify.across_parts(apart, parts).collect()} == {(1, 2)}


def test_parts_are_joined_by_few_links_whatever_the_blocks(spark, monkeypatch):
    # Made-up chain in one bucket: neighbours overlap by 90%, the ends not at all; one text is far from all.
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[5 * i:5 * i + 100])) for i in range(40)] + [(99, " ".join(reversed(words[:100])))]
    texts = spark.createDataFrame(rows, "id long, text string")
    sketches = texts.mapInArrow(near_duplicates._sketch, near_duplicates._SKETCH)
    apart = texts.select(F.lit(7).cast("long").alias("bucket"), F.lit(0).alias("band"), "id", F.col("id").alias("part"))
    parts = apart.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n"))
    verify = near_duplicates._Verifier(texts, sketches, apart, 75)
    links = {tuple(r) for r in verify.across_parts(apart, parts).collect()}
    assert len(links) < 40 * 4 and {abs(a - b) for a, b in links} <= {1, 2}
    assert 99 not in {x for link in links for x in link}
    reached, more = {0}, {0}
    while more:
        more = {y for a, b in links for x, y in ((a, b), (b, a)) if x in reached} - reached
        reached |= more
    assert reached == set(range(40))


def test_unlucky_signatures_do_not_drop_a_pair(spark):
    # Made-up signatures: 155 of 240 places agree, though the texts overlap by more than 75%.
    text = " ".join(f"w{i}" for i in range(100))
    texts = spark.createDataFrame([(1, text), (2, text + " x")], "id long, text string")
    sketches = spark.createDataFrame([(1, [0], bytearray(240)), (2, [0], bytearray(155) + bytearray([1] * 85))],
                                     "id long, bands array<long>, signature binary")
    verify = near_duplicates._Verifier(texts, sketches, texts.select("id"), 75)
    pairs = spark.createDataFrame([(1, 2)], "a long, b long")
    assert [tuple(r) for r in verify(pairs).collect()] == [(1, 2)]


def test_passages_equal_brute_force(docs, texts):
    first = {}
    for i, text in enumerate(texts):
        words = words_of(text)
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    for row in passages.remove_repeated_passages(docs, single_blanks=True).collect():
        words, gone = words_of(texts[row.doc_id]), set()
        for k in range(len(words) - 12):
            if first[tuple(words[k:k + 13])] < row.doc_id:
                gone.update(range(k, k + 13))
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert (row.text or "") == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_one_shard_is_searched_with_several_small_indexes(monkeypatch):
    # Made-up texts, each there twice, so that every piece is shared.
    rng, sizes, build = random.Random(3), [], passages.FMIndex
    texts = [shuffled_text(rng, 200) for _ in range(60)]
    monkeypatch.setattr(passages, "SEARCHED", 200, raising=False)
    monkeypatch.setattr(passages, "FMIndex", lambda text, window: sizes.append(len(text)) or build(text, window))
    rows = pa.record_batch([pa.array(range(120)), pa.array(texts + texts)], names=["doc_id", "text"])
    found = passages._gather(passages._search(passages._deal(iter([rows]), 1), 1))
    covered = {}
    for batch in found:
        for doc, spans in zip(batch["id"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            covered[doc] = {k for i, j in zip(spans[::2], spans[1::2], strict=True) for k in range(i, j)}
    assert covered == {doc: set(range(200)) for doc in range(60, 120)}
    assert len(sizes) > 10 and max(sizes) < sum(sizes) / 4


def test_untouched_texts_keep_their_blanks(docs, texts):
    for row in passages.remove_repeated_passages(docs).filter("n_removed = 0").collect():
        assert row.text == texts[row.doc_id]


def test_mix_comes_near_its_targets_and_is_reproducible(docs):
    mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text")))
    rows = mixed.collect()
    again = mixing.mix_sources(docs.repartition(7), mixing.word_count(F.col("text"))).collect()
    assert sorted((r.doc_id, r.copies) for r in rows) == sorted((r.doc_id, r.copies) for r in again)
    taken, largest, target = Counter(), Counter(), {}
    for r in rows:
        taken[r.source] += r.size * r.copies
        largest[r.source] = max(largest[r.source], r.size)
        target[r.source] = r.target
        assert 0 <= r.copies <= 3 and r.target <= 3 * r.source_size + 1e-6
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert mixing.take_copies(mixed).count() == sum(r.copies for r in rows)


def test_statistics_equal_brute_force(docs, texts):
    for row in quality_rules.text_statistics(docs).collect():
        text = texts[row.doc_id] or ""
        words, places, lines = words_of(text), defaultdict(list), [x for x in text.split("\n") if words_of(x)]
        for i in range(len(words) - 4):
            places[tuple(words[i:i + 5])].append(i)
        repeated = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 5)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_binomial_tail_is_exact(spark):
    from math import comb
    cases = [(k, n) for n in (1, 20, 300) for k in range(0, 4) if k <= n * 0.05]
    rows = spark.createDataFrame(cases, "k long, n long").select(
        "k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.05).alias("p")).collect()
    for r in rows:
        assert r.p == pytest.approx(sum(comb(r.n, j) * 0.05 ** j * 0.95 ** (r.n - j) for j in range(r.k + 1)))


def test_rules_rarely_reject_good_documents(spark):
    rng = random.Random(3)
    rows = [(i, shuffled_text(rng, 60) + (" #$#$%" * 30 if i % 4 == 0 else "")) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    kept = quality_rules.apply_rules(quality_rules.text_statistics(docs), labels).groupBy(
        (F.col("doc_id") % 4 == 0).alias("bad")).agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()
    assert {r.bad: round(r.share, 1) for r in kept} == {True: 0.0, False: 1.0}


def test_byte_pairs_equal_the_libraries(spark, docs, texts):
    ranks = byte_pairs.read_ranks(spark, byte_pairs.vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={token: i for i, token in enumerate(ranks.tokens)})
    for row in byte_pairs.encode_texts(docs, ranks).collect():
        expected = library.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in expected)
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()
    path = byte_pairs.vocabulary_file("byte_bpe_50k.json")
    counted = docs.unionByName(spark.createDataFrame(
        [(-1, "a <|endoftext|><|endoftext|> b's  ", None, None, None, None)], SCHEMA))
    tokenizer = Tokenizer.from_file(path)
    for row in byte_pairs.count_tokens(counted, byte_pairs.read_json_vocabulary(spark, path)).collect():
        text = "a <|endoftext|><|endoftext|> b's  " if row.doc_id == -1 else texts[row.doc_id] or ""
        assert row.n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert row.n_bytes == len(text.encode())


def test_long_pieces_merge_like_short_ones(spark):
    ranks = byte_pairs.read_ranks(spark, byte_pairs.vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    encoder, rng = byte_pairs.Encoder(ranks), random.Random(1)
    for _ in range(50):
        parts = [encoder.bytes[b] for b in bytes(rng.choice(b"aehtrn") for _ in range(60))]
        assert encoder._merge(list(parts)) == encoder._merge_long(list(parts))


def test_quality_model_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = quality_model.quality_scores_job(spark, folder).filter("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    vocabulary = byte_pairs.read_ranks(spark, byte_pairs.vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    model = quality_model.fit_on_labels(none, none.select("doc_id", F.lit(1).alias("quality")), "quality")
    for result in (near_duplicates.near_duplicate_groups(none), passages.remove_repeated_passages(none),
                   mixing.mix_sources(none, mixing.word_count(F.col("text"))), byte_pairs.encode_texts(none, vocabulary),
                   quality_rules.apply_rules(quality_rules.text_statistics(none), none.select(
                       "doc_id", F.lit(1).alias("quality"))), quality_model.score_documents(none, model)):
        assert result.count() == 0


def test_null_ids_and_repeated_rows(spark):
    text = " ".join(f"x{i}" for i in range(40))
    rows = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text), (None, None)], "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(rows).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in groups) == {
        (None, None, True): 2, (1, 1, True): 2, (2, 1, False): 1}
    cut = passages.remove_repeated_passages(rows).collect()
    assert Counter((r.doc_id, r.n_removed) for r in cut) == {(None, 0): 2, (1, 0): 2, (2, 40): 1}
    assert hashlib.sha256(text.encode()).hexdigest() in {hashlib.sha256((r.text or "").encode()).hexdigest() for r in cut}


def test_columns_with_clashing_names_stay(spark):
    names = ["_size", "_key", "_row", "_doc", "_copy", "_spans", "_span_id", "spans", "id", "doc"]
    text = " ".join(f"x{i}" for i in range(40))
    rows = spark.createDataFrame([(i, text, "s", 9, *[f"{c}{i}" for c in names]) for i in range(4)],
                                 ["doc_id", "text", "source", "Size", *names])
    cut = passages.remove_repeated_passages(rows)
    assert cut.columns == [*rows.columns, "n_words", "n_removed"]
    mixed = mixing.mix_sources(rows, mixing.word_count(F.col("text")))
    assert mixed.columns == ["doc_id", "text", "source", *names, "size", "source_size", "target", "copies"]
    for result in (cut, mixed, mixing.take_copies(mixed)):
        found = result.collect()
        assert len(found) == 4 and all(r[c] == f"{c}{r.doc_id}" for r in found for c in names)
