"""Licence templates against regular expressions, on made-up texts."""

import random
import re

from claimsight.llm.license_texts import TEMPLATES
from claimsight.llm.licenses import license_labels, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_places_equal_regular_expressions(spark):
    templates = {"x": ["a b [[c [[d]] ]] a", "b {{2}} é"], "y": ["[[a]] c", "a {{1}} [[d]] {{1}} b"]}
    patterns = {("x", 0): "a b (c (d )?)?a ", ("x", 1): r"b (\S+ ){0,2}é ",
                ("y", 0): "(a )?c ", ("y", 1): r"a (\S+ )?(d )?(\S+ )?b "}
    rng = random.Random(4)
    texts = [None, "", "...", "A, B-c\nD a", "a b " * 30_000]
    texts += [" ".join(rng.choice("abcdé") for _ in range(rng.randrange(40))) for _ in range(60)]
    rows = [(i if i else None, text, 1, "x") for i, text in enumerate(texts)] + [(7, texts[7], 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words long, matches string").repartition(3)
    found = scan_licenses(docs, templates).collect()
    assert len(found) == len(rows)
    for row in found:
        words, right, covered = words_of(texts[row.doc_id or 0]), set(), set()
        if len(words) < 1000:
            for (label, k), pattern in patterns.items():
                for i in range(len(words)):
                    rest = " ".join(words[i:]) + " "
                    sizes = [n for n in range(1, len(words) - i + 1)
                             if re.fullmatch(pattern, " ".join(words[i:i + n]) + " ")] if re.match(pattern, rest) else []
                    if sizes:
                        right.add((label, k, i, max(sizes)))
                        covered.update(range(i, i + max(sizes)))
            assert ({tuple(m) for m in row.matches}, row.covered) == (right, len(covered))
        assert row.n_words == len(words)


def test_licence_texts_are_found_with_names_replaced_and_parts_left_out(spark):
    full = re.sub(r"\[\[|\]\]", "", TEMPLATES["mit"][0]).replace("{{12}}", "Some Made-Up Company")
    changed = full.replace("free of charge", "for a small charge")
    shorter = full.replace("(including the next paragraph)", "")
    texts = [full, shorter, changed, "Released under the MIT License; docs under CC BY-NC 4.0.", "nothing", None]
    rows = {r.doc_id: r for r in license_labels(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [rows[i].labels for i in range(6)] == ["mit", "mit", "", "cc-by-nc,mit", "", ""]
    assert [rows[i].score for i in (0, 1, 2, 5)] == [1, 1, 0, 0]
    assert (rows[3].n_base, rows[3].first_word, rows[3].last_word, rows[3].base_labels) == (2, 1, 7, "cc-by-nc,mit")
    assert (rows[4].n_base, rows[4].first_word, rows[4].last_word) == (0, None, None)


def test_no_documents(spark):
    assert license_labels(spark.createDataFrame([], "doc_id long, text string")).count() == 0
