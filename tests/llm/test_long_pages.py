"""Page extraction on very long pages, without pages, and on null, empty and repeated rows."""

import resource

from claimsight.llm import main_text

PAGE = "<html><body><nav><a>Home</a></nav><article>{}</article><footer>Imprint</footer></body></html>"


def test_memory_follows_the_longest_page_only():
    model = main_text.fit([PAGE.format("<p>Some text here.</p><p>More of it.</p>")] * 20)
    short = main_text._vectors([(("html", "body", "article", "p"), "Some text here.", 0.0)] * 5)
    long = main_text.np.tile(short, (10_000, 1))
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    found = model.label([short] * 127 + [long])
    assert [len(x) for x in found] == [5] * 127 + [50_000]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 500_000, "kilobytes"


def test_odd_pages_and_no_pages(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, PAGE.format("<p>One.</p>"), "x"), (3, PAGE.format("<p>One.</p>"), "x"),
            (None, PAGE.format("<p>Word.</p>" * 3000), "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string").repartition(2)
    model = main_text.fit_on_pages(pages)
    found = main_text.extract_main_text(pages, model).collect()
    assert sorted((r.page_id or 0, r.text.count("\n") + 1 if r.text else 0) for r in found) == [
        (0, 3000), (1, 0), (2, 0), (3, 1), (3, 1)]
    none = pages.limit(0)
    assert main_text.extract_main_text(none, main_text.fit_on_pages(none)).count() == 0
