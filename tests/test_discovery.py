"""Anchor extraction and the site walk on hand-written listing pages."""

import pytest
from pyspark.sql import functions as F

from claimsight.plans.discovery import (
    extract_links,
    find_dataset_link,
    latest_page_links,
    latest_year_link,
    select_archives,
)

# Invented listing pages for the test.
PAGE = """<html><body>
<a href="?C=N;O=D">Name</a> <A HREF='../'>up</A> <a name="x">no href</a> <a data-href="0T2025.zip">old</a>
<!-- <a href="9T2025.zip">hidden</a> -->
<script>var s = '<a href="8T2025.zip">x</a>';</script><style>a[href="7T.zip"]{}</style>
<a class="f" href=1T2025.zip>1</a> <a href="X.ZIP">x</a> <a href="leia.pdf">l</a>
<a href="2T2025.zip">2</a><a href="3T2025.zip">3</a><a href="4T2025.zip">4</a> <a href="a&amp;b&lt;c&#39;.zip">e</a>
</body></html>"""
YEARS = '<a href="20XX_modelo/">m</a><a href="1998_historico/">h</a><a href="2024/">a</a><a href="2025/">b</a>'
ROOT = '<a href="beneficiarios/">b</a><a href="demonstracoes_contabeis/">d</a><a href="x_demonstracoes_contabeis/">'


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        ("https://s.example/pda/demonstracoes_contabeis/2025/", "2026-01-05 10:00:00", 200, PAGE),
        ("https://s.example/pda/demonstracoes_contabeis/2025/", "2026-01-05 10:00:00", 200, PAGE),
        ("https://s.example/pda/demonstracoes_contabeis/2025/", "2026-01-06 10:00:00", 503, "<a href='z.zip'>"),
        ("https://s.example/pda/demonstracoes_contabeis/", "2026-01-05 10:00:00", 200, YEARS),
        ("https://s.example/pda/", "2026-01-05 10:00:00", 200, ROOT),
    ]
    return spark.createDataFrame(rows, "url string, fetched_at string, status int, html string").withColumn(
        "fetched_at", F.to_timestamp("fetched_at"))


def test_extract_links_in_document_order(pages):
    links = extract_links(pages).filter(F.col("url").endswith("2025/")).orderBy("pos").collect()
    assert [r.href for r in links] == ["?C=N;O=D", "../", "1T2025.zip", "X.ZIP", "leia.pdf", "2T2025.zip",
                                       "3T2025.zip", "4T2025.zip", "a&b<c'.zip"]
    assert [r.pos for r in links] == list(range(9))


def test_walk(pages):
    links = latest_page_links(pages)
    assert {tuple(r) for r in find_dataset_link(links).collect()} == {
        ("https://s.example/pda/", "demonstracoes_contabeis/", "https://s.example/pda/demonstracoes_contabeis/")}
    years = latest_year_link(links).collect()
    assert [(r.year, r.year_url) for r in years] == [(2025, "https://s.example/pda/demonstracoes_contabeis/2025/")]
    first = [r.href for r in select_archives(links).orderBy("rank").collect()]
    last = [r.href for r in select_archives(links, newest=True).orderBy("rank").collect()]
    assert first == ["1T2025.zip", "2T2025.zip", "3T2025.zip"]
    assert last == ["3T2025.zip", "4T2025.zip", "a&b<c'.zip"]
