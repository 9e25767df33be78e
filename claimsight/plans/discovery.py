"""Source discovery over crawled directory pages.

A crawl stores each fetch of a listing page as a row ``(url, fetched_at,
status, html)``.  These jobs extract anchor targets and reproduce the walk a
person would make: root page -> ledger dataset folder -> newest year folder
-> quarterly archives, for every crawled site at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.functions.html import clean_href, href_values
from claimsight.sources.tables import read_table

DATASET_NAME = "demonstracoes_contabeis"


def extract_links(pages: DataFrame) -> DataFrame:
    """Every anchor target of every successful fetch, with its 0-based position."""
    fetches = pages.filter(F.col("status") == 200).dropDuplicates(["url", "fetched_at"])
    exploded = fetches.select("url", "fetched_at", F.posexplode(href_values(F.col("html"))).alias("pos", "raw"))
    return exploded.select("url", "fetched_at", F.col("pos").cast("int").alias("pos"),
                           clean_href(F.col("raw")).alias("href"))


def latest_page_links(pages: DataFrame) -> DataFrame:
    """Links of each URL's latest successful fetch."""
    ok = pages.filter(F.col("status") == 200)
    latest = ok.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    return extract_links(ok.join(latest, ["url", "fetched_at"], "left_semi"))


def find_dataset_link(links: DataFrame, name: str = DATASET_NAME) -> DataFrame:
    """Per page, the first href containing ``name`` and the URL it leads to."""
    first = links.filter(F.col("href").contains(name)).groupBy("url").agg(
        F.min_by("href", "pos").alias("href"))
    return first.select("url", "href", F.concat("url", "href").alias("dataset_url"))


def latest_year_link(links: DataFrame) -> DataFrame:
    """Per page, the greatest year folder (href starting ``19``/``20`` and four digits)."""
    years = links.filter(F.col("href").rlike(r"^(19|20)[0-9]{2}")).select(
        "url", F.substring("href", 1, 4).cast("int").alias("year"))
    best = years.groupBy("url").agg(F.max("year").alias("year"))
    return best.select("url", "year", F.concat("url", F.col("year").cast("string"), F.lit("/")).alias("year_url"))


def _archive_links(links: DataFrame) -> DataFrame:
    return links.filter(F.col("href").endswith(".zip"))


def select_archives(links: DataFrame, n: int = 3, newest: bool = False) -> DataFrame:
    """The first ``n`` (or, with ``newest``, the last ``n``) archive links of each page."""
    zips = _archive_links(links)
    order = F.col("pos").desc() if newest else F.col("pos").asc()
    chosen = zips.withColumn("_k", F.row_number().over(Window.partitionBy("url").orderBy(order))).filter(
        F.col("_k") <= n)
    rank = F.row_number().over(Window.partitionBy("url").orderBy("pos"))
    return chosen.select("url", rank.cast("int").alias("rank"), "href",
                         F.concat("url", "href").alias("archive_url"))


def archive_link_catalog(links: DataFrame) -> DataFrame:
    """Every distinct archive link with the year and quarter its name declares."""
    pattern = r"^([1-4])T([0-9]{4})\.zip$"
    grouped = _archive_links(links).groupBy("url", "href").agg(F.count(F.lit(1)).alias("links"))
    named = F.col("href").rlike(pattern)
    return grouped.select(
        "url", "href", F.concat("url", "href").alias("archive_url"),
        F.when(named, F.regexp_extract("href", pattern, 2).cast("int")).alias("ano"),
        F.when(named, F.regexp_extract("href", pattern, 1).cast("int")).alias("trimestre"),
        "links",
    )


def archive_link_gaps(links: DataFrame, archives: DataFrame) -> DataFrame:
    """URLs linked from year pages without a stored archive, and stored archives without a link."""
    linked = archive_link_catalog(links).select("archive_url").distinct().withColumn("linked", F.lit(True))
    stored = archives.select(F.col("url").alias("archive_url")).distinct().withColumn("stored", F.lit(True))
    both = linked.join(stored, "archive_url", "full_outer")
    return both.select("archive_url", F.coalesce("linked", F.lit(False)).alias("linked"),
                       F.coalesce("stored", F.lit(False)).alias("stored")).filter(F.col("linked") != F.col("stored"))


# ----------------------------------------------------------------------------- jobs

def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_page_links(read_table(spark, data_dir, "listing_pages"))


def extract_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_links(read_table(spark, data_dir, "listing_pages"))


def find_dataset_link_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_dataset_link(_links(spark, data_dir))


def latest_year_link_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_year_link(_links(spark, data_dir))


def select_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_archives(_links(spark, data_dir))


def select_newest_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_archives(_links(spark, data_dir), newest=True)


def archive_link_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_link_catalog(_links(spark, data_dir))


def archive_link_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_link_gaps(_links(spark, data_dir), read_table(spark, data_dir, "ledger_archives"))
