"""Jobs over stored ledger archives: members, layouts, parsed lines, ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.functions.amounts import locale_amount, plain_amount
from claimsight.functions.dates import archive_period, statement_date
from claimsight.functions.registration import registration_number
from claimsight.operators.ledger import CLAIM_PREFIX, LEDGER_COLUMNS, registry_by_number
from claimsight.plans.discovery import find_dataset_link, latest_page_links, latest_year_link, select_archives
from claimsight.plans.expenses import consolidate_kept
from claimsight.sources.archives import ledger_lines_of, list_members, member_layout, spreadsheet_rows_of
from claimsight.sources.tables import read_table


def current_archives(archives: DataFrame) -> DataFrame:
    """Each URL's newest stored archive."""
    newest = archives.groupBy("url").agg(F.max("modified").alias("modified"))
    return archives.join(newest, ["url", "modified"], "left_semi")


def parse_archive_ledgers(archives: DataFrame) -> DataFrame:
    """Statement lines of every readable member of each URL's newest archive."""
    lines = ledger_lines_of(current_archives(archives))
    return lines.select("url", "member", "line", *LEDGER_COLUMNS)


def skipped_members(archives: DataFrame) -> DataFrame:
    """Members of the newest archives that give no lines, with the reason."""
    return member_layout(current_archives(archives)).filter(~F.col("usable"))


def archive_damage_report(archives: DataFrame) -> DataFrame:
    """Every member of every archive version with its number of ledger lines, or the reason why it has none.

    An archive that cannot be opened or has no members has one row without a member; those with the reasons ``not_zip``,
    ``incomplete`` and ``corrupt`` should be downloaded again.
    """
    member = ["url", "modified", "member_index"]
    lines = ledger_lines_of(archives).groupBy(*member).agg(F.count(F.lit(1)).alias("lines"))
    return member_layout(archives).join(lines, member, "left").select(
        *member, "member", "reason", F.coalesce("lines", F.lit(0)).alias("lines"))


def archive_version_changes(archives: DataFrame) -> DataFrame:
    """What each later upload at an address changed: whether the file did, and how many ledger lines stayed, went and came.

    Lines are compared by their six ledger columns and as often as they occur; where they stand makes no difference.  Every
    version is read once, counted as the later one of its pair and as the earlier one of the next.
    """
    by_time = Window.partitionBy("url").orderBy("modified")
    versions = archives.select("url", "modified", F.sha2("payload", 256).alias("file")).distinct().select(
        "url", "modified", F.lag("modified").over(by_time).alias("previous_modified"),
        F.lead("modified").over(by_time).alias("next"), (F.lag("file").over(by_time) == F.col("file")).alias("same_file"))
    uploaded_again = versions.filter("previous_modified is not null or next is not null").select("url", "modified")
    lines = ledger_lines_of(archives.join(uploaded_again, ["url", "modified"], "left_semi")).groupBy(
        "url", "modified", *LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    pairs = lines.join(versions, ["url", "modified"]).select(
        "url", *LEDGER_COLUMNS, F.inline(F.array(
            F.struct(F.when(F.col("previous_modified").isNotNull(), F.col("modified")).alias("modified"),
                     F.lit(0).cast("long").alias("earlier"), F.col("n").alias("later")),
            F.struct(F.col("next").alias("modified"), F.col("n").alias("earlier"), F.lit(0).cast("long").alias("later"))))).filter("modified is not null")
    compared = pairs.groupBy("url", "modified", *LEDGER_COLUMNS).agg(
        F.sum("earlier").alias("earlier"), F.sum("later").alias("later"))
    stayed = F.least("earlier", "later")
    counts = compared.groupBy("url", "modified").agg(
        F.sum(stayed).alias("kept"), F.sum(F.col("earlier") - stayed).alias("removed"), F.sum(F.col("later") - stayed).alias("added"))
    return versions.filter("previous_modified is not null").join(counts, ["url", "modified"], "left").select(
        "url", "modified", "previous_modified", "same_file",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("kept", "removed", "added")])


def read_spreadsheet_members(archives: DataFrame) -> DataFrame:
    """Rows of every workbook member of every archive version, keyed by sheet row number."""
    rows = spreadsheet_rows_of(archives)
    return rows.select("url", "modified", "member", F.col("line").alias("row"), *LEDGER_COLUMNS)


def list_archive_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_members(read_table(spark, data_dir, "ledger_archives"))


def member_layout_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_layout(read_table(spark, data_dir, "ledger_archives"))


def parse_archive_ledgers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_archive_ledgers(read_table(spark, data_dir, "ledger_archives"))


def read_spreadsheet_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spreadsheet_members(read_table(spark, data_dir, "ledger_archives"))


def site_archives(pages: DataFrame, archives: DataFrame, n: int = 3, newest: bool = False) -> DataFrame:
    """Archives chosen by walking each crawled site.

    Root page (URL ending ``/pda/``) -> first dataset link -> greatest year
    folder -> first ``n`` archive links; each link resolves to the newest
    stored archive at that URL (absent ones are skipped).  Columns: ``site``,
    ``rank`` (link order), ``url``, ``modified``, ``payload``.
    """
    links = latest_page_links(pages)
    roots = find_dataset_link(links.filter(F.col("url").endswith("/pda/"))).select(
        F.col("url").alias("site"), "dataset_url")
    years = latest_year_link(links).select(F.col("url").alias("dataset_url"), "year_url")
    chosen = select_archives(links, n=n, newest=newest).select(F.col("url").alias("year_url"), "rank", "archive_url")
    walk = roots.join(years, "dataset_url").join(chosen, "year_url").select(
        "site", "rank", F.col("archive_url").alias("url"))
    return current_archives(archives).join(walk, "url").select("site", "rank", "url", "modified", "payload")


def consolidate_latest_year(pages: DataFrame, archives: DataFrame, insurers: DataFrame) -> DataFrame:
    """Consolidated claim expenses per site from its latest year's first three archives.

    Lines are read from the chosen archives' members and consolidated per
    site with the rules of the ledger consolidation; file order is link
    order, member, line; a closing amount stored as a number in a workbook
    keeps its value instead of the locale rule.
    """
    chosen = site_archives(pages, archives)
    lines = ledger_lines_of(chosen).join(chosen.select("site", "rank", "url", "modified"), ["url", "modified"])
    claims = lines.filter(F.col("CD_CONTA_CONTABIL").startswith(CLAIM_PREFIX))
    amount = F.when(F.col("final_is_number"), plain_amount(F.col("VL_SALDO_FINAL"))).otherwise(
        locale_amount(F.col("VL_SALDO_FINAL")))
    d = statement_date(F.col("DATA"))
    typed = claims.select("site", "rank", "member", "line",
                          registration_number(F.col("REG_ANS")).alias("registration"),
                          d.alias("statement_date"), F.year(d).alias("ANO"), amount.alias("amount"))
    kept = typed.filter(F.col("amount") > 0).join(registry_by_number(insurers, "CNPJ", "Razao_Social"),
                                                  "registration", "left")
    return consolidate_kept(kept, ["rank", "member", "line"], by=["site"])


def consolidate_latest_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return consolidate_latest_year(read_table(spark, data_dir, "listing_pages"),
                                   read_table(spark, data_dir, "ledger_archives"),
                                   read_table(spark, data_dir, "insurers"))


def archive_publication_delays(archives: DataFrame) -> DataFrame:
    """Per archive URL: the quarter its name declares, first and last publication, versions and delay.

    ``delay_days`` counts days from the end of the declared quarter to the
    first publication; NULL when the name declares no quarter.
    """
    year, quarter = archive_period(F.col("archive"))
    per_url = archives.groupBy("url", "archive").agg(
        F.min("modified").alias("first_published"), F.max("modified").alias("last_published"),
        F.count(F.lit(1)).alias("versions"))
    quarter_end = F.last_day(F.make_date(year, quarter * 3, F.lit(1)))
    return per_url.select(
        "url", "archive", year.alias("ano"), quarter.alias("trimestre"), "first_published", "last_published",
        "versions", F.datediff(F.to_date("first_published"), quarter_end).alias("delay_days"))


def archive_publication_delays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_publication_delays(read_table(spark, data_dir, "ledger_archives"))


def archive_version_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_version_changes(read_table(spark, data_dir, "ledger_archives"))
