"""Ledger data quality: typing, quarantine, copies, restatements, late lines.

These jobs look at every ledger line, including superseded archive
versions where the question asks for it, and report what the claim
statistics silently drop or double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.functions.amounts import locale_amount
from claimsight.functions.dates import archive_period, quarter_index, quarter_label
from claimsight.operators.ledger import (
    LINE_KEY,
    claim_accounts,
    distinct_lines,
    latest_versions,
    registry_by_number,
    spread_lines,
    typed_lines,
)
from claimsight.operators.numbering import number_rows
from claimsight.sources.tables import read_table

MONEY = "decimal(28,2)"


def ledger_line_parsing(ledger: DataFrame) -> DataFrame:
    """Every distinct ledger line with its readable values typed, the rest NULL."""
    t = typed_lines(distinct_lines(ledger.drop("DESCRICAO")))
    return t.select(*LINE_KEY, "registration", F.col("CD_CONTA_CONTABIL").alias("account"), "statement_date",
                    F.col("ANO").cast("int").alias("ANO"), quarter_label(F.col("statement_date")).alias("TRIMESTRE"),
                    F.col("opening_amount").alias("saldo_inicial"), F.col("amount").alias("saldo_final"))


def ledger_parse_quarantine(ledger: DataFrame) -> DataFrame:
    """One row per line and problem: missing or bad date, missing or bad amount, bad registration."""
    t = typed_lines(distinct_lines(ledger.drop("DESCRICAO")))
    def problem(name: str, raw) -> F.Column:
        return F.struct(F.lit(name).alias("problem"), raw.cast("string").alias("raw"))

    none = F.lit(None)
    problems = F.array(
        F.when(F.col("DATA").isNull(), problem("missing_date", none))
        .when(F.col("statement_date").isNull(), problem("bad_date", F.col("DATA"))),
        F.when(F.col("VL_SALDO_FINAL").isNull(), problem("missing_amount", none))
        .when(F.col("amount").isNull(), problem("bad_amount", F.col("VL_SALDO_FINAL"))),
        F.when(~F.regexp_replace(F.col("REG_ANS"), r"^\s+|\s+$", "").rlike(r"^[0-9]+$"),
               problem("bad_registration", F.col("REG_ANS"))),
    )
    exploded = t.select(*LINE_KEY, F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p"))
    return exploded.select(*LINE_KEY, F.col("p.problem").alias("problem"), F.col("p.raw").alias("raw"))


def duplicate_ledger_lines(ledger: DataFrame) -> DataFrame:
    """Lines delivered more than once, every archive version, with their number of copies."""
    return spread_lines(ledger.select(*LINE_KEY)).groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


def number_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Number all distinct lines 0, 1, ... in file order (version, archive, member, line)."""
    keys = distinct_lines(ledger.select(*LINE_KEY))
    return number_rows(keys, ["archive_modified", "archive", "member", "line_no"], name="row_number", start=0)


def restated_lines(ledger: DataFrame) -> DataFrame:
    """Totals per registration, account and date that changed between an archive's last two versions."""
    versions = ledger.select("archive", "archive_modified").distinct()
    w = Window.partitionBy("archive").orderBy(F.col("archive_modified").desc())
    ranked = versions.withColumn("_v", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("archive"))).filter((F.col("_n") >= 2) & (F.col("_v") <= 2))
    current = ledger.drop("DESCRICAO").join(
        F.broadcast(ranked.select("archive", "archive_modified")), ["archive", "archive_modified"], "left_semi")
    keys = ["archive", "REG_ANS", "CD_CONTA_CONTABIL", "DATA"]
    # Both versions of a group's lines meet in one task.
    lines = distinct_lines(current, *keys).join(
        F.broadcast(ranked.select("archive", "archive_modified", "_v")), ["archive", "archive_modified"])
    amount, latest = locale_amount(F.col("VL_SALDO_FINAL")), F.col("_v") == 1
    return lines.groupBy(*keys).agg(
        F.sum(F.when(~latest, amount)).cast(MONEY).alias("previous_value"), F.sum(F.when(latest, amount)).cast(MONEY).alias("latest_value"),
        F.count_if(~latest).alias("previous_lines"), F.count_if(latest).alias("latest_lines"),
    ).filter(~F.col("previous_value").eqNullSafe(F.col("latest_value")))


def _reported_vs_archive(lines: DataFrame) -> DataFrame:
    year, quarter = archive_period(F.col("archive"))
    return typed_lines(lines).withColumn("_aq", quarter_index(year, quarter)).withColumn(
        "_rq", quarter_index(F.col("ANO"), F.col("TRIMESTRE")))


def late_filed_lines(ledger: DataFrame) -> DataFrame:
    """Lines reporting a quarter earlier than their archive's, per archive and reported quarter."""
    t = _reported_vs_archive(distinct_lines(latest_versions(ledger.drop("DESCRICAO")))).filter(F.col("_rq") < F.col("_aq"))
    return t.groupBy("archive", "ANO", "TRIMESTRE").agg(
        F.max(F.col("_aq") - F.col("_rq")).cast("int").alias("quarters_late"), F.count(F.lit(1)).alias("lines")
    ).select("archive", F.col("ANO").cast("int").alias("ANO"), F.col("TRIMESTRE").cast("int").alias("TRIMESTRE"),
             "quarters_late", "lines")


def parent_child_double_count(ledger: DataFrame) -> DataFrame:
    """Claim accounts filed together with their own sub-accounts for one insurer and date.

    Each code is matched to its candidate parents by its own prefixes, an
    equi-join, so no group ever forms all pairs of its codes.
    """
    keys = ["archive", "REG_ANS", "DATA", "CD_CONTA_CONTABIL"]
    lines = distinct_lines(claim_accounts(latest_versions(ledger.drop("DESCRICAO"))), *keys)
    amount = locale_amount(F.col("VL_SALDO_FINAL"))
    per_code = lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(amount > 0, amount)).alias("pos"))
    code = F.col("CD_CONTA_CONTABIL")
    children = per_code.select(
        "archive", "REG_ANS", "DATA", code.alias("child"), F.col("n").alias("child_lines"), F.col("pos").alias("overlap"),
        F.explode(F.transform(F.sequence(F.lit(3), F.greatest(F.length(code) - 1, F.lit(3))),
                              lambda k: F.substring(code, 1, k))).alias("parent"),
    ).filter(F.length("parent") < F.length("child"))
    parents = per_code.select(F.col("archive").alias("p_archive"), F.col("REG_ANS").alias("p_reg"),
                              F.col("DATA").alias("p_data"), code.alias("parent"), F.col("n").alias("parent_lines"))
    cond = [children.archive == parents.p_archive, children.REG_ANS == parents.p_reg,
            children.DATA.eqNullSafe(parents.p_data), children.parent == parents.parent]
    j = children.join(parents, cond)
    return j.select("archive", "REG_ANS", "DATA", children.parent, "child", "parent_lines", "child_lines",
                    F.coalesce(F.col("overlap"), F.lit(0)).cast(MONEY).alias("overlap"))


def account_code_catalog(ledger: DataFrame) -> DataFrame:
    """Each account code's lines, distinct descriptions, most frequent description and claim flag."""
    lines = distinct_lines(ledger)
    per_desc = lines.groupBy("CD_CONTA_CONTABIL", "DESCRICAO").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("DESCRICAO").isNotNull(), F.struct((-F.col("n")).alias("k"), F.col("DESCRICAO").alias("d"))))
    return per_desc.groupBy("CD_CONTA_CONTABIL").agg(
        F.sum("n").alias("lines"), F.count("DESCRICAO").alias("descriptions"), best.alias("_b")
    ).select("CD_CONTA_CONTABIL", "lines", "descriptions", F.col("_b.d").alias("top_description"),
             F.col("CD_CONTA_CONTABIL").startswith("411").alias("is_claim"))


def ledger_quality_by_archive(ledger: DataFrame, insurers: DataFrame) -> DataFrame:
    """Rows, distinct lines, unreadable dates and amounts, unknown registrations per archive version."""
    # Copies of a line are whole-row duplicates: grouping by the columns used
    # counts them with a hash aggregation.
    used = [*LINE_KEY, "DATA", "REG_ANS", "CD_CONTA_CONTABIL", "VL_SALDO_INICIAL", "VL_SALDO_FINAL"]
    per_line = spread_lines(ledger.select(*used)).groupBy(*used).agg(F.count(F.lit(1)).alias("_copies"))
    t = typed_lines(per_line)
    known = registry_by_number(insurers).distinct().withColumn("_known", F.lit(True))
    t = t.join(known, "registration", "left")
    return t.groupBy("archive", "archive_modified").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("statement_date").isNull()).alias("bad_date"),
        F.count_if(F.col("amount").isNull()).alias("bad_amount"),
        F.count_if(F.col("_known").isNull()).alias("unknown_registration"),
    )


# ----------------------------------------------------------------------------- jobs

def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_lines")


def ledger_line_parsing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_line_parsing(_ledger(spark, data_dir))


def ledger_parse_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_parse_quarantine(_ledger(spark, data_dir))


def duplicate_ledger_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_ledger_lines(_ledger(spark, data_dir))


def number_ledger_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_ledger_rows(_ledger(spark, data_dir))


def restated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restated_lines(_ledger(spark, data_dir))


def late_filed_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_filed_lines(_ledger(spark, data_dir))


def parent_child_double_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parent_child_double_count(_ledger(spark, data_dir))


def account_code_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_code_catalog(_ledger(spark, data_dir))


def ledger_quality_by_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_quality_by_archive(_ledger(spark, data_dir), read_table(spark, data_dir, "insurers"))
