"""Claim expense set against what was true, or known, at the time: the registry's state, the persons covered, late lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.functions.dates import archive_period, quarter_index
from claimsight.functions.registration import registration_number
from claimsight.operators.as_of import join_as_of
from claimsight.operators.ledger import claim_lines, distinct_lines, latest_versions, typed_lines
from claimsight.plans.claims import MONEY, quarterly_claims_by_insurer
from claimsight.plans.registry import insurer_dimension_history
from claimsight.sources.tables import read_table

#: Account groups of an insurer's result, by the start of their codes.
ACCOUNT_GROUPS = {"revenue": "311", "claims": "411", "selling": "43", "administration": "46"}
_STATE = ["Razao_Social", "Modalidade", "UF", "situacao"]


def _quarter_start(year: Column | str, quarter: Column | str) -> Column:
    return F.make_date(year, F.col(quarter) * 3 - 2, F.lit(1))


def _registry_versions(releases: DataFrame) -> DataFrame:
    """The registry's history keyed by registration number."""
    return insurer_dimension_history(releases).select(
        registration_number(F.col("REGISTRO_OPERADORA")).alias("registration"), "REGISTRO_OPERADORA", "valid_from",
        *_STATE).filter("registration is not null")


def claims_with_registry_at_time(claims: DataFrame, releases: DataFrame) -> DataFrame:
    """Quarterly totals with name, kind, state and status that the registry showed on the quarter's last day."""
    quarterly = quarterly_claims_by_insurer(claims).drop("lines").withColumn(
        "day", F.last_day(F.add_months(_quarter_start("ANO", "TRIMESTRE"), 2)))
    return join_as_of(quarterly, _registry_versions(releases), "registration", "day", "valid_from", ["REGISTRO_OPERADORA"]).select(
        "registration", "ANO", "TRIMESTRE", "total", *_STATE)


def filing_compliance(ledger: DataFrame, releases: DataFrame) -> DataFrame:
    """Per quarter: active insurers that filed nothing, and filers that were inactive or not in the registry.

    An insurer is looked up on the first and the last day of each quarter in which anyone filed.  ``not_filed``: active on
    both days, without a line; ``unlisted``: lines, but in the registry on neither day; ``inactive``: lines, but active on
    neither day.
    """
    lines = distinct_lines(latest_versions(ledger).select("archive", "archive_modified", "member", "line_no", "DATA", "REG_ANS"))
    # Columns of one value are added last: with them Spark would shuffle the lines again before removing copies.
    lines = lines.withColumns({c: F.lit(None).cast("string") for c in ("VL_SALDO_INICIAL", "VL_SALDO_FINAL")})
    filed = typed_lines(lines).filter("registration is not null and ANO is not null").groupBy(
        "registration", F.col("ANO").cast("int").alias("ANO"), F.col("TRIMESTRE").cast("int").alias("TRIMESTRE")).agg(
        F.count(F.lit(1)).alias("lines"))
    versions = _registry_versions(releases)
    quarters = filed.select("ANO", "TRIMESTRE").distinct()
    # The quarters of a register's whole life are few, so each registration is paired with all of them.
    listed = versions.select("registration").distinct().join(F.broadcast(quarters))
    checked = filed.select("registration", "ANO", "TRIMESTRE").unionByName(listed).distinct()
    start = _quarter_start("ANO", "TRIMESTRE")
    days = checked.select("*", F.posexplode(F.array(start, F.last_day(F.add_months(start, 2)))).alias("last", "day"))
    states = join_as_of(days, versions, "registration", "day", "valid_from", ["REGISTRO_OPERADORA"]).groupBy(
        "registration", "ANO", "TRIMESTRE").agg(
        F.count("valid_from").alias("known"), F.count_if(F.col("situacao") == "ATIVA").alias("active"),
        F.max_by("situacao", "last").alias("situacao"))
    found = states.join(filed, ["registration", "ANO", "TRIMESTRE"], "left")
    finding = F.when(F.col("lines").isNull(), F.when(F.col("active") == 2, "not_filed")).when(
        F.col("known") == 0, "unlisted").when(F.col("active") == 0, "inactive")
    return found.select("registration", "ANO", "TRIMESTRE", finding.alias("finding"),
                        F.coalesce("lines", F.lit(0)).alias("lines"), "situacao").filter("finding is not null")


def persons_covered(covered: DataFrame, *by: str) -> DataFrame:
    """Covered persons per registration and quarter, and per value of the columns ``by``."""
    return covered.distinct().groupBy(registration_number(F.col("REG_ANS")).alias("registration"), "ANO", "TRIMESTRE", *by).agg(
        F.sum(F.col("BENEFICIARIOS").cast("bigint")).alias("persons"))


def claims_per_beneficiary(claims: DataFrame, covered: DataFrame) -> DataFrame:
    """Quarterly totals per covered person; persons are NULL where an insurer's count is not known for that quarter."""
    return quarterly_claims_by_insurer(claims).join(persons_covered(covered), ["registration", "ANO", "TRIMESTRE"], "left").select(
        "registration", "ANO", "TRIMESTRE", "total", "persons",
        F.when(F.col("persons") > 0, F.col("total").cast("double") / F.col("persons")).alias("claims_per_person"))


def insurer_operating_ratios(ledger: DataFrame) -> DataFrame:
    """Loss and combined ratio per registration and quarter: claims, then all costs, against premium revenue."""
    code = F.col("CD_CONTA_CONTABIL")
    sums = claim_lines(ledger, *ACCOUNT_GROUPS.values()).groupBy("registration", "ANO", "TRIMESTRE").agg(*[
        F.coalesce(F.sum(F.when(code.startswith(prefix), F.col("amount"))), F.lit(0)).cast(MONEY).alias(name)
        for name, prefix in ACCOUNT_GROUPS.items()])

    def per_revenue(cost: Column) -> Column:
        return F.when(F.col("revenue") != 0, cost.cast("double") / F.col("revenue").cast("double"))

    return sums.select(
        "registration", F.col("ANO").cast("int").alias("ANO"), F.col("TRIMESTRE").cast("int").alias("TRIMESTRE"),
        *ACCOUNT_GROUPS, per_revenue(F.col("claims")).alias("loss_ratio"),
        per_revenue(F.col("claims") + F.col("selling") + F.col("administration")).alias("combined_ratio"))


def unreported_claims_estimate(claims: DataFrame) -> DataFrame:
    """Claim expense of each quarter that later archives are still expected to bring, by a development triangle.

    A line's age is the number of quarters between the one it reports and its archive's.  How much the quarters known at an
    age had grown one quarter later gives a growth factor; a quarter's total is carried on by the factors of all ages it
    has yet to reach.  After the first sum there is one row per quarter and age, however long the ledger.
    """
    year, quarter = archive_period(F.col("archive"))
    reported = quarter_index(F.col("ANO"), F.col("TRIMESTRE"))
    filled = claims.select(reported.alias("quarter"), (quarter_index(year, quarter) - reported).alias("age"), "amount").filter(
        "age >= 0").groupBy("quarter", "age").agg(F.sum("amount").alias("amount"))
    latest = filled.agg(F.max(F.col("quarter") + F.col("age")).alias("latest"))
    grid = filled.select("quarter").distinct().join(F.broadcast(latest)).select(
        "quarter", F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("quarter"))).alias("age"))
    by_age = Window.partitionBy("quarter").orderBy("age")
    triangle = grid.join(filled, ["quarter", "age"], "left").withColumn(
        "known", F.coalesce(F.sum("amount").over(by_age), F.lit(0))).withColumn("next", F.lead("known").over(by_age))
    # A quarter's own last age has no next one; its later growth comes from quarters known for longer.
    grown = F.sum(F.when(F.col("next").isNotNull(), F.col("known")))
    growth = triangle.groupBy("age").agg(F.when(grown > 0, F.sum("next").cast("double") / grown.cast("double")).alias("growth"))
    onward = Window.partitionBy(F.lit(0)).orderBy(F.desc("age"))
    onward = growth.select("age", F.product(F.coalesce("growth", F.lit(1.0))).over(onward).alias("factor"))
    ultimate = F.col("known").cast("double") * F.col("factor")
    return triangle.filter("next is null").join(F.broadcast(onward), "age").select(
        F.expr("cast(quarter div 4 as int)").alias("ANO"), (F.col("quarter") % 4 + 1).cast("int").alias("TRIMESTRE"),
        F.col("age").cast("int").alias("age"), F.col("known").cast(MONEY).alias("reported"), ultimate.alias("ultimate"),
        (ultimate - F.col("known").cast("double")).alias("unreported"))


# ----------------------------------------------------------------------------- jobs

def claims_with_registry_at_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_with_registry_at_time(claim_lines(read_table(spark, data_dir, "ledger_lines")),
                                        read_table(spark, data_dir, "registry_releases"))


def filing_compliance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filing_compliance(read_table(spark, data_dir, "ledger_lines"), read_table(spark, data_dir, "registry_releases"))


def claims_per_beneficiary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_per_beneficiary(claim_lines(read_table(spark, data_dir, "ledger_lines")),
                                  read_table(spark, data_dir, "covered_persons"))


def insurer_operating_ratios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return insurer_operating_ratios(read_table(spark, data_dir, "ledger_lines"))


def unreported_claims_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unreported_claims_estimate(claim_lines(read_table(spark, data_dir, "ledger_lines")))
