"""Claim expense taken apart: by where covered persons live, by doubly counted balances, by what drives its change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.functions.amounts import locale_amount
from claimsight.operators.ledger import CLAIM_PREFIX, claim_lines, registry_by_number
from claimsight.plans.claims import MONEY, quarterly_claims_by_insurer
from claimsight.plans.claims_over_time import claims_per_beneficiary, persons_covered
from claimsight.sources.tables import read_table

_QUARTER = ["registration", "ANO", "TRIMESTRE"]


def claims_by_residence_state(claims: DataFrame, covered: DataFrame) -> DataFrame:
    """Quarterly claim expense spread over the states where each insurer's covered persons live in that quarter.

    An insurer's total is divided in proportion to its persons.  States without persons get nothing; a total whose insurer
    has no persons anywhere in that quarter goes to the state NULL, so nothing is lost.
    """
    persons = persons_covered(covered, "UF").filter("persons > 0").withColumn(
        "everywhere", F.sum("persons").over(Window.partitionBy(*_QUARTER)))
    share = F.coalesce(F.col("persons") / F.col("everywhere"), F.lit(1.0))
    spread = quarterly_claims_by_insurer(claims).join(persons, _QUARTER, "left").withColumn(
        "claims", F.col("total").cast("double") * share)
    return spread.groupBy("UF", "ANO", "TRIMESTRE").agg(
        F.sum("claims").alias("claims"), F.count(F.lit(1)).alias("insurers"), F.sum("persons").alias("persons")
    ).withColumn("claims_per_person", F.col("claims") / F.col("persons"))


def claims_without_double_counting(ledger: DataFrame) -> DataFrame:
    """Quarterly claim expense per insurer without what its ledger states twice.

    ``nested`` is the amount of accounts whose parent account was filed too and already holds it; ``carried`` is the opening
    balance of the other accounts, which earlier quarters brought; ``net`` is what remains of ``total``.  Lines are summed
    per account first, and accounts find their parents by their own prefixes, so no pairs of accounts are listed.
    """
    code = F.col("CD_CONTA_CONTABIL")
    accounts = claim_lines(ledger, opening=True).groupBy(*_QUARTER, code.alias("code")).agg(
        F.sum("amount").alias("amount"), F.sum(F.coalesce(locale_amount(F.col("VL_SALDO_INICIAL")), F.lit(0))).alias("opening"))
    shortest = len(CLAIM_PREFIX)
    above = accounts.filter(F.length("code") > shortest).select(*_QUARTER, "code", F.explode(F.transform(
        F.sequence(F.lit(shortest), F.length("code") - 1), lambda n: F.substring(F.col("code"), F.lit(1), n))).alias("parent"))
    nested = above.join(accounts.select(*_QUARTER, F.col("code").alias("parent")), [*_QUARTER, "parent"], "left_semi").select(
        *_QUARTER, "code").distinct().withColumn("nested", F.lit(True))
    sums = accounts.join(nested, [*_QUARTER, "code"], "left").groupBy(*_QUARTER).agg(*[
        F.coalesce(F.sum(value), F.lit(0)).cast(MONEY).alias(name) for name, value in {
            "total": F.col("amount"), "nested": F.when(F.col("nested"), F.col("amount")),
            "carried": F.when(F.col("nested").isNull(), F.col("opening"))}.items()])
    return sums.select("registration", F.col("ANO").cast("int").alias("ANO"), F.col("TRIMESTRE").cast("int").alias("TRIMESTRE"),
                       "total", "nested", "carried",
                       (F.col("total") - F.col("nested") - F.col("carried")).cast("decimal(30,2)").alias("net"))


def claims_change_drivers(claims: DataFrame, insurers: DataFrame, covered: DataFrame) -> DataFrame:
    """What drove each year's change in claim expense per kind of insurer; the five parts add up to ``change``.

    ``entered`` and ``departed``: insurers with claims in one of the two years only.  For the others, ``volume`` is what more
    or fewer covered persons would have changed at last year's cost per person, and ``cost`` is the rest; where persons are
    not known for both years the change is ``unexplained``.  A year is compared only if anyone had claims the year before.
    """
    persons = F.avg(F.when(F.col("persons") > 0, F.col("persons")))
    yearly = claims_per_beneficiary(claims, covered).groupBy("registration", "ANO").agg(
        F.sum("total").alias("claims"), persons.alias("persons"))
    years = yearly.select("ANO").distinct()
    compared = years.join(years.select((F.col("ANO") + 1).alias("ANO")), "ANO")
    # Each year's row counts twice: as the year itself and as the year before the next.
    pairs = yearly.select("registration", "claims", "persons", F.explode(F.array(F.lit(0), F.lit(1))).alias("before"),
                          (F.col("ANO") + F.col("before")).alias("year")).groupBy(
        "registration", F.col("year").alias("ANO")).agg(*[
            F.max(F.when(F.col("before") == n, F.col(value))).alias(f"{short}{1 - n}")
            for n in (0, 1) for value, short in (("claims", "c"), ("persons", "p"))])
    c0, c1, p0, p1 = (F.col(name) for name in ("c0", "c1", "p0", "p1"))
    at_old_cost = c0.cast("double") / p0
    stayed = c0.isNotNull() & c1.isNotNull()
    known = stayed & p0.isNotNull() & p1.isNotNull()
    parts = {
        "previous": (c0, MONEY), "total": (c1, MONEY), "entered": (F.when(c0.isNull(), c1), MONEY),
        "departed": (F.when(c1.isNull(), -c0), MONEY), "volume": (F.when(known, (p1 - p0) * at_old_cost), "double"),
        "cost": (F.when(known, c1.cast("double") - p1 * at_old_cost), "double"),
        "unexplained": (F.when(stayed & ~known, c1 - c0), "decimal(29,2)"),
    }
    sums = pairs.join(compared, "ANO", "left_semi").join(
        registry_by_number(insurers, "Modalidade"), "registration", "left").groupBy("Modalidade", "ANO").agg(*[
            F.coalesce(F.sum(value), F.lit(0)).cast(kind).alias(name) for name, (value, kind) in parts.items()])
    return sums.select("Modalidade", "ANO", "previous", "total", (F.col("total") - F.col("previous")).cast(
        "decimal(29,2)").alias("change"), "entered", "departed", "volume", "cost", "unexplained")


# ----------------------------------------------------------------------------- jobs

def claims_by_residence_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_by_residence_state(claim_lines(read_table(spark, data_dir, "ledger_lines")),
                                     read_table(spark, data_dir, "covered_persons"))


def claims_without_double_counting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_without_double_counting(read_table(spark, data_dir, "ledger_lines"))


def claims_change_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_change_drivers(claim_lines(read_table(spark, data_dir, "ledger_lines")),
                                 read_table(spark, data_dir, "insurers"), read_table(spark, data_dir, "covered_persons"))
