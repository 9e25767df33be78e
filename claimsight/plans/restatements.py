"""What republished archives change: in the stored facts, and in the consolidated claim expense."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.functions.dates import quarter_label
from claimsight.operators.batches import BatchTable
from claimsight.operators.ledger import first_versions
from claimsight.operators.numbering import number_rows
from claimsight.plans.expenses import consolidate_expenses, identified_claim_lines
from claimsight.plans.warehouse import check_dimension, find_unknown
from claimsight.session import fresh_dir
from claimsight.sources.tables import read_table

_FACT = ["ano", "trimestre", "cnpj", "valor_despesa"]
#: One row when a fact is added and one when it is removed, with the number of the load.
CHANGES = "id bigint, cnpj string, ano int, trimestre int, valor_despesa decimal(18,2), added int, removed int"
_PERIOD = ["CNPJ", "ANO", "TRIMESTRE"]


def fact_history(stored: BatchTable) -> DataFrame:
    """Every fact ever stored, with the loads that ``added`` and ``removed`` it (NULL while it stands)."""
    return stored.read().groupBy("id", *_FACT).agg(F.min("added").alias("added"), F.min("removed").alias("removed"))


def sync_facts(stored: BatchTable, facts: DataFrame) -> None:
    """Correct the stored facts so that those standing are exactly ``facts``.

    Facts that stay keep their ids.  Missing ones are marked as removed, new ones get the ids after the largest ever given,
    in order of year, quarter, tax id and amount.  Only changes are written, so repeating a correction writes nothing.
    Equal facts count once, NULLs being equal.
    """
    history = fact_history(stored)
    load, last = history.agg(F.coalesce(F.max(F.greatest("added", "removed")), F.lit(0)) + 1,
                             F.coalesce(F.max("id"), F.lit(0))).first()
    compared = history.filter("removed is null").select("id", *_FACT, F.lit(False).alias("wanted")).unionByName(
        facts.select(F.lit(None).cast("bigint").alias("id"), *_FACT, F.lit(True).alias("wanted"))).groupBy(*_FACT).agg(
        F.max("id").alias("id"), F.bool_or("wanted").alias("wanted")).filter("id is null or not wanted").checkpoint()
    if compared.isEmpty():
        return
    order = [F.col(c).asc_nulls_first() for c in _FACT]
    added = number_rows(compared.filter("id is null").drop("id"), order, "id", last + 1)
    mark = F.lit(load).cast("int")
    stored.append(
        added.withColumn("added", mark).unionByName(
            compared.filter("id is not null").withColumn("removed", mark), allowMissingColumns=True).selectExpr(
            *[part.split()[0] for part in CHANGES.split(", ")]))


def accepted_facts(ledger: DataFrame, insurers: DataFrame) -> DataFrame:
    """Facts of the consolidated ledger whose tax id is in the registry's dimension, or NULL."""
    known = check_dimension(insurers).filter("accepted")
    return find_unknown(consolidate_expenses(ledger, insurers), known).filter("accepted").select(
        F.col("CNPJ").alias("cnpj"), F.col("ANO").alias("ano"),
        F.substring("TRIMESTRE", 1, 1).try_cast("int").alias("trimestre"), F.col("ValorDespesas").alias("valor_despesa"))


def late_restatement_impact(ledger: DataFrame, insurers: DataFrame) -> DataFrame:
    """How far each republished archive moved the consolidated claim expense of a tax id and quarter.

    An amount counts in its quarter while any archive's current version has it.  So each version adds one to the number of
    archives with its amounts when it is published, and takes one off when the next version replaces it; an amount comes or
    goes when that number leaves or reaches zero.  Running sums over these steps give the state after every publication,
    without consolidating the ledger again for each.
    """
    versions = ledger.select("archive", "archive_modified").distinct()
    order = Window.partitionBy("archive").orderBy("archive_modified")
    versions = versions.withColumns({"later": F.lead("archive_modified").over(order),
                                     "restates": F.lag("archive_modified").over(order).isNotNull()})
    amounts = identified_claim_lines(ledger, insurers).select(
        "archive", "archive_modified", "CNPJ", "ANO", quarter_label(F.col("statement_date")).alias("TRIMESTRE"),
        "amount").distinct()

    def step(at: str, archives: int, restates: str) -> F.Column:
        return F.struct(F.col(at).alias("at"), F.lit(archives).alias("archives"), F.expr(restates).alias("restates"))

    steps = amounts.join(versions, ["archive", "archive_modified"]).select(
        "archive", *_PERIOD, "amount", F.inline(F.array(
            step("archive_modified", 1, "restates"), step("later", -1, "true")))).filter("at is not null").groupBy(
        *_PERIOD, "amount", "at", "archive").agg(F.sum("archives").alias("archives"), F.bool_or("restates").alias("restates"))

    amount = Window.partitionBy(*_PERIOD, "amount").orderBy("at")
    same_time = Window.partitionBy(*_PERIOD, "amount", "at")
    held = F.sum("archives").over(amount.rangeBetween(Window.unboundedPreceding, Window.currentRow))

    def counts(now: str, before: F.Column) -> F.Column:
        """The amount if it comes, less it if it goes, else 0."""
        return F.col("amount") * ((F.col(now) > 0).cast("int") - (before > 0).cast("int"))

    moved = steps.withColumns({
        "held": held, "all": F.sum("archives").over(same_time),
        "one": F.row_number().over(same_time.orderBy("archive")) == 1}).groupBy(*_PERIOD, "at", "archive").agg(
        F.sum(F.when(F.col("restates"), counts("held", F.col("held") - F.col("archives"))).otherwise(0)).alias("change"),
        F.sum(F.when(F.col("one"), counts("held", F.col("held") - F.col("all"))).otherwise(0)).alias("total"))
    so_far = Window.partitionBy(*_PERIOD).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return moved.withColumn("after", F.sum("total").over(so_far)).filter("change <> 0").select(
        "archive", F.col("at").alias("archive_modified"), "CNPJ", F.col("ANO").cast("int").alias("ANO"), "TRIMESTRE",
        (F.col("after") - F.col("change")).cast("decimal(28,2)").alias("before"),
        F.col("after").cast("decimal(28,2)").alias("after"), F.col("change").cast("decimal(29,2)").alias("change"))


# ----------------------------------------------------------------------------- jobs

def sync_restated_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the facts as first published, correct them by the newest versions, and tell what became of every fact."""
    ledger, insurers = (read_table(spark, data_dir, name) for name in ("ledger_lines", "insurers"))
    stored = BatchTable(spark, fresh_dir(spark, "facts"), CHANGES)
    sync_facts(stored, accepted_facts(first_versions(ledger), insurers))
    first_load = fact_history(stored).agg(F.max("added")).first()[0]
    sync_facts(stored, accepted_facts(ledger, insurers))
    status = F.when(F.col("removed").isNotNull(), "removed").when(F.col("added") > F.lit(first_load), "added").otherwise("kept")
    return fact_history(stored).select("id", "cnpj", "ano", "trimestre", "valor_despesa", status.alias("status"))


def late_restatement_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_restatement_impact(read_table(spark, data_dir, "ledger_lines"), read_table(spark, data_dir, "insurers"))
