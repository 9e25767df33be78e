"""Accounting for every extract line on its way to the expense report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.plans.expenses import repair_expenses
from claimsight.plans.registry import rejection_reason
from claimsight.sources.tables import read_table

_ROW = ["CNPJ", "RazaoSocial", "ANO", "TRIMESTRE", "ValorDespesas"]


def expense_report_reconciliation(extracts: DataFrame, insurers: DataFrame) -> DataFrame:
    """Lines and amounts per extract and outcome; together they are all lines, and ``report_amount`` the report's total.

    A line's outcome is the validation rule it breaks, or ``repeated`` (an earlier line gives the same valid row),
    ``unregistered`` (its tax id is not in the registry), ``no_state`` (it is, but without a state) or ``reported``.  A tax
    id that several registrations share adds its amounts to the report once for each.

    Equal valid rows are counted per extract before they meet, so a row that is repeated very often stays small.
    """
    lines = extracts.select("extract", "row_no", *_ROW).distinct()
    repaired = repair_expenses(lines.withColumn("reason", rejection_reason()), "extract", "reason")
    counted = repaired.groupBy("extract", "reason", *_ROW).agg(F.count(F.lit(1)).alias("lines"))
    amount = F.coalesce("ValorDespesas", F.lit(0))
    dropped = counted.filter("reason is not null").select(
        "extract", F.col("reason").alias("outcome"), "lines", (amount * F.col("lines")).alias("amount"),
        F.lit(0).alias("report_amount"))

    first = F.row_number().over(Window.partitionBy(*_ROW).orderBy("extract")) == 1
    registry = insurers.filter("CNPJ is not null").groupBy("CNPJ").agg(F.count("UF").alias("states"))
    valid = counted.filter("reason is null").withColumn("first", first.cast("int")).join(registry, "CNPJ", "left")
    outcome = F.when(F.col("states").isNull(), "unregistered").when(F.col("states") == 0, "no_state").otherwise("reported")
    value = F.col("ValorDespesas")
    repeats = F.col("lines") - F.col("first")
    kept = valid.select("extract", F.inline(F.array(
        F.struct(outcome.alias("outcome"), F.col("first").cast("bigint").alias("lines"), (value * F.col("first")).alias("amount"),
                 (value * F.col("first") * F.coalesce("states", F.lit(0))).alias("report_amount")),
        F.struct(F.lit("repeated").alias("outcome"), repeats.alias("lines"), (value * repeats).alias("amount"),
                 F.lit(0).alias("report_amount"))))).filter("lines > 0")
    return dropped.unionByName(kept).groupBy("extract", "outcome").agg(
        F.sum("lines").alias("lines"), *[F.sum(c).cast("decimal(28,2)").alias(c) for c in ("amount", "report_amount")])


def expense_report_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expense_report_reconciliation(read_table(spark, data_dir, "expense_extracts"), read_table(spark, data_dir, "insurers"))
