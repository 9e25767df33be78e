"""Delivering results as files: numbered CSV, fixed-decimal CSV, zipped CSV.

Each job writes into a new folder below the session's shared checkpoint
folder and returns what a downstream reader gets back from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsight.plans.expenses import consolidate_expenses_job, expense_report_job
from claimsight.session import fresh_dir
from claimsight.sinks.delimited import fixed_decimals, read_delimited, write_delimited, write_numbered
from claimsight.sinks.zipped import read_zipped_csv, write_zipped_csv

CONSOLIDATED_SCHEMA = "CNPJ string, RazaoSocial string, ANO int, TRIMESTRE string, ValorDespesas decimal(18,2)"
REPORT_FILE_SCHEMA = ("UF string, RazaoSocial string, Total_Despesas decimal(28,2), Media_Despesas decimal(28,2), "
                      "Desvio_Padrao decimal(28,2)")
STATISTICS = ["Total_Despesas", "Media_Despesas", "Desvio_Padrao"]


def numbered_round_trip(spark: SparkSession, consolidated: DataFrame, path: str) -> DataFrame:
    """Write the consolidated table with a leading row number and read it back."""
    write_numbered(consolidated, path)
    back = read_delimited(spark, path, "row_number bigint, " + CONSOLIDATED_SCHEMA)
    return back


def fixed_decimals_round_trip(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Write the ranked report in rank order with two-decimal statistics and read it back."""
    ordered = fixed_decimals(report, STATISTICS).orderBy("rank").drop("rank")
    write_delimited(ordered, path)
    return read_delimited(spark, path, REPORT_FILE_SCHEMA)


def zipped_round_trip(spark: SparkSession, consolidated: DataFrame, path: str) -> DataFrame:
    """Deliver the consolidated table as zipped CSV files and read all archives back."""
    write_zipped_csv(consolidated, path, member="consolidado_despesas.csv")
    return read_zipped_csv(spark, path, CONSOLIDATED_SCHEMA)


def write_numbered_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbered_round_trip(spark, consolidate_expenses_job(spark, data_dir), fresh_dir(spark, "numbered_csv"))


def write_fixed_decimals_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixed_decimals_round_trip(spark, expense_report_job(spark, data_dir), fresh_dir(spark, "report_csv"))


def write_zipped_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zipped_round_trip(spark, consolidate_expenses_job(spark, data_dir), fresh_dir(spark, "zipped_csv"))
