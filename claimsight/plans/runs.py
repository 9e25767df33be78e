"""End-to-end runs that deliver files, as a scheduled job would.

Each run reads the input tables of ``data_dir``, writes its outputs below
``out_dir`` and returns the paths it wrote.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from claimsight.operators.numbering import number_rows
from claimsight.plans.archives import consolidate_latest_year, site_archives, skipped_members
from claimsight.plans.delivery import STATISTICS
from claimsight.plans.expenses import consolidate_expenses, expense_report, validate_expenses
from claimsight.plans.quality import ledger_parse_quarantine
from claimsight.plans.registry import tax_id_rejects
from claimsight.sinks.delimited import WRITE_OPTIONS, fixed_decimals, write_delimited, write_numbered
from claimsight.sinks.zipped import write_zipped_csv
from claimsight.sources.tables import read_table


def run_consolidation(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Consolidated claim expenses as a numbered ';'-separated file, and the same inside ZIP archives."""
    consolidated = consolidate_expenses(read_table(spark, data_dir, "ledger_lines"),
                                        read_table(spark, data_dir, "insurers")).checkpoint(eager=True)
    paths = {"numbered_csv": f"{out_dir}/consolidado_despesas", "zip": f"{out_dir}/consolidado_despesas_zip"}
    write_numbered(consolidated, paths["numbered_csv"])
    numbered = number_rows(consolidated, consolidated.columns, name="_row", start=0)
    write_zipped_csv(numbered.select(F.col("_row").alias(""), *consolidated.columns), paths["zip"],
                     member="consolidado_despesas.csv")
    return paths


def run_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Validated extracts, their rejects, and the ranked report (two-decimal statistics, also zipped)."""
    extracts = read_table(spark, data_dir, "expense_extracts")
    validated = validate_expenses(extracts).checkpoint(eager=True)
    paths = {"validated": f"{out_dir}/despesas_validadas", "rejects": f"{out_dir}/despesas_rejeitadas",
             "report_csv": f"{out_dir}/despesas_agregadas", "report_zip": f"{out_dir}/despesas_agregadas_zip"}
    validated.write.mode("overwrite").parquet(paths["validated"])
    tax_id_rejects(extracts).write.mode("overwrite").parquet(paths["rejects"])
    report = fixed_decimals(expense_report(validated, read_table(spark, data_dir, "insurers")), STATISTICS)
    ordered = report.orderBy("rank").drop("rank")
    write_delimited(ordered, paths["report_csv"])
    write_zipped_csv(report.coalesce(1).sortWithinPartitions("rank").drop("rank"), paths["report_zip"],
                     member="despesas_agregadas.csv")
    return paths


def run_ranking_chain(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The whole chain from ledger lines, writing the consolidated, validated and ranked tables."""
    insurers = read_table(spark, data_dir, "insurers")
    consolidated = consolidate_expenses(read_table(spark, data_dir, "ledger_lines"), insurers).checkpoint(eager=True)
    paths = {"consolidated": f"{out_dir}/consolidado", "validated": f"{out_dir}/validado",
             "report": f"{out_dir}/ranking"}
    consolidated.write.mode("overwrite").parquet(paths["consolidated"])
    validated = validate_expenses(spark.read.parquet(paths["consolidated"]))
    validated.write.mode("overwrite").parquet(paths["validated"])
    expense_report(spark.read.parquet(paths["validated"]), insurers).write.mode("overwrite").parquet(paths["report"])
    return paths


def run_latest_year(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Per crawled site: skipped members of the chosen archives, and one consolidated file per site."""
    pages = read_table(spark, data_dir, "listing_pages")
    archives = read_table(spark, data_dir, "ledger_archives")
    paths = {"skipped": f"{out_dir}/membros_ignorados", "by_site": f"{out_dir}/consolidado_por_site"}
    chosen = site_archives(pages, archives)
    skipped_members(chosen.drop("site", "rank")).write.mode("overwrite").parquet(paths["skipped"])
    result = consolidate_latest_year(pages, archives, read_table(spark, data_dir, "insurers"))
    (result.repartition("site").write.mode("overwrite").options(**WRITE_OPTIONS).partitionBy("site")
     .csv(paths["by_site"]))
    return paths


def run_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Ledger lines whose date, closing amount or registration cannot be read, as their own table."""
    path = f"{out_dir}/linhas_em_quarentena"
    ledger_parse_quarantine(read_table(spark, data_dir, "ledger_lines")).write.mode("overwrite").parquet(path)
    return {"quarantine": path}


RUNS = {
    "consolidation": run_consolidation,
    "report": run_report,
    "ranking": run_ranking_chain,
    "latest_year": run_latest_year,
    "quarantine": run_quarantine,
}
