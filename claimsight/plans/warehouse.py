"""The expense warehouse: an insurer dimension, expense facts and an expense summary.

Spark's file tables have no enforced keys, identity columns or indexes, so
each load is a job that checks the keys itself and returns, for every input
row, whether it was accepted and why not:

* ``null_key`` - a key column is NULL;
* ``too_long`` - a value exceeds its column's declared length;
* ``duplicate_key`` - an earlier accepted row has the same key (first wins);
* ``unknown_cnpj`` - a fact's tax id is not in the dimension (NULL is allowed).

Facts get gapless ids in load order and are stored partitioned by year and
quarter, which serves period lookups; a copy clustered in tax-id buckets
serves lookups by tax id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.functions.registration import registration_number
from claimsight.operators.numbering import number_all_and_some, number_rows
from claimsight.plans.expenses import (
    consolidate_expenses,
    consolidate_expenses_job,
    expense_report,
    expense_report_job,
    validate_expenses,
)
from claimsight.session import fresh_dir
from claimsight.sources.delimited import scan_delimited
from claimsight.sources.tables import read_table

DIMENSION_DDL = ("registro_ans VARCHAR(20), cnpj VARCHAR(14), razao_social VARCHAR(255), "
                 "modalidade VARCHAR(100), uf CHAR(2)")
FACT_DDL = "id BIGINT, cnpj VARCHAR(14), valor_despesa DECIMAL(18,2), ano INT, trimestre INT"
SUMMARY_DDL = ("razao_social VARCHAR(255), uf CHAR(2), total_despesas DECIMAL(18,2), "
               "media_despesas DECIMAL(18,2), desvio_padrao DECIMAL(18,2)")
#: Files to load are UTF-8; everything else is as in published source files.
FILE_OPTIONS = {"encoding": "UTF-8"}
FACT_ORDER = ["ANO", "TRIMESTRE", "CNPJ", "ValorDespesas", "RazaoSocial"]
#: Buckets of tables stored by tax id; more of them make a lookup read less and a full read open more files.
TAX_ID_BUCKETS = 16
FACT_COLUMNS = ["seq", "id", "cnpj", "ano", "trimestre", "valor_despesa", "accepted", "reason"]


def create_warehouse(spark: SparkSession, location: str, name: str | None = None) -> str:
    """Create the warehouse database and its typed tables; returns the database name."""
    db = name or f"despesas_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.operadoras_cadastrais ({DIMENSION_DDL}) USING parquet")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.despesas_consolidadas ({FACT_DDL}) USING parquet "
              f"PARTITIONED BY (ano, trimestre)")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.despesas_agregadas ({SUMMARY_DDL}) USING parquet")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.rejeitados (target STRING, seq BIGINT, reason STRING, "
              f"row STRING) USING parquet")
    return db


def _too_long(limits: dict[str, int]) -> Column:
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | F.coalesce(F.length(F.col(c)) > n, F.lit(False))
    return cond


def _first_accepted(rows: DataFrame, key: list[str], reason: Column) -> DataFrame:
    """Mark ``duplicate_key`` on rows whose key an earlier (lower ``seq``) eligible row holds.

    The earliest eligible row per key is a grouped minimum with map-side
    partial aggregation, joined back on the key, so a key held by very many
    rows does not gather them in one task.
    """
    eligible = rows.filter(reason.isNull())
    first = eligible.groupBy(*key).agg(F.min("seq").alias("_first_seq"))
    marked = rows.join(first, key, "left")
    full_reason = F.when(reason.isNotNull(), reason).when(F.col("seq") != F.col("_first_seq"), F.lit("duplicate_key"))
    return marked.withColumn("reason", full_reason).withColumn("accepted", F.col("reason").isNull()).drop("_first_seq")


def check_dimension(insurers: DataFrame) -> DataFrame:
    """Dimension load outcome per registry row, in order of registration number."""
    order = [registration_number(F.col("REGISTRO_OPERADORA")).asc_nulls_last(), F.col("REGISTRO_OPERADORA").asc()]
    rows = number_rows(insurers.select(
        "REGISTRO_OPERADORA", F.col("REGISTRO_OPERADORA").alias("registro_ans"), F.col("CNPJ").alias("cnpj"),
        F.col("Razao_Social").alias("razao_social"), F.col("Modalidade").alias("modalidade"), F.col("UF").alias("uf")),
        order, name="seq", start=1)
    reason = (F.when(F.col("cnpj").isNull(), F.lit("null_key"))
              .when(_too_long({"registro_ans": 20, "cnpj": 14, "razao_social": 255, "modalidade": 100, "uf": 2}),
                    F.lit("too_long")))
    return _first_accepted(rows, ["cnpj"], reason)


def find_unknown(consolidated: DataFrame, dimension_keys: DataFrame) -> DataFrame:
    """Consolidated rows with ``accepted`` and ``reason``: a tax id must be in the dimension, or NULL."""
    known = dimension_keys.select(F.col("cnpj").alias("CNPJ")).distinct().withColumn("_known", F.lit(True))
    reason = F.when(F.col("CNPJ").isNotNull() & F.col("_known").isNull(), F.lit("unknown_cnpj"))
    return consolidated.join(known, "CNPJ", "left").withColumn("reason", reason).withColumn(
        "accepted", F.col("reason").isNull())


def check_facts(consolidated: DataFrame, dimension_keys: DataFrame, first_id: int = 1) -> DataFrame:
    """Fact load outcome per consolidated row, ordered by year, quarter, tax id, amount and name.

    Accepted rows get ids ``first_id, first_id + 1, ...`` in that order.
    """
    checked = find_unknown(consolidated, dimension_keys)
    return number_all_and_some(checked, [F.col(c).asc_nulls_first() for c in FACT_ORDER], "seq", "accepted", "id",
                               some_start=first_id).select(
        "seq", "id", F.col("CNPJ").alias("cnpj"), F.col("ANO").alias("ano"),
        F.substring("TRIMESTRE", 1, 1).try_cast("int").alias("trimestre"), F.col("ValorDespesas").alias("valor_despesa"),
        "accepted", "reason")


def _money(c: str) -> Column:
    """A four-place statistic rounded half away from zero to cents."""
    return F.round(F.col(c).cast("decimal(28,4)"), 2).cast("decimal(18,2)")


def check_summary(report: DataFrame) -> DataFrame:
    """Summary load outcome per report row, taken in rank order."""
    rows = report.select(
        F.col("rank").cast("bigint").alias("seq"), F.col("RazaoSocial").alias("razao_social"), F.col("UF").alias("uf"),
        _money("Total_Despesas").alias("total_despesas"), _money("Media_Despesas").alias("media_despesas"),
        _money("Desvio_Padrao").alias("desvio_padrao"))
    reason = (F.when(F.col("razao_social").isNull() | F.col("uf").isNull(), F.lit("null_key"))
              .when(_too_long({"razao_social": 255, "uf": 2}), F.lit("too_long")))
    return _first_accepted(rows, ["razao_social", "uf"], reason)


def bulk_load(spark: SparkSession, path: str, table: str, mapping: dict[str, str]) -> DataFrame:
    """Load ';'-separated UTF-8 files with headers into ``table``, mapping columns by name.

    ``mapping`` maps table columns to file columns, which may stand in another order in every file.  Values are converted
    to the table's types.  A line that cannot be split into its header's columns (``bad_line``), or that holds a value of
    the wrong type (``bad_value``) or one that is too long (``too_long``), is not stored.  Returns every line with
    ``accepted``, ``reason`` and, for a bad line, its text as ``line``.
    """
    target = spark.table(table)
    rows = scan_delimited(spark, path, malformed="line", **FILE_OPTIONS)
    converted, problems = [], [F.when(F.col("line").isNotNull(), F.lit("bad_line"))]
    for field in target.schema.fields:
        source = F.col(f"`{mapping[field.name]}`") if field.name in mapping else F.lit(None)
        kind = field.dataType.simpleString()
        limit = field.metadata.get("__CHAR_VARCHAR_TYPE_STRING", "")
        value = source.try_cast("string" if kind == "string" else kind)
        converted.append(value.alias(field.name))
        problems.append(F.when(source.isNotNull() & value.isNull(), F.lit("bad_value")))
        if limit.startswith(("varchar(", "char(")):
            n = int(limit[limit.index("(") + 1:-1])
            problems.append(F.when(F.length(value) > n, F.lit("too_long")))
    checked = rows.select(*converted, F.coalesce(*problems).alias("reason"), "line").withColumn(
        "accepted", F.col("reason").isNull()).checkpoint(eager=True)
    checked.filter("accepted").select(*target.columns).write.insertInto(table)
    return checked


def store_rejects(checked: DataFrame, db: str, target: str) -> None:
    rejected = checked.filter(~F.col("accepted")).select(
        F.lit(target).alias("target"), "seq", "reason", F.to_json(F.struct(*checked.columns)).alias("row"))
    rejected.write.insertInto(f"{db}.rejeitados")


def load_dimension(spark: SparkSession, db: str, insurers: DataFrame) -> DataFrame:
    checked = check_dimension(insurers).checkpoint(eager=True)
    checked.filter("accepted").select("registro_ans", "cnpj", "razao_social", "modalidade", "uf").write.insertInto(
        f"{db}.operadoras_cadastrais")
    store_rejects(checked, db, "operadoras_cadastrais")
    return checked


def load_facts(spark: SparkSession, db: str, consolidated: DataFrame, first_id: int = 1) -> DataFrame:
    dimension = spark.table(f"{db}.operadoras_cadastrais")
    checked = check_facts(consolidated, dimension, first_id).checkpoint(eager=True)
    checked.filter("accepted").select("id", "cnpj", "valor_despesa", "ano", "trimestre").write.insertInto(
        f"{db}.despesas_consolidadas")
    store_rejects(checked, db, "despesas_consolidadas")
    return checked


def load_summary(spark: SparkSession, db: str, report: DataFrame) -> DataFrame:
    checked = check_summary(report).checkpoint(eager=True)
    checked.filter("accepted").select("razao_social", "uf", "total_despesas", "media_despesas",
                                      "desvio_padrao").write.insertInto(f"{db}.despesas_agregadas")
    store_rejects(checked, db, "despesas_agregadas")
    return checked


def load_warehouse(spark: SparkSession, insurers: DataFrame, consolidated: DataFrame, report: DataFrame,
                   location: str) -> DataFrame:
    """Create the warehouse and load dimension, then facts, then summary; one outcome row per input row."""
    db = create_warehouse(spark, location)
    dim = load_dimension(spark, db, insurers)
    facts = load_facts(spark, db, consolidated)
    summary = load_summary(spark, db, report)
    out = lambda df, target, id_col: df.select(F.lit(target).alias("target"), F.col("seq").cast("bigint").alias("seq"),
                                               "accepted", "reason", id_col.cast("bigint").alias("id"))
    return (out(dim, "operadoras_cadastrais", F.lit(None))
            .unionByName(out(facts, "despesas_consolidadas", F.col("id")))
            .unionByName(out(summary, "despesas_agregadas", F.lit(None))))


# ----------------------------------------------------------------------------- jobs

def _consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    return consolidate_expenses_job(spark, data_dir)


def load_insurer_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db = create_warehouse(spark, fresh_dir(spark, "warehouse"))
    checked = load_dimension(spark, db, read_table(spark, data_dir, "insurers"))
    return checked.select("REGISTRO_OPERADORA", "cnpj", "accepted", "reason")


def load_expense_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db = create_warehouse(spark, fresh_dir(spark, "warehouse"))
    load_dimension(spark, db, read_table(spark, data_dir, "insurers"))
    return load_facts(spark, db, _consolidated(spark, data_dir)).select(*FACT_COLUMNS)


def load_expense_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db = create_warehouse(spark, fresh_dir(spark, "warehouse"))
    checked = load_summary(spark, db, expense_report_job(spark, data_dir))
    return checked.select("razao_social", "uf", "total_despesas", "media_despesas", "desvio_padrao", "accepted",
                          "reason")


def append_expense_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts up to 2024 (and undated), then append 2025 with ids continuing the stored ones."""
    db = create_warehouse(spark, fresh_dir(spark, "warehouse"))
    load_dimension(spark, db, read_table(spark, data_dir, "insurers"))
    consolidated = _consolidated(spark, data_dir).checkpoint(eager=True)
    first = load_facts(spark, db, consolidated.filter(F.col("ANO").isNull() | (F.col("ANO") <= 2024)))
    next_id = spark.table(f"{db}.despesas_consolidadas").select(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
    second = load_facts(spark, db, consolidated.filter(F.col("ANO") == 2025), first_id=next_id)
    return (first.select(F.lit(1).alias("batch"), *FACT_COLUMNS)
            .unionByName(second.select(F.lit(2).alias("batch"), *FACT_COLUMNS)))


def _accepted_facts(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    db = create_warehouse(spark, fresh_dir(spark, "warehouse"))
    load_dimension(spark, db, read_table(spark, data_dir, "insurers"))
    load_facts(spark, db, _consolidated(spark, data_dir))
    return db, spark.table(f"{db}.despesas_consolidadas")


def write_facts_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted facts as stored in the period-partitioned fact table."""
    _, facts = _accepted_facts(spark, data_dir)
    return facts.select("id", "cnpj", "ano", "trimestre", "valor_despesa")


def _bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def store_bucketed(df: DataFrame, table: str, key: str, buckets: int = TAX_ID_BUCKETS) -> DataFrame:
    """Store ``df`` as a table with one folder per hash bucket of ``key``, every file sorted by ``key``.

    Adaptive execution fits the writing tasks to the data: small buckets share a task, and a large one, such as that of a
    key with very many rows, is split over several.  The stored table has the further column ``bucket``.
    """
    dealt = df.withColumn("bucket", _bucket_of(F.col(key), buckets)).hint("rebalance", "bucket")
    dealt.sortWithinPartitions("bucket", key).write.partitionBy("bucket").mode("overwrite").saveAsTable(table)
    return df.sparkSession.table(table)


def write_facts_bucketed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db, facts = _accepted_facts(spark, data_dir)
    return store_bucketed(facts.select("id", "cnpj", "ano", "trimestre", "valor_despesa"),
                          f"{db}.despesas_por_cnpj", "cnpj").drop("bucket")


def store_by_period(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` partitioned by year and quarter label and read it back."""
    df.write.mode("overwrite").partitionBy("ANO", "TRIMESTRE").parquet(path)
    return df.sparkSession.read.parquet(path)


def expenses_for_period(stored: DataFrame, year: int, quarter: str) -> DataFrame:
    """Rows of one period; on a period-partitioned table only that partition is read."""
    return stored.filter((F.col("ANO") == year) & (F.col("TRIMESTRE") == quarter)).select(
        "CNPJ", "RazaoSocial", F.col("ANO").cast("int").alias("ANO"), F.col("TRIMESTRE").cast("string").alias(
            "TRIMESTRE"), "ValorDespesas")


def expenses_for_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = store_by_period(_consolidated(spark, data_dir), fresh_dir(spark, "consolidated_by_period"))
    return expenses_for_period(stored, 2025, "2T")


def expenses_for_tax_id(stored: DataFrame, cnpj: str, buckets: int = TAX_ID_BUCKETS) -> DataFrame:
    """Rows of one tax id, read from its bucket alone; ``buckets`` is the number that the table was stored with."""
    return stored.filter((F.col("bucket") == _bucket_of(F.lit(cnpj), buckets)) & (F.col("CNPJ") == cnpj)).drop("bucket")


def expenses_for_tax_id_job(spark: SparkSession, data_dir: str, registration: str = "419991") -> DataFrame:
    """Expenses of the tax id that registration ``419991`` holds, looked up in a bucketed copy."""
    insurers = read_table(spark, data_dir, "insurers")
    found = insurers.filter(F.col("REGISTRO_OPERADORA") == registration).select("CNPJ").limit(1).collect()
    db = create_warehouse(spark, fresh_dir(spark, "warehouse"))
    stored = store_bucketed(_consolidated(spark, data_dir), f"{db}.consolidado_por_cnpj", "CNPJ")
    if not found or found[0][0] is None:
        return stored.drop("bucket").limit(0)
    return expenses_for_tax_id(stored, found[0][0])


def load_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    insurers = read_table(spark, data_dir, "insurers")
    # Facts and the summary both start from the consolidated table: compute it once.
    consolidated = consolidate_expenses(read_table(spark, data_dir, "ledger_lines"), insurers).checkpoint(eager=True)
    report = expense_report(validate_expenses(consolidated), insurers)
    return load_warehouse(spark, insurers, consolidated, report, fresh_dir(spark, "warehouse"))
