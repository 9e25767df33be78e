"""Loading the warehouse from delivered files: the registry, consolidated expenses and the expense summary.

Every line of every file gets an outcome.  Beside the reasons of the other warehouse loads there are:

* ``bad_line`` - the line cannot be split into the columns of its header;
* ``bad_value`` - a number is unreadable or too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.functions.amounts import plain_amount
from claimsight.operators.numbering import number_all_and_some, number_rows
from claimsight.plans.expenses import whole_year
from claimsight.plans.warehouse import FILE_OPTIONS, create_warehouse, load_dimension, load_summary, store_rejects
from claimsight.sources.delimited import scan_delimited

_LINE = "_line"
_REGISTRY = "REGISTRO_OPERADORA string, CNPJ string, Razao_Social string, Modalidade string, UF string"
_EXPENSES = "extract string, row_no bigint, CNPJ string, ANO string, TRIMESTRE string, ValorDespesas string"
_SUMMARY = ("rank int, RazaoSocial string, UF string, Total_Despesas decimal(28,2), Media_Despesas double, "
            "Desvio_Padrao double")
_OUTCOME = ["target", "seq", "accepted", "reason", "id", "ano", "trimestre", "valor_despesa"]


def _read(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """The readable lines of the files below ``path``, empty fields as NULL, and the text of the others."""
    lines = scan_delimited(spark, path, schema, malformed=_LINE, **FILE_OPTIONS).checkpoint()
    good = lines.filter(F.col(_LINE).isNull()).drop(_LINE)
    text = [name for name, kind in good.dtypes if kind == "string"]
    return good.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text}), lines.select(_LINE).dropna()


def _outcomes(checked: DataFrame, target: str) -> DataFrame:
    """Outcome rows of one load; columns that it has no values for are NULL."""
    kinds = {"id": "bigint", "ano": "int", "trimestre": "int", "valor_despesa": "decimal(18,2)"}
    loaded = {c: F.when(F.col("accepted"), F.col(c)) if c in checked.columns else F.lit(None) for c in kinds}
    return checked.select(F.lit(target).alias("target"), F.col("seq").cast("bigint").alias("seq"), "accepted", "reason",
                          *[value.cast(kinds[c]).alias(c) for c, value in loaded.items()])


def _bad_lines(spark: SparkSession, db: str, lines: DataFrame, target: str, checked: DataFrame) -> DataFrame:
    """Store unreadable lines as rejected; they are numbered after the readable ones."""
    last = checked.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    bad = number_rows(lines, [_LINE], "seq", last + 1).select(
        "seq", F.lit(False).alias("accepted"), F.lit("bad_line").alias("reason"), _LINE)
    store_rejects(bad, db, target)
    return _outcomes(bad, target)


def check_expense_lines(lines: DataFrame, dimension_keys: DataFrame) -> DataFrame:
    """Load outcome per line of the consolidated expense files, ordered by ``extract`` and ``row_no``.

    Years and quarters are whole numbers (``2025.0``, ``1T``), amounts are rounded to cents half away from zero.
    """
    def unreadable(source: str, value: Column) -> Column:
        return F.nullif(F.col(source), F.lit("")).isNotNull() & value.isNull()

    ano, trimestre = whole_year(F.col("ANO")), whole_year(F.regexp_replace("TRIMESTRE", "T$", ""))
    valor = plain_amount(F.col("ValorDespesas"))
    known = dimension_keys.select(F.col("cnpj").alias("CNPJ")).distinct().withColumn("_known", F.lit(True))
    reason = F.when(unreadable("ANO", ano) | unreadable("TRIMESTRE", trimestre) | unreadable("ValorDespesas", valor),
                    "bad_value").when(F.length("CNPJ") > 14, "too_long").when(
        F.col("CNPJ").isNotNull() & F.col("_known").isNull(), "unknown_cnpj")
    checked = lines.join(known, "CNPJ", "left").select(
        "extract", "row_no", F.col("CNPJ").alias("cnpj"), ano.alias("ano"), trimestre.alias("trimestre"),
        valor.alias("valor_despesa"), reason.alias("reason")).withColumn("accepted", F.col("reason").isNull())
    order = ["extract", "row_no", "cnpj", "ano", "trimestre", "valor_despesa", "reason"]
    return number_all_and_some(checked, order, "seq", "accepted", "id")


def load_warehouse_files(spark: SparkSession, registry: str, expenses: str, summary: str, location: str) -> DataFrame:
    """Create the warehouse and load dimension, facts and summary from files; one outcome row per line.

    Each argument is a folder or pattern of ';'-separated UTF-8 files with headers; columns are bound by name, whatever
    their order.  Returns ``target``, ``seq`` (line number within the target, in load order), ``accepted``, ``reason`` and,
    for accepted facts, the loaded ``id``, ``ano``, ``trimestre`` and ``valor_despesa``.
    """
    db = create_warehouse(spark, location)
    good, bad = _read(spark, registry, _REGISTRY)
    dimension = load_dimension(spark, db, good)
    found = _outcomes(dimension, "operadoras_cadastrais").unionByName(
        _bad_lines(spark, db, bad, "operadoras_cadastrais", dimension))

    good, bad = _read(spark, expenses, _EXPENSES)
    facts = check_expense_lines(good, dimension.filter("accepted")).checkpoint()
    facts.filter("accepted").select("id", "cnpj", "valor_despesa", "ano", "trimestre").repartitionByRange(
        "ano", "trimestre", "id").write.insertInto(f"{db}.despesas_consolidadas")
    store_rejects(facts, db, "despesas_consolidadas")
    found = found.unionByName(_outcomes(facts, "despesas_consolidadas")).unionByName(
        _bad_lines(spark, db, bad, "despesas_consolidadas", facts))

    good, bad = _read(spark, summary, _SUMMARY)
    report = load_summary(spark, db, good)
    return found.unionByName(_outcomes(report, "despesas_agregadas")).unionByName(
        _bad_lines(spark, db, bad, "despesas_agregadas", report)).select(*_OUTCOME)
