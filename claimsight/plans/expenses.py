"""The claim-expense chain: consolidate ledgers, validate extracts, rank insurers.

consolidate_expenses
    Ledger lines of each archive's newest version with a claim account
    (code starting ``411``) get the tax id and legal name of their insurer,
    their year and quarter, and their closing amount; positive amounts are
    kept, every tax id gets one legal name (its last non-missing one in file
    order) and the distinct rows form the consolidated table.
validate_expenses
    Consolidated rows as re-read from files: tax ids are repaired and checked,
    amounts must be positive and names present.
expense_report
    Validated rows enriched with the state of every registry row holding the
    same tax id, then sum, mean and sample deviation per state and legal name,
    ranked by total.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.functions.amounts import plain_amount
from claimsight.functions.dates import quarter_label
from claimsight.functions.taxid import normalize_tax_id, tax_id_is_valid
from claimsight.operators.ledger import claim_accounts, latest_versions, registry_by_number, typed_lines
from claimsight.operators.numbering import number_rows
from claimsight.sources.tables import read_table

CONSOLIDATED_COLUMNS = ["CNPJ", "RazaoSocial", "ANO", "TRIMESTRE", "ValorDespesas"]
REPORT_COLUMNS = ["UF", "RazaoSocial", "Total_Despesas", "Media_Despesas", "Desvio_Padrao", "rank"]

# File order of a ledger line, used to pick an insurer's last name.
_FILE_ORDER = ["archive_modified", "line_no", "member", "archive"]


def kept_claim_lines(ledger: DataFrame, insurers: DataFrame) -> DataFrame:
    """Claim lines of each archive's newest version, before naming; see :func:`identified_claim_lines`."""
    return identified_claim_lines(latest_versions(ledger), insurers)


def identified_claim_lines(ledger: DataFrame, insurers: DataFrame) -> DataFrame:
    """Claim lines of all archive versions: claim account, positive amount,
    registry identity attached by integer registration.

    Unmatched lines keep NULL ``CNPJ`` and ``Razao_Social``.  Repeated lines
    are not removed; the consolidated table is distinct anyway.
    """
    lines = claim_accounts(ledger).select(*_FILE_ORDER, "DATA", "REG_ANS", "VL_SALDO_FINAL",
                                                            F.lit(None).cast("string").alias("VL_SALDO_INICIAL"))
    typed = typed_lines(lines).filter(F.col("amount") > 0)
    registry = registry_by_number(insurers, "CNPJ", "Razao_Social")
    return typed.join(registry, "registration", "left").select(
        *_FILE_ORDER, "registration", "CNPJ", "Razao_Social", "statement_date", "ANO", "amount"
    )


def _named_last(order_cols: list[str], name: str) -> F.Column:
    """The file-order-last non-NULL value of ``name``, as a struct (NULL if none)."""
    return F.max(F.when(F.col(name).isNotNull(), F.struct(*[F.col(c) for c in order_cols], F.col(name).alias("name"))))


def consolidate_kept(kept: DataFrame, order: list[str], by: list[str] | None = None) -> DataFrame:
    """Consolidate kept claim lines: distinct amounts per tax id and quarter, one name per tax id.

    ``kept`` needs ``CNPJ``, ``Razao_Social``, ``statement_date``, ``ANO``,
    ``amount`` and the ``order`` columns; ``by`` names columns that split the
    result into independent tables (for example one per site).  One shuffle
    groups the lines by ``(by, CNPJ, year, quarter, amount)`` with map-side
    partial aggregation, keeping the last name seen in each group; a second,
    registry-sized aggregate picks each tax id's last name, so no window ever
    holds a whole (possibly huge) insurer.
    """
    by = list(by or [])
    kept = kept.withColumn("TRIMESTRE", quarter_label(F.col("statement_date")))
    groups = kept.groupBy(*by, "CNPJ", "ANO", "TRIMESTRE", F.col("amount").alias("ValorDespesas")).agg(
        _named_last(order, "Razao_Social").alias("_last")
    )
    # Matching NULL tax ids too, and using both last names below, keeps the two uses of ``groups`` alike,
    # so that the lines are read and shuffled once.
    keys = [*by, "CNPJ"]
    names = groups.groupBy(*keys).agg(F.max("_last").alias("_newest")).select(
        *[F.col(k).alias(f"_{k}") for k in keys], "_newest")
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    name = F.when(F.col("CNPJ").isNotNull(), F.coalesce("_newest.name", "_last.name"))
    return groups.join(names, same, "left").withColumn("RazaoSocial", name).select(
        *by, "CNPJ", "RazaoSocial", F.col("ANO").cast("int").alias("ANO"), "TRIMESTRE",
        F.col("ValorDespesas").cast("decimal(18,2)").alias("ValorDespesas"),
    )


def consolidate_expenses(ledger: DataFrame, insurers: DataFrame) -> DataFrame:
    """Consolidated claim-expense table: one row per distinct tax id, name, year, quarter and amount."""
    return consolidate_kept(kept_claim_lines(ledger, insurers), _FILE_ORDER)


def canonical_names(ledger: DataFrame, insurers: DataFrame) -> DataFrame:
    """Each tax id's legal name: the last non-missing name among its kept lines.

    Columns: ``CNPJ``, ``RazaoSocial`` (NULL if all names are NULL) and
    ``lines``, the number of kept lines of that tax id.
    """
    kept = kept_claim_lines(ledger, insurers).filter(F.col("CNPJ").isNotNull())
    return kept.groupBy("CNPJ").agg(
        _named_last(_FILE_ORDER, "Razao_Social").alias("_last"), F.count(F.lit(1)).alias("lines")
    ).select("CNPJ", F.col("_last.name").alias("RazaoSocial"), "lines")


def whole_year(c: F.Column) -> F.Column:
    """A year read as a number with a whole value (``2025`` or ``2025.0``), as int."""
    value = c.try_cast("decimal(38,6)")
    return F.when(value == F.floor(value), value.try_cast("int"))


def repair_expenses(extracts: DataFrame, *keep: str) -> DataFrame:
    """Extract rows with repaired tax id, year and amount, after the columns named in ``keep``."""
    return extracts.select(
        *keep,
        normalize_tax_id(F.col("CNPJ")).alias("CNPJ"),
        F.col("RazaoSocial"),
        whole_year(F.col("ANO")).alias("ANO"),
        F.col("TRIMESTRE").cast("string").alias("TRIMESTRE"),
        plain_amount(F.col("ValorDespesas")).alias("ValorDespesas"),
    )


def validate_expenses(extracts: DataFrame) -> DataFrame:
    """Repair and validate consolidated expense rows; keep valid, distinct rows.

    Tax ids are normalised (see :func:`normalize_tax_id`) and must pass the
    check-digit rule; amounts are read as plain or exponent decimals rounded
    to cents and must be positive; the legal name must be present.  The year
    is read as a whole number; quarter and name are kept as given.
    """
    repaired = repair_expenses(extracts)
    kept = repaired.filter(
        tax_id_is_valid(F.col("CNPJ")) & (F.col("ValorDespesas") > 0) & F.col("RazaoSocial").isNotNull()
    )
    return kept.distinct()


def enrich(expenses: DataFrame, insurers: DataFrame, columns=("Data_Registro_ANS", "Modalidade", "UF"),
           how: str = "left") -> DataFrame:
    """Attach registry columns to expense rows by exact tax-id text.

    A tax id listed twice in the registry multiplies its rows, as a plain
    relational join does.
    """
    registry = insurers.filter(F.col("CNPJ").isNotNull()).select("CNPJ", *columns)
    return expenses.join(registry, "CNPJ", how)


def add_empty_enrichment_columns(expenses: DataFrame) -> DataFrame:
    """The expense rows with the three registry columns added, all NULL."""
    return expenses.withColumns({c: F.lit(None).cast("string") for c in ("Data_Registro_ANS", "Modalidade", "UF")})


def _round4(x: F.Column) -> F.Column:
    """Half-to-even rounding to four places, done on the value scaled by 10^4."""
    return F.bround(x * F.lit(10000.0), 0) / F.lit(10000.0)


def expense_statistics(validated: DataFrame, insurers: DataFrame) -> DataFrame:
    """Sum, mean and sample deviation of expenses per state and legal name.

    Rows whose tax id has no registry state are left out.  The mean is over
    rows; a one-row group has deviation 0.  Both are rounded half to even to
    four places.
    """
    enriched = enrich(validated, insurers.filter(F.col("UF").isNotNull()), columns=("UF",), how="inner")
    amount = F.col("ValorDespesas")
    stats = enriched.groupBy("UF", "RazaoSocial").agg(
        F.sum(amount).alias("Total_Despesas"),
        F.count(amount).alias("_n"),
        F.stddev_samp(amount.cast("double")).alias("_sd"),
    )
    mean = F.bround((F.col("Total_Despesas") * 10000).cast("double") / F.col("_n"), 0) / F.lit(10000.0)
    return stats.select(
        "UF", "RazaoSocial",
        F.col("Total_Despesas").cast("decimal(28,2)").alias("Total_Despesas"),
        mean.alias("Media_Despesas"),
        F.coalesce(_round4(F.col("_sd")), F.lit(0.0)).alias("Desvio_Padrao"),
    )


def rank_by_total(stats: DataFrame) -> DataFrame:
    """Number groups 1, 2, ... by total descending, ties by state then name."""
    ranked = number_rows(stats, [F.col("Total_Despesas").desc(), F.col("UF").asc(), F.col("RazaoSocial").asc()],
                         name="rank", start=1)
    return ranked.select(*REPORT_COLUMNS[:-1], F.col("rank").cast("int").alias("rank"))


def expense_report(validated: DataFrame, insurers: DataFrame) -> DataFrame:
    """Ranked statistics per state and insurer name."""
    return rank_by_total(expense_statistics(validated, insurers))


# ----------------------------------------------------------------------------- jobs

def consolidate_expenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated claim-expense table from ``ledger_lines`` and ``insurers``."""
    return consolidate_expenses(read_table(spark, data_dir, "ledger_lines"), read_table(spark, data_dir, "insurers"))


def canonical_insurer_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One legal name per tax id, from its kept claim lines."""
    return canonical_names(read_table(spark, data_dir, "ledger_lines"), read_table(spark, data_dir, "insurers"))


def validate_expenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated expense rows of ``expense_extracts``."""
    return validate_expenses(read_table(spark, data_dir, "expense_extracts"))


def add_empty_enrichment_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated expense rows with empty registry columns."""
    return add_empty_enrichment_columns(validate_expenses_job(spark, data_dir))


def expense_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked expense report from ``expense_extracts`` and ``insurers``."""
    return expense_report(validate_expenses_job(spark, data_dir), read_table(spark, data_dir, "insurers"))


def insurer_expense_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain from ledger lines: consolidate, validate, enrich and rank."""
    insurers = read_table(spark, data_dir, "insurers")
    consolidated = consolidate_expenses(read_table(spark, data_dir, "ledger_lines"), insurers)
    return expense_report(validate_expenses(consolidated), insurers)
