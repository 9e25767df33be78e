"""Ledger lines: current archive versions, repeated lines and typed claim lines."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.amounts import locale_amount
from claimsight.functions.dates import statement_date
from claimsight.functions.registration import registration_number

# A ledger line is identified by where it was read from.
LINE_KEY = ["archive", "archive_modified", "member", "line_no"]
LEDGER_COLUMNS = ["DATA", "REG_ANS", "CD_CONTA_CONTABIL", "DESCRICAO", "VL_SALDO_INICIAL", "VL_SALDO_FINAL"]
# Ledger account codes of claim expenses start with this prefix.
CLAIM_PREFIX = "411"
#: Stored bytes of ledger lines that one task groups, a few hundred thousand lines.
TASK_BYTES = 4 << 20


def latest_versions(lines: DataFrame, archive: str = "archive", version: str = "archive_modified") -> DataFrame:
    """Keep only the lines of each archive's newest version.

    The newest version per archive is a small aggregate (one row per archive)
    that the lines are semi-joined against.  It is broadcast whatever Spark
    expects its size to be, so the lines themselves are never shuffled by
    archive, which would put a whole quarter in one task.
    """
    newest = lines.groupBy(archive).agg(F.max(version).alias(version))
    return lines.join(F.broadcast(newest), [archive, version], "left_semi")


def first_versions(lines: DataFrame) -> DataFrame:
    """Keep only the lines of each archive's oldest version, the ledger before anything was republished."""
    oldest = lines.groupBy("archive").agg(F.min("archive_modified").alias("archive_modified"))
    return lines.join(F.broadcast(oldest), ["archive", "archive_modified"], "left_semi")


def line_tasks(lines: DataFrame) -> int | None:
    """Tasks that group ``lines`` in little memory each, by the size Spark expects of them.

    None where every core has less than one such task to do anyway, or where the size is not known, as for lines not read
    from files.  Otherwise the number must be given even if a shuffle has more partitions: adaptive execution would merge
    those into a few large ones, and a task's memory would grow with the ledger.
    """
    size = int(str(lines._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    tasks = -(-size // TASK_BYTES)
    spark = lines.sparkSession
    least = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return tasks if least < tasks < 1 << 20 else None


def spread_lines(lines: DataFrame, *by: str) -> DataFrame:
    """The same lines, dealt out by the columns ``by``, or by all their values, so that equal ones meet.

    Hardly any lines are equal, so grouping them first where they are read would hold a whole file split in memory and
    save nothing.  Grouped after this, a task holds one shuffle partition.  A longer ledger is dealt out to more of them.
    """
    tasks = line_tasks(lines)
    return lines.repartition(*([tasks] if tasks else []), *(by or lines.columns))


def distinct_lines(lines: DataFrame, *by: str) -> DataFrame:
    """Each line once, dealt out by the columns ``by``, so that grouping by these needs no further shuffle.

    Repeated deliveries of a line are whole-row copies, so a plain
    ``distinct`` over the (already projected) columns, which must include the
    line key, removes them; unlike ``dropDuplicates`` on the key it runs as a
    hash aggregation instead of sorting every line.
    """
    missing = [c for c in LINE_KEY if c not in lines.columns]
    if missing:
        raise ValueError(f"distinct_lines needs the line key columns, missing {missing}")
    return spread_lines(lines, *by).distinct()


def claim_accounts(lines: DataFrame, *prefixes: str) -> DataFrame:
    """Lines whose account code starts with one of ``prefixes``, by default the claim prefix (pushed to the scan)."""
    return lines.filter(reduce(or_, [F.col("CD_CONTA_CONTABIL").startswith(p) for p in prefixes or (CLAIM_PREFIX,)]))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Add parsed registration, statement date, year, quarter and both balances."""
    d = statement_date(F.col("DATA"))
    return lines.select(
        "*",
        registration_number(F.col("REG_ANS")).alias("registration"),
        d.alias("statement_date"),
        F.year(d).alias("ANO"),
        F.quarter(d).alias("TRIMESTRE"),
        locale_amount(F.col("VL_SALDO_INICIAL")).alias("opening_amount"),
        locale_amount(F.col("VL_SALDO_FINAL")).alias("amount"),
    )


def claim_lines(ledger: DataFrame, *prefixes: str, opening: bool = False) -> DataFrame:
    """Claim lines that every claim statistic counts, or lines of other accounts by the same rules.

    Current archive versions only, each line once, claim accounts (or those
    starting with one of ``prefixes``), a readable statement date, a positive
    closing amount and an integer registration.
    Columns: the line key, ``REG_ANS``, ``CD_CONTA_CONTABIL``, ``registration``,
    ``ANO``, ``TRIMESTRE`` (1-4) and ``amount`` (decimal(18,2)); with ``opening``
    also the opening balance as text, ``VL_SALDO_INICIAL``.
    """
    balance = ["VL_SALDO_INICIAL"] if opening else []
    current = claim_accounts(latest_versions(ledger), *prefixes)
    slim = current.select(*LINE_KEY, "DATA", "REG_ANS", "CD_CONTA_CONTABIL", "VL_SALDO_FINAL", *balance)
    lines = distinct_lines(slim)
    typed = typed_lines(lines if opening else lines.withColumn("VL_SALDO_INICIAL", F.lit(None).cast("string")))
    return typed.filter(
        F.col("statement_date").isNotNull() & (F.col("amount") > 0) & F.col("registration").isNotNull()
    ).select(*LINE_KEY, "REG_ANS", "CD_CONTA_CONTABIL", "registration", "ANO", "TRIMESTRE", "amount", *balance)


def registry_by_number(insurers: DataFrame, *columns: str) -> DataFrame:
    """Registry rows keyed by the registration number read as an integer."""
    return insurers.select(
        registration_number(F.col("REGISTRO_OPERADORA")).alias("registration"), *columns
    ).filter(F.col("registration").isNotNull())
