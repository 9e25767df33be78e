"""Claim analytics over ledger lines.

Every statistic here starts from the same claim lines (see
:func:`claimsight.operators.ledger.claim_lines`): newest archive version,
each line once, claim account, readable date, positive amount, integer
registration.  Lines are first reduced to one row per registration and
quarter with map-side partial aggregation; joins with the registry, windows
and rankings then run on those small per-insurer rows, never on raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.functions.dates import quarter_index
from claimsight.functions.registration import registration_number
from claimsight.operators.ledger import (
    claim_accounts,
    claim_lines,
    distinct_lines,
    latest_versions,
    registry_by_number,
    typed_lines,
)
from claimsight.sources.tables import read_table

MONEY = "decimal(28,2)"


def quarterly_claims_by_insurer(claims: DataFrame) -> DataFrame:
    """True quarterly totals: sum and count of every claim line per registration and quarter."""
    return claims.groupBy("registration", "ANO", "TRIMESTRE").agg(
        F.sum("amount").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("lines")
    ).select("registration", F.col("ANO").cast("int").alias("ANO"), F.col("TRIMESTRE").cast("int").alias("TRIMESTRE"),
             "total", "lines")


def _with_registry(per_insurer: DataFrame, insurers: DataFrame, *columns: str, how: str = "left") -> DataFrame:
    return per_insurer.join(registry_by_number(insurers, *columns), "registration", how)


def claims_by_state_quarter(claims: DataFrame, insurers: DataFrame) -> DataFrame:
    """Totals, filing insurers and lines per state and quarter (NULL state kept)."""
    quarterly = quarterly_claims_by_insurer(claims)
    return _with_registry(quarterly, insurers, "UF").groupBy("UF", "ANO", "TRIMESTRE").agg(
        F.sum("total").cast(MONEY).alias("total"),
        F.count_distinct("registration").alias("insurers"),
        F.sum("lines").alias("lines"),
    )


def claims_by_modality_year(claims: DataFrame, insurers: DataFrame) -> DataFrame:
    """Yearly totals per kind of insurer, with the mean per filing insurer."""
    yearly = claims.groupBy("registration", "ANO").agg(F.sum("amount").alias("total"))
    grouped = _with_registry(yearly, insurers, "Modalidade").groupBy("Modalidade", "ANO").agg(
        F.sum("total").cast(MONEY).alias("total"), F.count_distinct("registration").alias("insurers")
    )
    return grouped.select("Modalidade", F.col("ANO").cast("int").alias("ANO"), "total", "insurers",
                          (F.col("total").cast("double") / F.col("insurers")).alias("mean_per_insurer"))


def claims_rollup_state_modality(claims: DataFrame, insurers: DataFrame) -> DataFrame:
    """Totals by state and kind, by state, and overall, in one rollup."""
    per_insurer = claims.groupBy("registration").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("lines"))
    rolled = _with_registry(per_insurer, insurers, "UF", "Modalidade").rollup("UF", "Modalidade").agg(
        F.sum("total").cast(MONEY).alias("total"), F.sum("lines").alias("lines"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "state_kind").when(F.col("_g") == 1, "state").otherwise("all")
    return rolled.select(level.alias("level"), "UF", "Modalidade", "total", "lines")


def top_insurers_per_state(claims: DataFrame, insurers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` registrations with the highest claim expense in each state.

    The rank filter over the window lets Spark keep only ``k`` rows per state
    in each task before the shuffle (a partial window group limit).
    """
    per_insurer = claims.groupBy("registration").agg(F.sum("amount").alias("total"))
    located = _with_registry(per_insurer, insurers, "UF", how="inner").filter(F.col("UF").isNotNull())
    by_state = located.groupBy("UF", "registration").agg(F.sum("total").cast(MONEY).alias("total"))
    w = Window.partitionBy("UF").orderBy(F.col("total").desc(), F.col("registration").asc())
    return by_state.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "UF", F.col("rank").cast("int").alias("rank"), "registration", "total"
    )


def claims_quarter_over_quarter(claims: DataFrame) -> DataFrame:
    """Each quarterly total with the previous calendar quarter's total and the change."""
    q = quarterly_claims_by_insurer(claims).withColumn("_qi", quarter_index(F.col("ANO"), F.col("TRIMESTRE")))
    w = Window.partitionBy("registration").orderBy("_qi")
    prev_qi, prev_total = F.lag("_qi").over(w), F.lag("total").over(w)
    prev = F.when(prev_qi == F.col("_qi") - 1, prev_total)
    out = q.withColumn("prev_total", prev)
    return out.select("registration", "ANO", "TRIMESTRE", "total", "prev_total",
                      (F.col("total") - F.col("prev_total")).cast("decimal(29,2)").alias("change"))


def claims_year_over_year(claims: DataFrame) -> DataFrame:
    """Yearly totals per registration with growth against the previous calendar year."""
    y = claims.groupBy("registration", "ANO").agg(F.sum("amount").cast(MONEY).alias("total"))
    w = Window.partitionBy("registration").orderBy("ANO")
    prev = F.when(F.lag("ANO").over(w) == F.col("ANO") - 1, F.lag("total").over(w))
    out = y.withColumn("prev_total", prev)
    return out.select("registration", F.col("ANO").cast("int").alias("ANO"), "total", "prev_total",
                      (F.col("total").cast("double") / F.col("prev_total").cast("double") - 1).alias("growth"))


def insurer_share_of_state(claims: DataFrame, insurers: DataFrame) -> DataFrame:
    """Each registration's share of its state's total claim expense."""
    per_insurer = claims.groupBy("registration").agg(F.sum("amount").alias("total"))
    located = _with_registry(per_insurer, insurers, "UF", how="inner").filter(F.col("UF").isNotNull())
    by_state = located.groupBy("UF", "registration").agg(F.sum("total").cast(MONEY).alias("total"))
    state_totals = by_state.groupBy("UF").agg(F.sum("total").cast(MONEY).alias("state_total"))
    return by_state.join(state_totals, "UF").select(
        "UF", "registration", "total", "state_total",
        (F.col("total").cast("double") / F.col("state_total").cast("double")).alias("share"),
    )


def claims_running_total(claims: DataFrame) -> DataFrame:
    """Year-to-date claim expense per registration at the end of each quarter."""
    q = quarterly_claims_by_insurer(claims)
    w = Window.partitionBy("registration", "ANO").orderBy("TRIMESTRE").rowsBetween(Window.unboundedPreceding, 0)
    return q.select("registration", "ANO", "TRIMESTRE", "total", F.sum("total").over(w).cast(MONEY).alias("ytd_total"))


def claims_concentration(claims: DataFrame) -> DataFrame:
    """Insurer count, largest share and Herfindahl index of claim expense per quarter."""
    q = quarterly_claims_by_insurer(claims)
    total = F.col("total").cast("double")
    # The index is the sum of squared shares, so one grouping gives it: sum(total^2) / sum(total)^2.
    per_quarter = q.groupBy("ANO", "TRIMESTRE").agg(
        F.count(F.lit(1)).alias("insurers"), F.sum("total").cast(MONEY).alias("quarter_total"),
        F.max("total").alias("_top"), F.sum(total * total).alias("_squares"))
    whole = F.col("quarter_total").cast("double")
    return per_quarter.select("ANO", "TRIMESTRE", "insurers", "quarter_total",
                              (F.col("_top").cast("double") / whole).alias("top_share"),
                              (F.col("_squares") / (whole * whole)).alias("hhi"))


def insurers_without_claims(claims: DataFrame, insurers: DataFrame) -> DataFrame:
    """Registry rows with no claim line in the most recent quarter that has claim lines."""
    latest = claims.select(F.max(F.struct("ANO", "TRIMESTRE")).alias("q")).scalar()
    filers = claims.filter(F.struct("ANO", "TRIMESTRE") == latest).select("registration").distinct()
    keyed = insurers.select("REGISTRO_OPERADORA", "Razao_Social", "UF",
                            registration_number(F.col("REGISTRO_OPERADORA")).alias("registration"))
    missing = keyed.join(filers, "registration", "left_anti")
    return missing.select("REGISTRO_OPERADORA", "Razao_Social", "UF",
                          latest.getField("ANO").cast("int").alias("ANO"),
                          latest.getField("TRIMESTRE").cast("int").alias("TRIMESTRE"))


def unregistered_filers(ledger: DataFrame, insurers: DataFrame) -> DataFrame:
    """Registrations that file ledger lines but are absent from the registry, with their volume."""
    lines = typed_lines(distinct_lines(latest_versions(ledger.drop("DESCRICAO"))))
    lines = lines.filter(F.col("registration").isNotNull())
    is_claim = (F.col("CD_CONTA_CONTABIL").startswith("411") & F.col("statement_date").isNotNull()
                & (F.col("amount") > 0))
    per_reg = lines.groupBy("registration").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(is_claim, F.col("amount"))).alias("_claims"),
    )
    known = registry_by_number(insurers)
    unknown = per_reg.join(known, "registration", "left_anti")
    return unknown.select("registration", "lines",
                          F.coalesce(F.col("_claims"), F.lit(0)).cast(MONEY).alias("claim_total"))


def _spans(quarterly: DataFrame) -> DataFrame:
    qi = quarter_index(F.col("ANO"), F.col("TRIMESTRE"))
    return quarterly.groupBy("registration").agg(
        F.min(qi).alias("_first"), F.max(qi).alias("_last"), F.count(F.lit(1)).alias("quarters_filed")
    )


def insurer_activity_span(claims: DataFrame) -> DataFrame:
    """First and last quarter with claim lines, quarters filed and quarters skipped between."""
    s = _spans(quarterly_claims_by_insurer(claims))
    return s.select(
        "registration",
        F.floor(F.col("_first") / 4).cast("int").alias("first_ano"), (F.col("_first") % 4 + 1).cast("int").alias("first_trimestre"),
        F.floor(F.col("_last") / 4).cast("int").alias("last_ano"), (F.col("_last") % 4 + 1).cast("int").alias("last_trimestre"),
        "quarters_filed",
        (F.col("_last") - F.col("_first") + 1 - F.col("quarters_filed")).cast("bigint").alias("gaps"),
    )


def missing_quarter_filings(claims: DataFrame) -> DataFrame:
    """Every calendar quarter a registration skipped between its first and last filing."""
    quarterly = quarterly_claims_by_insurer(claims)
    s = _spans(quarterly).filter(F.col("_last") - F.col("_first") > 1)
    between = s.select("registration", F.explode(F.sequence(F.col("_first") + 1, F.col("_last") - 1)).alias("_qi"))
    filed = quarterly.select("registration", quarter_index(F.col("ANO"), F.col("TRIMESTRE")).alias("_qi"))
    gaps = between.join(filed, ["registration", "_qi"], "left_anti")
    return gaps.select("registration", F.floor(F.col("_qi") / 4).cast("int").alias("ANO"),
                       (F.col("_qi") % 4 + 1).cast("int").alias("TRIMESTRE"))


def expense_outliers(claims: DataFrame, threshold: float = 3.0, min_quarters: int = 3) -> DataFrame:
    """Quarters whose total lies ``threshold`` or more sample deviations from the insurer's mean."""
    q = quarterly_claims_by_insurer(claims)
    stats = q.groupBy("registration").agg(
        F.count(F.lit(1)).alias("_n"), F.avg(F.col("total").cast("double")).alias("_mean"),
        F.stddev_samp(F.col("total").cast("double")).alias("_sd"),
    ).filter((F.col("_n") >= min_quarters) & (F.col("_sd") > 0))
    z = (F.col("total").cast("double") - F.col("_mean")) / F.col("_sd")
    return q.join(stats, "registration").select("registration", "ANO", "TRIMESTRE", "total", z.alias("z")).filter(
        F.abs(F.col("z")) >= threshold)


def account_hierarchy_rollup(claims: DataFrame) -> DataFrame:
    """Claim expense per registration and quarter at every level of the account hierarchy.

    Lines are first summed per account code, so only those sums are expanded
    into their prefixes (length 3 up to the code's length).
    """
    per_code = claims.groupBy("registration", "ANO", "TRIMESTRE", "CD_CONTA_CONTABIL").agg(
        F.sum("amount").alias("_t"), F.count(F.lit(1)).alias("_n"))
    code = F.col("CD_CONTA_CONTABIL")
    expanded = per_code.select(
        "registration", "ANO", "TRIMESTRE", "_t", "_n",
        F.explode(F.transform(F.sequence(F.lit(3), F.greatest(F.length(code), F.lit(3))),
                              lambda n: F.substring(code, 1, n))).alias("prefix"),
    )
    return expanded.groupBy("registration", "ANO", "TRIMESTRE", "prefix").agg(
        F.sum("_t").cast(MONEY).alias("total"), F.sum("_n").alias("lines")
    ).select("registration", F.col("ANO").cast("int").alias("ANO"), F.col("TRIMESTRE").cast("int").alias("TRIMESTRE"),
             "prefix", "total", "lines")


def balance_movement(ledger: DataFrame) -> DataFrame:
    """Opening, closing and movement of claim-account balances per registration and quarter.

    No sign filter applies; unreadable balances are ignored.
    """
    lines = typed_lines(distinct_lines(claim_accounts(latest_versions(ledger.drop("DESCRICAO")))))
    lines = lines.filter(F.col("statement_date").isNotNull() & F.col("registration").isNotNull())
    g = lines.groupBy("registration", "ANO", "TRIMESTRE").agg(
        F.sum("opening_amount").cast(MONEY).alias("opening"), F.sum("amount").cast(MONEY).alias("closing"))
    return g.select("registration", F.col("ANO").cast("int").alias("ANO"), F.col("TRIMESTRE").cast("int").alias("TRIMESTRE"),
                    "opening", "closing", (F.col("closing") - F.col("opening")).cast("decimal(29,2)").alias("movement"))


def approx_distinct_filers(claims: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct filing registrations per quarter."""
    return claims.groupBy("ANO", "TRIMESTRE").agg(
        F.approx_count_distinct("registration", rsd).cast("double").alias("filers")
    ).select(F.col("ANO").cast("int").alias("ANO"), F.col("TRIMESTRE").cast("int").alias("TRIMESTRE"), "filers")


def approx_claim_quantiles(claims: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of claim-line amounts per quarter (rank error 1/accuracy)."""
    p = F.percentile_approx(F.col("amount"), [0.5, 0.9, 0.99], accuracy)
    g = claims.groupBy("ANO", "TRIMESTRE").agg(p.alias("_p"))
    return g.select(F.col("ANO").cast("int").alias("ANO"), F.col("TRIMESTRE").cast("int").alias("TRIMESTRE"),
                    *[F.col("_p")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_filers(claims: DataFrame, percent: int = 1) -> DataFrame:
    """All registrations that file more than ``percent`` percent of the claim lines.

    Per-registration counts are combined map-side, so the shuffle carries one
    partial count per registration and task.  Fewer than ``100 / percent``
    registrations can pass, so ranking them is cheap at any size.  Counts are
    exact, well inside the allowed error.
    """
    counts = claims.groupBy("registration").agg(F.count(F.lit(1)).alias("est_lines"))
    total = counts.agg(F.sum("est_lines").alias("_total"))
    top = counts.crossJoin(F.broadcast(total)).filter(F.col("est_lines") * 100 > F.col("_total") * percent)
    w = Window.orderBy(F.col("est_lines").desc(), F.col("registration").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "registration", "est_lines")


def approx_state_median(claims: DataFrame, insurers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact line count and approximate median claim-line amount per state (NULL state kept)."""
    located = claims.join(registry_by_number(insurers, "UF"), "registration", "left")
    return located.groupBy("UF").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(F.col("amount"), 0.5, accuracy).cast("double").alias("median"),
    )


# ----------------------------------------------------------------------------- jobs

def _claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_lines(read_table(spark, data_dir, "ledger_lines"))


def _insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "insurers")


def quarterly_claims_by_insurer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarterly_claims_by_insurer(_claims(spark, data_dir))


def claims_by_state_quarter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_by_state_quarter(_claims(spark, data_dir), _insurers(spark, data_dir))


def claims_by_modality_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_by_modality_year(_claims(spark, data_dir), _insurers(spark, data_dir))


def claims_rollup_state_modality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_rollup_state_modality(_claims(spark, data_dir), _insurers(spark, data_dir))


def top_insurers_per_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_insurers_per_state(_claims(spark, data_dir), _insurers(spark, data_dir))


def claims_quarter_over_quarter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_quarter_over_quarter(_claims(spark, data_dir))


def claims_year_over_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_year_over_year(_claims(spark, data_dir))


def insurer_share_of_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return insurer_share_of_state(_claims(spark, data_dir), _insurers(spark, data_dir))


def claims_running_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_running_total(_claims(spark, data_dir))


def claims_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_concentration(_claims(spark, data_dir))


def insurers_without_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return insurers_without_claims(_claims(spark, data_dir), _insurers(spark, data_dir))


def unregistered_filers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unregistered_filers(read_table(spark, data_dir, "ledger_lines"), _insurers(spark, data_dir))


def insurer_activity_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return insurer_activity_span(_claims(spark, data_dir))


def missing_quarter_filings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_quarter_filings(_claims(spark, data_dir))


def expense_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expense_outliers(_claims(spark, data_dir))


def account_hierarchy_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_hierarchy_rollup(_claims(spark, data_dir))


def balance_movement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_movement(read_table(spark, data_dir, "ledger_lines"))


def approx_distinct_filers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_filers(_claims(spark, data_dir))


def approx_claim_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_claim_quantiles(_claims(spark, data_dir))


def approx_top_filers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_filers(_claims(spark, data_dir))


def approx_state_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_state_median(_claims(spark, data_dir), _insurers(spark, data_dir))


def claims_by_account_year(claims: DataFrame) -> DataFrame:
    """Yearly claim expense per claim account code across all insurers.

    Shows how spending moves between kinds of claim events; parent and child
    codes are reported separately, as filed.
    """
    return claims.groupBy("CD_CONTA_CONTABIL", "ANO").agg(
        F.sum("amount").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("lines"),
        F.count_distinct("registration").alias("insurers"),
    ).select("CD_CONTA_CONTABIL", F.col("ANO").cast("int").alias("ANO"), "total", "lines", "insurers")


def claims_by_account_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_by_account_year(_claims(spark, data_dir))
