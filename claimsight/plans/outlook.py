"""Forward-looking and screening views of insurer filings.

quarterly_claims_forecast
    Next-quarter claim expense per registration: a mean of its log totals in which every quarter further back weighs a
    tenth less.  Claim expense jumps by large factors, which a trend or a plain mean would carry on; log totals do not.
claims_forecast_backtest
    The same rule applied to past quarters, knowing only what came before.
filing_anomaly_scores
    How unusual each insurer-quarter filing is: against the insurer's own quarters, against insurers of the same kind in
    that quarter, and by its mix of claim accounts.

Histories of every length follow the same rules.  A spread is computed as if one more quarter had shown the average spread of
all insurers, so a short history neither looks certain nor has to be left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.functions.dates import quarter_index
from claimsight.operators.ledger import claim_lines, registry_by_number
from claimsight.plans.claims import MONEY, quarterly_claims_by_insurer
from claimsight.sources.tables import read_table

#: Weight of a quarter against the one after it.
MEMORY = 0.9
#: Quarters that a backtest repeats.
TESTED_QUARTERS = 8
#: A shift of this share of expense between accounts weighs like one standard deviation.
MIX_SCALE = 0.25


def _history(totals: DataFrame) -> DataFrame:
    """Quarterly totals with ``quarter``, a running number, and ``filed``, what later forecasts need to know of a row."""
    quarter = quarter_index(F.col("ANO"), F.col("TRIMESTRE"))
    return totals.withColumn("quarter", quarter).withColumn(
        "filed", F.struct("quarter", F.log1p(F.col("total").cast("double")).alias("size")))


def _weighted(filed: Column, value) -> tuple[Column, Column]:
    """Weighted sum of ``value`` over the filed quarters, and the sum of weights; the latest weighs 1."""
    last = F.array_max(F.transform(filed, lambda f: f["quarter"]))
    zero = F.lit(0.0)
    weight = lambda f: F.pow(F.lit(MEMORY), last - f["quarter"])
    return (F.aggregate(filed, zero, lambda total, f: total + weight(f) * value(f)),
            F.aggregate(filed, zero, lambda total, f: total + weight(f)))


def _expected_size(filed: Column) -> Column:
    total, weights = _weighted(filed, lambda f: f["size"])
    return total / weights


def quarterly_claims_forecast(claims: DataFrame) -> DataFrame:
    """Forecast each registration's claim expense for the quarter after its last filing.

    ``low`` and ``high`` are one standard deviation of the log totals away.
    """
    known = _history(quarterly_claims_by_insurer(claims)).groupBy("registration").agg(
        F.count(F.lit(1)).alias("quarters"), (F.max("quarter") + 1).alias("next"),
        F.max_by("total", "quarter").alias("last_total"), F.collect_list("filed").alias("filed")).withColumn(
        "size", _expected_size(F.col("filed")))
    squares, weights = _weighted(F.col("filed"), lambda f: F.pow(f["size"] - F.col("size"), 2))
    known = known.withColumns({"squares": squares, "weights": weights})
    usual = known.agg((F.sum("squares") / F.sum("weights")).alias("usual"))
    spread = F.sqrt((F.col("squares") + F.col("usual")) / (F.col("weights") + 1))
    return known.join(F.broadcast(usual)).select(
        "registration", F.floor(F.col("next") / 4).cast("int").alias("ANO"),
        (F.col("next") % 4 + 1).cast("int").alias("TRIMESTRE"), "quarters", "last_total",
        *[F.round(F.expm1(size), 2).cast(MONEY).alias(name) for name, size in (
            ("forecast", F.col("size")), ("low", F.greatest(F.col("size") - spread, F.lit(0.0))),
            ("high", F.col("size") + spread))])


def claims_forecast_backtest(claims: DataFrame) -> DataFrame:
    """Forecasts for the last quarters from what was known before each, beside the totals and those of one year earlier."""
    rows = _history(quarterly_claims_by_insurer(claims))
    line = Window.partitionBy("registration").orderBy("quarter")
    before = line.rangeBetween(Window.unboundedPreceding, -1)
    latest = rows.agg((F.max("quarter") - TESTED_QUARTERS).alias("untested"))
    tested = rows.withColumns({"known": F.collect_list("filed").over(before),
                               "naive": F.max("total").over(line.rangeBetween(-4, -4))})
    return tested.join(F.broadcast(latest)).filter("quarter > untested and naive is not null").select(
        "registration", "ANO", "TRIMESTRE", F.col("total").alias("actual"), "naive",
        F.expm1(_expected_size(F.col("known"))).alias("forecast"))


def _deviation(value: Column, mean: Column, squares: Column, count: Column, usual: Column) -> Column:
    """Distance from the mean in standard deviations; 0 where nothing ever varied."""
    spread = F.sqrt((squares + usual) / (count + 1))
    return F.when(spread > 0, (value - mean) / spread).otherwise(0.0)


def filing_anomaly_scores(claims: DataFrame, insurers: DataFrame) -> DataFrame:
    """Score every insurer-quarter filing for unusual size and unusual account mix.

    ``amount_z`` compares its log total with the insurer's own quarters, ``peer_z`` with insurers of the same kind in the
    same quarter (those missing in the registry form a kind).  ``mix_distance``, from 0 to 1, is the share of expense that
    would have to move between accounts to give the insurer's overall mix.
    """
    whole, quarter = Window.partitionBy("registration"), Window.partitionBy("registration", "ANO", "TRIMESTRE")
    account = Window.partitionBy("registration", "CD_CONTA_CONTABIL")
    shares = claims.groupBy("registration", "ANO", "TRIMESTRE", "CD_CONTA_CONTABIL").agg(
        F.sum("amount").cast("double").alias("spent")).withColumns({
            "now": F.col("spent") / F.sum("spent").over(quarter),
            "always": F.sum("spent").over(account) / F.sum("spent").over(whole)})
    # Accounts that the filing lacks add their whole overall share.
    mix = (F.sum(F.abs(F.col("now") - F.col("always"))) + 1 - F.sum("always")) / 2
    filings = shares.groupBy("registration", "ANO", "TRIMESTRE").agg(
        F.sum("spent").alias("total"), F.count(F.lit(1)).alias("accounts"),
        F.greatest(F.least(mix, F.lit(1.0)), F.lit(0.0)).alias("mix_distance")).withColumn("size", F.log1p("total"))

    kinds = registry_by_number(insurers, "Modalidade").groupBy("registration").agg(F.min("Modalidade").alias("kind"))
    filings = filings.join(kinds, "registration", "left").withColumn("kind", F.coalesce("kind", F.lit("")))
    own = filings.withColumns({"own_mean": F.avg("size").over(whole), "own_count": F.count("size").over(whole),
                               "own_squares": F.var_pop("size").over(whole) * F.count("size").over(whole)})
    peers = filings.groupBy("kind", "ANO", "TRIMESTRE").agg(
        F.avg("size").alias("peer_mean"), F.count("size").alias("peer_count"),
        (F.var_pop("size") * F.count("size")).alias("peer_squares"))
    usual = own.agg(F.avg(F.col("own_squares") / F.col("own_count")).alias("own_usual"), F.var_pop("size").alias("peer_usual"))
    z = {name: _deviation(F.col("size"), *[F.col(f"{side}_{part}") for part in ("mean", "squares", "count", "usual")])
         for name, side in (("amount_z", "own"), ("peer_z", "peer"))}
    return own.join(peers, ["kind", "ANO", "TRIMESTRE"]).join(F.broadcast(usual)).withColumns(z).select(
        "registration", F.col("ANO").cast("int").alias("ANO"), F.col("TRIMESTRE").cast("int").alias("TRIMESTRE"),
        F.round("total", 2).cast(MONEY).alias("total"), "accounts", "amount_z", "peer_z", "mix_distance",
        (F.abs("amount_z") + F.abs("peer_z") + F.col("mix_distance") / MIX_SCALE).alias("score"))


def quarterly_claims_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarterly_claims_forecast(claim_lines(read_table(spark, data_dir, "ledger_lines")))


def claims_forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_forecast_backtest(claim_lines(read_table(spark, data_dir, "ledger_lines")))


def filing_anomaly_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filing_anomaly_scores(claim_lines(read_table(spark, data_dir, "ledger_lines")),
                                 read_table(spark, data_dir, "insurers"))
