"""Insurer registry: tax-id audits, quality report, dimension state and history.

The registry is small next to the ledgers, but every job here is still a
distributed aggregation or join, so it scales with the number of
registrations and releases rather than with a single machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.functions.amounts import plain_amount
from claimsight.functions.names import name_key
from claimsight.functions.registration import registration_number
from claimsight.operators.components import connected_components
from claimsight.operators.dimension import merge_dimension, read_dimension
from claimsight.session import fresh_dir
from claimsight.sources.tables import read_table

DIMENSION_COLUMNS = ["REGISTRO_OPERADORA", "CNPJ", "Razao_Social", "Modalidade", "UF", "Data_Registro_ANS",
                     "situacao", "last_release"]
# The greatest of these decides which row of a registration is its state.
DIMENSION_ORDER = ["last_release", "UF", "Razao_Social", "CNPJ"]
STATE_COLUMNS = ["CNPJ", "Razao_Social", "Modalidade", "UF", "Data_Registro_ANS", "situacao"]


def shared_tax_id_registrations(insurers: DataFrame) -> DataFrame:
    """Tax ids held by two or more registrations, with those registrations and names."""
    return insurers.filter(F.col("CNPJ").isNotNull()).groupBy("CNPJ").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.sort_array(F.collect_list("REGISTRO_OPERADORA")).alias("registration_list"),
        F.sort_array(F.collect_set("Razao_Social")).alias("names"),
    ).filter(F.col("registrations") >= 2)


def namesake_insurers(insurers: DataFrame) -> DataFrame:
    """Legal names carried by two or more distinct tax ids."""
    return insurers.filter(F.col("Razao_Social").isNotNull()).groupBy("Razao_Social").agg(
        F.sort_array(F.collect_set("CNPJ")).alias("cnpjs"),
        F.sort_array(F.collect_set("UF")).alias("states"),
    ).filter(F.size("cnpjs") >= 2)


def registry_quality_report(insurers: DataFrame) -> DataFrame:
    """Nulls, blanks, padded values, distinct values and longest value per registry column."""
    columns = insurers.columns
    long_form = insurers.select([F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value")
    v = F.col("value")
    return long_form.groupBy("column_name").agg(
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v.rlike(r"^\s*$")).alias("blanks"),
        F.count_if(v.rlike(r"^\s|\s$")).alias("padded"),
        F.count_distinct(v).alias("distinct_values"),
        F.max(F.length(v)).cast("int").alias("max_length"),
    )


def latest_states(releases: DataFrame) -> DataFrame:
    """One row per registration: its row of the latest release.

    Within one release, several rows of a registration resolve to the one
    with the greatest UF, then name, then tax id (NULL lowest).  A single
    hash aggregation with map-side partial maxima, so a registration with
    many releases never lands in one task as a whole.
    """
    order = F.struct("release_date", "UF", "Razao_Social", "CNPJ", "Modalidade", "Data_Registro_ANS", "situacao")
    best = releases.groupBy("REGISTRO_OPERADORA").agg(F.max(order).alias("_s"))
    return best.select(
        "REGISTRO_OPERADORA",
        *[F.col(f"_s.{c}").alias(c) for c in STATE_COLUMNS],
        F.col("_s.release_date").alias("last_release"),
    )


def insurer_dimension_history(releases: DataFrame) -> DataFrame:
    """Validity-dated versions of each registration's registry state."""
    order = F.struct("UF", "Razao_Social", "CNPJ", "Modalidade", "Data_Registro_ANS", "situacao")
    per_release = releases.groupBy("REGISTRO_OPERADORA", "release_date").agg(F.max(order).alias("_s"))
    state = F.struct(*[F.col(f"_s.{c}") for c in STATE_COLUMNS])
    w = Window.partitionBy("REGISTRO_OPERADORA").orderBy("release_date")
    marked = per_release.withColumn("_new", F.coalesce(~F.lag(state).over(w).eqNullSafe(state), F.lit(True)))
    starts = marked.filter("_new")
    valid_to = F.lead("release_date").over(w)
    return starts.select(
        "REGISTRO_OPERADORA", F.col("release_date").alias("valid_from"), valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"), *[F.col(f"_s.{c}").alias(c) for c in STATE_COLUMNS],
    )


def registry_release_diff(insurers: DataFrame, releases: DataFrame) -> DataFrame:
    """Registrations added, missing or changed between the registry file and the release feed."""
    compared = ["CNPJ", "Razao_Social", "Modalidade", "UF"]
    current = insurers.select("REGISTRO_OPERADORA", *[F.col(c).alias(f"cur_{c}") for c in compared],
                              F.lit(True).alias("_in_cur"))
    feed = latest_states(releases).select("REGISTRO_OPERADORA", *[F.col(c).alias(f"feed_{c}") for c in compared],
                                          F.lit(True).alias("_in_feed"))
    both = current.join(feed, "REGISTRO_OPERADORA", "full_outer")
    changes = F.filter(
        F.array(*[F.when(~F.col(f"cur_{c}").eqNullSafe(F.col(f"feed_{c}")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    status = (F.when(F.col("_in_feed").isNull(), F.lit("added"))
              .when(F.col("_in_cur").isNull(), F.lit("missing"))
              .when(F.size(changes) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    out = both.select("REGISTRO_OPERADORA", status.alias("status"),
                      F.when(status == "changed", changes).otherwise(empty).alias("changed_columns"))
    return out.filter(F.col("status").isNotNull())


# ----------------------------------------------------------------------------- jobs


def shared_tax_id_registrations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_tax_id_registrations(read_table(spark, data_dir, "insurers"))


def namesake_insurers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return namesake_insurers(read_table(spark, data_dir, "insurers"))


def registry_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_quality_report(read_table(spark, data_dir, "insurers"))


def insurer_dimension_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return insurer_dimension_history(read_table(spark, data_dir, "registry_releases"))


def registry_release_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_release_diff(read_table(spark, data_dir, "insurers"),
                                 read_table(spark, data_dir, "registry_releases"))


def insurer_entity_resolution(insurers: DataFrame) -> DataFrame:
    """Group registrations of one company, linked through a shared tax id or legal name.

    Tax ids are compared with ``.``, ``-`` and ``/`` removed and zero-padded
    to 14 characters; names trimmed and upper-cased.  ``entity`` is the
    smallest registration number (as an integer) of the component and
    ``size`` its number of registrations.
    """
    stripped = F.translate(F.col("CNPJ"), "./-", "")
    tax_key = F.when(F.length(stripped) < 14, F.lpad(stripped, 14, "0")).otherwise(stripped)
    name_key = F.upper(F.trim(F.col("Razao_Social")))
    nodes = insurers.select(
        F.col("REGISTRO_OPERADORA").alias("node"),
        F.concat(F.lit("c:"), tax_key).alias("tax_key"),
        F.concat(F.lit("n:"), name_key).alias("name_key"),
        F.struct(F.coalesce(registration_number(F.col("REGISTRO_OPERADORA")), F.lit(2**63 - 1)).alias("n"),
                 F.col("REGISTRO_OPERADORA").alias("t")).alias("label"),
    )
    memberships = nodes.select("node", F.explode(F.array("tax_key", "name_key")).alias("key")).filter(
        F.col("key").isNotNull())
    comps = connected_components(memberships, nodes.select("node", "label"))
    sizes = comps.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    entity = F.when(F.col("label.n") != F.lit(2**63 - 1), F.col("label.n"))
    return comps.join(sizes, "label").select(F.col("node").alias("REGISTRO_OPERADORA"),
                                             entity.cast("bigint").alias("entity"), "size")


def upsert_insurer_dimension(spark: SparkSession, releases: DataFrame, path: str) -> DataFrame:
    """Merge registry releases into the insurer dimension stored at ``path``.

    The newest release of each registration wins (see :func:`latest_states`);
    only registrations whose state changes are written.
    """
    merge_dimension(spark, path, latest_states(releases), "REGISTRO_OPERADORA", DIMENSION_ORDER)
    return read_dimension(spark, path, "REGISTRO_OPERADORA", DIMENSION_ORDER).select(*DIMENSION_COLUMNS)


def insurer_entity_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return insurer_entity_resolution(read_table(spark, data_dir, "insurers"))


def upsert_insurer_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the release feed into a new stored dimension, the newest release on top of all earlier ones."""
    releases, path = read_table(spark, data_dir, "registry_releases"), fresh_dir(spark, "insurer_dimension")
    newest = F.lit(releases.agg(F.max("release_date")).first()[0])
    upsert_insurer_dimension(spark, releases.filter(~F.col("release_date").eqNullSafe(newest)), path)
    return upsert_insurer_dimension(spark, releases.filter(F.col("release_date").eqNullSafe(newest)), path)


def registry_changes_by_release(releases: DataFrame) -> DataFrame:
    """Per registry release: registrations first listed, cancelled, renamed and moved to another state.

    Built on the validity-dated history: a version starting at a release is
    compared with the version before it of the same registration.
    """
    history = insurer_dimension_history(releases)
    w = Window.partitionBy("REGISTRO_OPERADORA").orderBy("valid_from")
    prev = {c: F.lag(c).over(w) for c in ("situacao", "Razao_Social", "UF", "valid_from")}
    marked = history.select(
        F.col("valid_from").alias("release_date"),
        prev["valid_from"].isNull().alias("_new"),
        (prev["valid_from"].isNotNull() & (F.col("situacao") == "CANCELADA")
         & ~F.coalesce(prev["situacao"] == "CANCELADA", F.lit(False))).alias("_cancelled"),
        (prev["valid_from"].isNotNull() & ~prev["Razao_Social"].eqNullSafe(F.col("Razao_Social"))).alias("_renamed"),
        (prev["valid_from"].isNotNull() & ~prev["UF"].eqNullSafe(F.col("UF"))).alias("_moved"),
    )
    return marked.groupBy("release_date").agg(
        F.count_if("_new").alias("added"), F.count_if("_cancelled").alias("cancelled"),
        F.count_if("_renamed").alias("renamed"), F.count_if("_moved").alias("moved_state"),
    )


def registry_changes_by_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_changes_by_release(read_table(spark, data_dir, "registry_releases"))
