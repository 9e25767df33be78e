"""Streaming registry releases into the insurer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsight.operators.dimension import merge_dimension, read_dimension
from claimsight.plans.registry import DIMENSION_COLUMNS, DIMENSION_ORDER, latest_states

RELEASE_SCHEMA = ("release_date date, REGISTRO_OPERADORA string, CNPJ string, Razao_Social string, "
                  "Modalidade string, UF string, Data_Registro_ANS string, situacao string")


def read_release_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RELEASE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def stream_registry_merge(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Merge every micro-batch of releases into the stored dimension (newest release wins).

    The merge keeps the greatest (release, state) per registration, so a
    replayed batch leaves the dimension unchanged.
    """
    dimension = f"{work_dir}/dimension"

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        merge_dimension(spark, dimension, latest_states(batch), "REGISTRO_OPERADORA", DIMENSION_ORDER)

    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_dimension(spark, dimension, "REGISTRO_OPERADORA", DIMENSION_ORDER).select(*DIMENSION_COLUMNS)
