"""Intermediate tables in the cluster's shared folder, and session settings for long texts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from scorecraft.storage import storage_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under ``spark.checkpoint.dir`` that no other run uses."""
    return f"{storage_root(spark)}/scorecraft/llm/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Cuts the lineage: what follows survives the loss of any executor without computing
    ``df`` again, and several readers share one computation.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 256) -> None:
    """Few rows per Arrow batch, so that a batch of very long texts fits a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
