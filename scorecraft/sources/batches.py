"""Tables that a stream appends to: one Parquet folder for each micro-batch.

A batch that runs again after a stop replaces its own folder and nothing else. As long as
what it writes depends only on the batch and on earlier batches, the table is the same
whether the stream was stopped or not.

Tables of one stream lie together in a generation. Its folder is named after the last batch
that was summed up when it was written; that batch's folder holds the sum, and later batches
stand beside it. A generation counts once its marker is there, which is written last. Older
generations are not read any more and may be deleted at any time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft import storage


class BatchTable:
    """With ``by``, rows lie in ``buckets`` folders by the hash of that column.

    Such rows are written with their ``bucket``, and those of a bucket should come together.
    """

    def __init__(self, spark: SparkSession, path: str, by: str | None = None, buckets: int = 64):
        self.spark, self.path, self.by, self.buckets = spark, path, by, buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.by), F.lit(self.buckets)).cast("int")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        writer = rows.write.mode("overwrite")
        (writer if self.by is None else writer.partitionBy("bucket")).parquet(f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """The rows of all batches, with the id of their ``batch``."""
        return self.spark.read.parquet(self.path)

    def beside(self, batch_id: int) -> DataFrame:
        """The rows of the buckets that a batch touches. No other bucket is read."""
        rows = self.read()
        touched = rows.where(F.col("batch") == batch_id).select("bucket").distinct().collect()
        return rows.where(F.col("bucket").isin([r.bucket for r in touched]))


def latest_generation(spark: SparkSession, root: str) -> int:
    """The last batch that is summed up under ``root``; -1 if none is."""
    found = [int(name.removeprefix("through=")) for name in storage.folders(spark, root) if name.startswith("through=")]
    return max((g for g in found if storage.finished(spark, f"{root}/through={g}/ready")), default=-1)


def publish_generation(spark: SparkSession, root: str, generation: int, tables: Sequence[str]) -> None:
    """Make readers use a generation; call this when all of its tables are written."""
    spark.createDataFrame([(t,) for t in tables], "table string").coalesce(1).write.mode("overwrite").parquet(f"{root}/through={generation}/ready")
