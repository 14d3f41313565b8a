"""Exact ranks over tables too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_total_before(df: DataFrame, group: str, by: Sequence[str], amount: str) -> DataFrame:
    """Add ``before``: the total ``amount`` of the rows of the same group that sort earlier.

    ``by`` must order the rows of a group without ties, and nothing in it or ``group`` may be
    null. Rows are range-partitioned; each range is summed on its own and shifted by the
    totals of the ranges before it, so a group with most of the rows still has many tasks.
    """
    ranged = df.repartitionByRange(group, *by).withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    parts = ranged.groupBy(group, "part").agg(F.sum(amount).alias("total"))
    shift = parts.select(group, "part", (F.sum("total").over(Window.partitionBy(group).orderBy("part")) - F.col("total")).alias("shift"))
    inside = Window.partitionBy(group, "part").orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("shift") + F.coalesce(F.sum(amount).over(inside), F.lit(0))
    return ranged.join(shift, [group, "part"]).withColumn("before", before).drop("part", "shift")
