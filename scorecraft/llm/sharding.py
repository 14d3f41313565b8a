"""Randomly ordered shards of equal row counts, by an external shuffle in two passes.

The first pass scatters the rows over buckets that fit in memory, by a seeded hash. The
second pass shuffles each bucket (Fisher-Yates, which is how Spark's ``shuffle`` permutes
an array) and writes it. The buckets laid end to end are one random order of all rows,
and every shard is a stretch of it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorecraft.llm.staging import new_folder, staged


def write_shards(docs: DataFrame, path: str, shards: int, bucket_bytes: int = 24 << 20, seed: int = 11) -> DataFrame:
    """Write ``docs`` to ``path`` in ``shards`` folders shard=0, 1, ... and return the table written.

    Shard sizes differ by one row at most. Returned columns: ``row`` (a struct of all
    columns of ``docs``), ``slot`` (position within the shard, from 0 without gaps) and
    ``shard``. Needs doc_id and text. Null ids and texts are dealt like any others;
    rows that repeat another whole row share its bucket. With fewer rows than shards,
    some shards stay empty. Column names of ``docs`` cannot clash with these, as they stay
    within ``row``.

    The permutation depends on the seed and the rows alone. Buckets hold about
    ``bucket_bytes`` of text each, or one longer text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)) + 16
    total = rows.agg(F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).first().bytes
    buckets = max(1, math.ceil(total / bucket_bytes))
    scatter = F.xxhash64(F.lit(seed), "row.doc_id", "row.text")
    dealt = rows.withColumn("ticket", scatter).withColumn("bucket", F.pmod("ticket", F.lit(buckets)).cast("int"))

    counts = staged(dealt.groupBy("bucket").agg(F.count("*").alias("n")), "bucket-sizes")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    n = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first().n

    shuffled = (dealt.repartitionById(buckets, "bucket").sortWithinPartitions("bucket", "ticket")
                .groupBy("bucket").agg(F.collect_list("row").alias("rows"))
                .join(offsets, "bucket")
                .select("offset", F.posexplode(F.shuffle("rows", seed)).alias("pos", "row"))
                .withColumn("place", F.col("offset") + F.col("pos")))
    shard = F.expr(f"(place * {shards}) div {max(n, 1)}")
    first = F.expr(f"(shard * {n} + {shards - 1}) div {shards}")
    (shuffled.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("place") - first)
     .select("row", "slot", "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
    schema = shuffled.select("row", F.lit(0).cast("long").alias("slot"), F.lit(0).alias("shard")).schema
    return spark.read.schema(schema).parquet(path)


def sharded(docs: DataFrame, shards: int) -> DataFrame:
    """``write_shards`` into a new folder of the cluster's shared space."""
    return write_shards(docs, new_folder(docs.sparkSession, "shards"), shards)
