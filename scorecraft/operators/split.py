"""Exact, reproducible stratified train/test split.

The test set holds exactly ``ceil(share * n)`` rows; each label gets
``floor(t * n_l / n)`` and the leftover slots go to the largest fractional parts (tie:
smaller label). Within a label, rows are taken in order of ``md5(seed:key)`` (then key),
which does not depend on partitioning. The rank is computed without a window over a
whole label: rows fall into 4096 hash buckets, bucket sizes (a small table) give each
bucket's offset, and ranks are taken within (label, bucket) groups only.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorecraft.columns import KEY, LABEL

HASH_BUCKETS = 4096


def label_quotas(counts: dict, share: float) -> dict:
    n = sum(counts.values())
    t = math.ceil(Fraction(str(share)) * n)
    base = {lab: (t * c) // n for lab, c in counts.items()}
    left = t - sum(base.values())
    order = sorted(counts, key=lambda lab: (-((t * counts[lab]) % n), lab))
    for lab in order[:left]:
        base[lab] += 1
    return base


def label_rank(df: DataFrame, label: str = LABEL, seed: int = 42, key: str = KEY) -> DataFrame:
    """Adds ``__rank``: 1-based position of the row within its label, by (md5(seed:key), key)."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    keyed = df.withColumn("__h", h).withColumn(
        "__b", F.conv(F.substring("__h", 1, 3), 16, 10).cast("int"))
    sizes = keyed.groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.withColumn(
        "__off", F.sum("__size").over(Window.partitionBy(label).orderBy("__b")) - F.col("__size"))
    ranked = keyed.join(F.broadcast(offsets.select(label, "__b", "__off")), [label, "__b"]).withColumn(
        "__rn", F.row_number().over(Window.partitionBy(label, "__b").orderBy("__h", key)))
    return ranked.withColumn("__rank", F.col("__off") + F.col("__rn")).drop("__h", "__b", "__off", "__rn")


def stratified_split(df: DataFrame, label: str = LABEL, share: float = 0.2, seed: int = 42,
                     key: str = KEY) -> DataFrame:
    """Adds ``is_test`` to ``df`` (one row per key).

    The input is read three times (label counts, bucket sizes, ranks), so it is
    checkpointed first.
    """
    df = df.checkpoint(eager=True)
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = label_quotas(counts, share)
    quota_map = F.create_map(*[F.lit(x) for kv in quotas.items() for x in kv])
    ranked = label_rank(df, label, seed, key)
    return ranked.withColumn("is_test", F.col("__rank") <= quota_map[F.col(label)]).drop("__rank")


def stratified_folds(df: DataFrame, folds: int = 3, label: str = LABEL, seed: int = 42,
                     key: str = KEY) -> DataFrame:
    """Adds ``fold`` in 0..folds-1; each label is dealt round-robin, so folds keep the ratio."""
    ranked = label_rank(df, label, seed, key)
    return ranked.withColumn("fold", ((F.col("__rank") - 1) % folds).cast("int")).drop("__rank")
