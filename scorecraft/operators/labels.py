"""Proxy risk labels: standardise RFM, cluster into three segments, flag the riskiest.

The data holds no default flag, so the label is manufactured from behaviour. Clustering
uses MLlib's distributed k-means (k-means|| initialisation) with several seeds; the best
fit is then refined with Lloyd steps written as DataFrame aggregates until no customer
changes segment, which makes the result a true local optimum: every customer is nearest
to the mean of its own segment. Only the three centres ever reach the driver.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecraft.columns import KEY, LABEL, RFM_COLUMNS, RISK_WEIGHTS

Z_COLUMNS = [f"{c}_z" for c in RFM_COLUMNS]


def standardize_rfm(rfm: DataFrame, columns: Sequence[str] = RFM_COLUMNS) -> DataFrame:
    """Population z-scores; a constant column is centred and divided by 1."""
    stats = rfm.agg(*[F.avg(c).alias(f"__m_{c}") for c in columns],
                    *[F.stddev_pop(c).alias(f"__s_{c}") for c in columns])
    out = rfm.crossJoin(F.broadcast(stats))
    zs = []
    for c in columns:
        sd = F.col(f"__s_{c}")
        zs.append(((F.col(c) - F.col(f"__m_{c}")) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)).alias(f"{c}_z"))
    return out.select(KEY, *zs)


def risk_score(weights=RISK_WEIGHTS, prefix: str = "mean_") -> Column:
    wr, wf, wm = weights
    return (F.lit(wr) * F.col(f"{prefix}recency") + F.lit(wf) * F.col(f"{prefix}frequency")
            + F.lit(wm) * F.col(f"{prefix}monetary"))


def segment_risk(rfm_with_segment: DataFrame, weights=RISK_WEIGHTS) -> DataFrame:
    """Per segment: size, unscaled mean RFM and the weighted risk score."""
    prof = rfm_with_segment.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("Recency").alias("mean_recency"),
        F.avg("Frequency").alias("mean_frequency"),
        F.avg("Monetary").alias("mean_monetary"),
    )
    return prof.withColumn("risk_score", risk_score(weights)).select(
        F.col("segment").cast("int").alias("segment"), "n_customers", "mean_recency",
        "mean_frequency", "mean_monetary", "risk_score")


def high_risk_flag(rfm_with_segment: DataFrame, weights=RISK_WEIGHTS) -> DataFrame:
    """is_high_risk = 1 for members of the top-scoring segment (tie: lowest segment id)."""
    top = segment_risk(rfm_with_segment, weights).orderBy(
        F.desc("risk_score"), F.asc("segment")).limit(1).select(F.col("segment").alias("__top"))
    out = rfm_with_segment.crossJoin(F.broadcast(top))
    return out.withColumn(LABEL, (F.col("segment") == F.col("__top")).cast("int")).drop("__top")


def _nearest(centres: list[list[float]], cols: Sequence[str]) -> Column:
    dists = [sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, centre)) for centre in centres]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        better = dists[j] < best_d
        best = F.when(better, F.lit(j)).otherwise(best)
        best_d = F.when(better, dists[j]).otherwise(best_d)
    return best


def _lloyd(points: DataFrame, centres: list[list[float]], cols: Sequence[str],
           max_steps: int = 1000) -> tuple[list[list[float]], float]:
    """Lloyd steps until the centres stay where they are; returns centres and total cost.

    Raises an error if they have not settled after ``max_steps``.
    """
    k = len(centres)
    for _ in range(max_steps):
        assigned = points.withColumn("__seg", _nearest(centres, cols))
        stats = assigned.groupBy("__seg").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        new = [list(centres[j]) for j in range(k)]
        for r in stats:
            new[r["__seg"]] = [r[c] for c in cols]
        moved = max(abs(a - b) for old, cen in zip(centres, new) for a, b in zip(old, cen))
        centres = new
        if moved <= 1e-9:
            break
    else:
        raise RuntimeError(f"customer segments have not settled after {max_steps} steps")
    cost_expr = F.least(*[sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, cen))
                          for cen in centres]) if k > 1 else F.lit(0.0)
    cost = points.agg(F.sum(cost_expr)).first()[0]
    return centres, cost


def kmeans_segments(z: DataFrame, k: int = 3, seeds: Sequence[int] = tuple(range(42, 47)),
                    cols: Sequence[str] = Z_COLUMNS, partitions: int | None = None) -> DataFrame:
    """(key, segment) of the lowest-cost k-means local optimum over several seeds.

    Points are hash-partitioned by key into a fixed number of partitions and cached, so
    the seeded initialisation does not depend on how the input happened to be split.
    """
    spark = z.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    points = (z.repartition(n_parts, KEY).sortWithinPartitions(KEY)
              .withColumn("features", array_to_vector(F.array(*[F.col(c) for c in cols])))
              .persist())
    try:
        n = points.count()
        if n < k:
            raise ValueError(f"k-means needs at least {k} customers, got {n}")
        best = None
        for seed in seeds:
            model = KMeans(k=k, seed=seed, maxIter=300, tol=1e-9, featuresCol="features",
                           predictionCol="__seg").fit(points)
            centres = [list(map(float, c)) for c in model.clusterCenters()]
            if len(centres) < k:
                continue
            cost = model.summary.trainingCost
            if best is None or cost < best[0]:
                best = (cost, centres)
        if best is None:
            raise ValueError("k-means found fewer distinct points than segments")
        centres, _ = _lloyd(points.select(KEY, *cols), best[1], cols)
        out = points.select(KEY, _nearest(centres, cols).alias("segment"))
        sizes = {r["segment"]: r["count"] for r in out.groupBy("segment").count().collect()}
        if len(sizes) < k:
            raise ValueError("k-means left a segment empty")
        return out.checkpoint(eager=True)
    finally:
        points.unpersist()


def rfm_segments(rfm: DataFrame, k: int = 3, seeds: Sequence[int] = tuple(range(42, 47)),
                 weights=RISK_WEIGHTS) -> DataFrame:
    """Three behaviour segments numbered by falling risk score (0 is the riskiest)."""
    seg = kmeans_segments(standardize_rfm(rfm), k=k, seeds=seeds)
    with_rfm = rfm.join(seg, KEY)
    order = segment_risk(with_rfm, weights).orderBy(F.desc("risk_score"), F.asc("segment")).collect()
    renumber = {r["segment"]: i for i, r in enumerate(order)}
    mapping = F.create_map(*[F.lit(x) for kv in renumber.items() for x in kv])
    return seg.select(KEY, mapping[F.col("segment")].cast("int").alias("segment"))


def proxy_risk_labels(rfm: DataFrame, segments: DataFrame, weights=RISK_WEIGHTS) -> DataFrame:
    """RFM plus is_high_risk for members of the riskiest segment; the segment id is dropped."""
    flagged = high_risk_flag(rfm.join(segments, KEY), weights)
    return flagged.select(KEY, *RFM_COLUMNS, LABEL)


def label_distribution(labelled: DataFrame, label: str = LABEL) -> DataFrame:
    total = labelled.agg(F.count(F.lit(1)).alias("__total"))
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.crossJoin(F.broadcast(total)).select(
        F.col(label).cast("int").alias(label), "n", (F.col("n") / F.col("__total")).alias("share"))
