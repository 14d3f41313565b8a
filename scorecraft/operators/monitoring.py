"""Source monitoring and cheap dashboards: re-sends, fraud rates, approximate summaries."""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecraft.columns import EVENT_TIME, KEY, MODEL_INPUTS, NUMERIC_INPUTS
from scorecraft.functions import parse_event_time
from scorecraft.operators.preprocess import conform_features
from scorecraft.operators.quantiles import exact_medians
from scorecraft.sources import ingest
from scorecraft.sources.schemas import PAYMENTS_SCHEMA

DEFAULT_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def duplicate_transactions(payments: DataFrame) -> DataFrame:
    """Transactions delivered more than once, their distinct versions and load span.

    A version is the row without ``loaded_at``; NULLs compare equal and NaN equals NaN.
    One ``groupBy`` with partial aggregates; the version set per id holds only the
    distinct contents of that id, which stay few even for an id sent millions of times.
    """
    content = [f.name for f in PAYMENTS_SCHEMA.fields if f.name not in ("TransactionId", "loaded_at")]
    version = F.struct(*[
        F.when(F.isnan(c), F.lit(float("nan"))).otherwise(F.col(c)).alias(c)
        if c in ("Amount", "Value") else F.col(c) for c in content])
    agg = payments.groupBy("TransactionId").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set(version)).cast("long").alias("n_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return agg.where(F.col("n_rows") > 1).select(
        "TransactionId", "n_rows", "n_versions", (F.col("n_versions") > 1).alias("conflicting"),
        "first_loaded_at", "last_loaded_at")


def fraud_rate_by_category(clean: DataFrame) -> DataFrame:
    """Fraud counts, rate over rows with a known flag, and fraud amount per category."""
    fraud = F.col("FraudResult") == 1
    agg = clean.groupBy("ProductCategory").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(fraud).alias("n_fraud"),
        F.count_if(F.col("FraudResult").isNull()).alias("n_unknown"),
        F.coalesce(F.sum(F.when(fraud, F.abs("Amount"))), F.lit(0.0)).alias("fraud_amount"),
    )
    known = F.col("n") - F.col("n_unknown")
    return agg.select(
        "ProductCategory", "n", "n_fraud", "n_unknown",
        F.when(known > 0, F.col("n_fraud") / known).alias("fraud_rate"), "fraud_amount")


def approx_distinct_customers(clean: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Exact transactions and sketched distinct customers per (day, category).

    Small groups are counted almost exactly; with 2**14 registers the standard error of
    large ones is 0.8%. A group's sketch takes a few kilobytes however many customers it has.
    """
    return clean.groupBy(F.to_date(EVENT_TIME).alias("day"), "ProductCategory").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.hll_sketch_estimate(F.hll_sketch_agg(KEY, log2_registers)).alias("n_customers"),
    )


def approx_amount_quantiles(clean: DataFrame, quantiles: Sequence[float] = DEFAULT_QUANTILES,
                            accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles of Amount per category (rank error at most n / accuracy)."""
    qs = [float(q) for q in quantiles]
    agg = clean.groupBy("ProductCategory").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("Amount", qs, accuracy).alias("amounts"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("amounts").alias("amount"))
    return agg.select("ProductCategory", "n", F.inline(pairs)).select(
        "ProductCategory", "q", "n", "amount")


#: Daily spend ignores versions that arrive more than so many days after their event.
LATE_DAYS = 15


def arrived_in_time() -> Column:
    """Whether a raw version counts for daily spend. Without both times it does."""
    late = F.col("loaded_at") > parse_event_time(EVENT_TIME) + F.expr(f"INTERVAL {LATE_DAYS} DAYS")
    return ~F.coalesce(late, F.lit(False))


def daily_customer_spend(payments: DataFrame) -> DataFrame:
    """Batch form of the daily spend table: debit and credit totals per (customer, day).

    Late versions are ignored; of the rest, each transaction's latest-loaded version
    counts if it is valid.
    """
    clean = ingest.clean_payments(payments.where(arrived_in_time()))
    amount = F.col("Amount")
    return clean.groupBy(KEY, F.to_date(EVENT_TIME).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("debit_total"),
        F.coalesce(F.sum(F.when(amount < 0, -amount)), F.lit(0.0)).alias("credit_total"))


def score_stability(training: DataFrame, later: DataFrame) -> DataFrame:
    """Population stability index of ``credit_score`` between two scoring runs, over ten equal bins.

    Half a score is added to every bin, so that empty bins stay finite.
    """
    def counted(scores: DataFrame, name: str) -> DataFrame:
        place = F.least(F.floor((F.col("credit_score") - 300) / 55) + 1, F.lit(10)).cast("int")
        return scores.groupBy(place.alias("bin")).agg(F.count("*").alias(name))

    bins = training.sparkSession.range(1, 11).select(F.col("id").cast("int").alias("bin"), (300 + 55 * (F.col("id") - 1)).cast("int").alias("score_from"))
    table = bins.join(counted(training, "n_training"), "bin", "left").join(counted(later, "n_later"), "bin", "left").fillna(0)
    every = Window.partitionBy(F.lit(0))
    share = lambda n: (F.col(n) + 0.5) / (F.sum(n).over(every) + 5)
    table = table.withColumn("share_training", share("n_training")).withColumn("share_later", share("n_later"))
    part = (F.col("share_later") - F.col("share_training")) * F.ln(F.col("share_later") / F.col("share_training"))
    return table.withColumn("psi_part", part).withColumn("psi", F.sum("psi_part").over(every))


def feature_drift(training: DataFrame, later: DataFrame) -> DataFrame:
    """Mean, median and missing share of every model input in two feature tables, and the changes.

    Means and medians cover the non-null values; text inputs have neither. An input that a
    table lacks takes the neutral value that models see. A table without rows gives nulls.
    Both tables share the passes that the exact medians need.
    """
    tables = {"training": training, "later": later}
    sides = [conform_features(t, keep=()).select(*[F.col(c).alias(f"{c}_{name}") for c in MODEL_INPUTS], F.lit(name).alias("side")) for name, t in tables.items()]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).persist()
    try:
        columns = [f"{c}_{name}" for c in NUMERIC_INPUTS for name in tables]
        medians = dict(zip(columns, exact_medians(both, columns)))
        sums = both.agg(*[F.count_if(F.col("side") == name).alias(name) for name in tables],
                        *[F.count(f"{c}_{name}").alias(f"n_{c}_{name}") for c in MODEL_INPUTS for name in tables],
                        *[F.avg(c).alias(f"mean_{c}") for c in columns]).first().asDict()
    finally:
        both.unpersist()

    def row(feature: str) -> list:
        values = []
        for measure in (lambda c, name: sums.get(f"mean_{c}"), lambda c, name: medians.get(c),
                        lambda c, name: 1 - sums[f"n_{c}"] / sums[name] if sums[name] else None):
            before, after = (measure(f"{feature}_{name}", name) for name in tables)
            # Sums depend on the order of their rows in the last digits; that is no change.
            same = before is not None and after is not None and math.isclose(before, after, rel_tol=1e-12)
            values += [before, after, 0.0 if same else None if before is None or after is None else after - before]
        return [feature, *values]

    names = [f"{m}_{part}" for m in ("mean", "median", "missing") for part in ("training", "later", "change")]
    return training.sparkSession.createDataFrame([row(c) for c in MODEL_INPUTS], f"feature string, {', '.join(f'{n} double' for n in names)}")
