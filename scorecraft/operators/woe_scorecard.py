"""A points table from logistic regression on weight of evidence, readable by loan officers and regulators.

Every model input is cut into value ranges (``loans.weight_of_evidence``) and stands for the
weight of evidence of its range. The model has one weight per input, so the points of a
customer are the sum over 16 rows of a short table. The table alone scores customers.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from scorecraft.columns import MODEL_INPUTS, NUMERIC_INPUTS
from scorecraft.operators.loans import weight_of_evidence
from scorecraft.operators.metrics import roc_auc_value
from scorecraft.operators.split import stratified_split

SCORECARD = ("feature string, bin int, min_value double, max_value double, text_value string, "
             "woe double, coefficient double, points double, base_points double")


def bin_values(bins: list[Row], value: str) -> list[Column]:
    """For every model input, the ``value`` of its bin (a column of ``bins``), in the inputs' order.

    A number between two ranges falls into the upper one, and one beyond all into the last.
    Nulls and texts that no bin knows count as 0.
    """
    columns = []
    for feature in MODEL_INPUTS:
        own = sorted((b for b in bins if b.feature == feature), key=lambda b: b.bin)
        known = [b for b in own if b.bin > 0]
        missing = sum(b[value] for b in own if b.bin == 0)
        if feature in NUMERIC_INPUTS:
            x = F.round(F.col(feature).cast("double"), 6)
            cases = [F.when(x <= b.max_value, F.lit(b[value])) for b in known[:-1]] + [F.when(x.isNotNull(), F.lit(b[value])) for b in known[-1:]]
        else:
            cases = [F.when(F.col(feature) == b.text_value, F.lit(b[value])) for b in known]
        columns.append(F.coalesce(*cases, F.when(F.col(feature).isNull(), F.lit(float(missing))), F.lit(0.0)).alias(feature))
    return columns


def fit_scorecard(table: DataFrame, label: str = "defaulted") -> DataFrame:
    """The points table: a row per input and value range.

    Minimises half the squared weights plus the log-loss of all rows, with a free intercept.
    A customer's default probability is ``1 / (1 + exp(base_points + their points))``, so more
    points mean less risk. If all rows have the same label, there is nothing to learn and
    weights of evidence, coefficients and points are null.
    """
    spark = table.sparkSession
    table = table.checkpoint(eager=True)
    # A few ranges for each of the 16 inputs, however many loans there are.
    bins = weight_of_evidence(table).collect()
    counts = table.agg(F.count("*").alias("n"), F.sum(label).alias("bad")).first()
    if counts.bad in (None, 0, counts.n):
        return spark.createDataFrame([(b.feature, b.bin, b.min_value, b.max_value, b.text_value, None, None, None, None) for b in bins], SCORECARD)
    rows = table.select(array_to_vector(F.array(*bin_values(bins, "woe"))).alias("features"), F.col(label).cast("double").alias("label")).persist()
    try:
        model = LogisticRegression(regParam=1 / counts.n, standardization=False, maxIter=1000, tol=1e-12).fit(rows)
    finally:
        rows.unpersist()
    weights = dict(zip(MODEL_INPUTS, map(float, model.coefficients)))
    return spark.createDataFrame([(b.feature, b.bin, b.min_value, b.max_value, b.text_value, b.woe, weights[b.feature], -weights[b.feature] * b.woe, -float(model.intercept))
                                  for b in bins], SCORECARD)


def score_with_points(table: DataFrame, scorecard: DataFrame) -> DataFrame:
    """``table`` with ``points`` (higher is better) and ``probability`` of default, from the points table alone."""
    bins = scorecard.collect()
    total = sum(bin_values(bins, "points"), F.lit(bins[0].base_points))
    return table.withColumn("points", total).withColumn("probability", 1 / (1 + F.exp("points")))


def held_out_auc(table: DataFrame, label: str = "defaulted") -> float | None:
    """ROC AUC on a fifth of the loans, from a scorecard whose ranges and weights never saw them. Null for one label."""
    split = stratified_split(table, label, key="LoanId").checkpoint(eager=True)
    scorecard = fit_scorecard(split.where("not is_test").drop("is_test"), label)
    if scorecard.where("points is not null").isEmpty():
        return None
    return roc_auc_value(score_with_points(split.where("is_test"), scorecard), label)
