"""The four candidate classifiers, fitted with MLlib but for the forest.

Settings follow the usual library defaults of the original candidates and are set
explicitly (MLlib's own defaults differ):

- logistic_regression: L2 penalty with C = 1, i.e. ``regParam = 1 / n_train`` on MLlib's
  mean log-loss, no standardisation, free intercept, up to 1000 iterations;
- random_forest: 100 bootstrapped Gini trees, sqrt(features) per split, no depth limit. MLlib
  caps depth and keeps every node on the driver; ``forest`` does neither;
- gradient_boosting: 100 rounds of depth-3 regression trees, learning rate 0.1, log loss;
- boosted_trees_deep: 100 rounds, depth 6, learning rate 0.3, 256 bins. MLlib boosting
  is first-order (gradient) boosting, a stand-in for second-order (Newton) boosting.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.columns import KEY, LABEL
from scorecraft.operators.forest import ForestClassifier

CANDIDATES = ["logistic_regression", "random_forest", "gradient_boosting", "boosted_trees_deep"]


def candidate(name: str, n_train: int, seed: int = 42, features: str = "features",
              label: str = "label", row_id: str = "id"):
    common = dict(featuresCol=features, labelCol=label)
    if name == "logistic_regression":
        return LogisticRegression(regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
                                  standardization=False, fitIntercept=True, maxIter=1000,
                                  tol=1e-10, **common)
    if name == "random_forest":
        return ForestClassifier(numTrees=100, seed=seed, idCol=row_id, **common)
    if name == "gradient_boosting":
        return GBTClassifier(maxIter=100, stepSize=0.1, maxDepth=3, lossType="logistic",
                             seed=seed, **common)
    if name == "boosted_trees_deep":
        return GBTClassifier(maxIter=100, stepSize=0.3, maxDepth=6, maxBins=256,
                             lossType="logistic", seed=seed, **common)
    raise ValueError(f"unknown candidate: {name}")


def candidate_params(est) -> dict[str, str]:
    """The settings a candidate was fitted with, as text."""
    return {p.name: str(v) for p, v in est.extractParamMap().items()
            if p.name not in ("featuresCol", "labelCol", "predictionCol", "probabilityCol",
                              "rawPredictionCol", "weightCol", "leafCol")}


def with_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def predict(model, df: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """(key, probability of class 1, prediction = probability > 0.5) per row."""
    scored = model.transform(df)
    p = vector_to_array("probability")[1]
    return scored.select(key, p.alias("probability"), (p > 0.5).cast("int").alias("prediction"),
                         *[c for c in (label,) if c in df.columns])


def rank_coefficients(spark, names, coefficients) -> DataFrame:
    """One row per input: coefficient, direction, rank by |coefficient| (tie: name)."""
    rows = [(n, float(c)) for n, c in zip(names, coefficients)]
    order = sorted(rows, key=lambda r: (-abs(r[1]), r[0]))
    ranked = [(n, c, "raises" if c > 0 else "lowers" if c < 0 else "none", i + 1)
              for i, (n, c) in enumerate(order)]
    return spark.createDataFrame(ranked, "feature string, coefficient double, direction string, rank int")


__all__ = ["CANDIDATES", "LogisticRegressionModel", "candidate", "candidate_params", "predict",
           "rank_coefficients", "with_label"]
