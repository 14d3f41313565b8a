"""Classification metrics for the positive class and exact ROC AUC."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.columns import KEY, LABEL
from scorecraft.operators.ranks import with_total_before


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def classification_metrics(scored: DataFrame, label: str = LABEL, prob: str = "probability",
                           threshold: float = 0.5) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 (0 on a zero denominator)."""
    y = F.col(label) == 1
    yhat = F.col(prob) > threshold
    c = scored.agg(
        F.count_if(y & yhat).alias("tp"), F.count_if(~y & yhat).alias("fp"),
        F.count_if(y & ~yhat).alias("fn"), F.count_if(~y & ~yhat).alias("tn"))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return c.select(
        "tp", "fp", "fn", "tn",
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        _ratio(2 * precision * recall, precision + recall).alias("f1"))


def roc_auc_value(scored: DataFrame, label: str = LABEL, prob: str = "probability") -> float | None:
    """Exact AUC (ties count one half); None when either class is absent.

    ``numBins=0`` makes MLlib sort all distinct scores (a distributed range sort) instead
    of down-sampling the curve, which is the exact rank statistic.
    """
    counts = scored.agg(F.count_if(F.col(label) == 1).alias("p"),
                        F.count_if(F.col(label) == 0).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    data = scored.select(F.col(label).cast("double").alias("label"), F.col(prob).cast("double").alias("score"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                       metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(data))


def roc_auc(scored: DataFrame, label: str = LABEL, prob: str = "probability") -> DataFrame:
    scored = scored.select(label, prob).checkpoint(eager=True)
    counts = scored.agg(F.count_if(F.col(label) == 1).alias("n_pos"),
                        F.count_if(F.col(label) == 0).alias("n_neg"))
    auc = roc_auc_value(scored, label, prob)
    return counts.select("n_pos", "n_neg", F.lit(auc).cast("double").alias("roc_auc"))


def calibration_table(scored: DataFrame) -> DataFrame:
    """Ten groups of customers by rising ``probability``: its range and mean, and the share labelled 1.

    Ties in the probability are ordered by customer.
    """
    n = scored.count()
    ranked = with_total_before(scored.select(F.lit(0).alias("all"), KEY, "probability", LABEL, F.lit(1).alias("one")), "all", ["probability", KEY], "one")
    decile = (F.floor(F.col("before") * 10 / n) + 1).cast("int")
    return ranked.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("n_customers"), F.min("probability").alias("min_probability"), F.max("probability").alias("max_probability"),
        F.avg("probability").alias("mean_probability"), F.avg(LABEL).alias("observed_rate"))
