"""Held-out accuracy, and no change of score when another group is named."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecraft.llm.toxicity import fit_toxicity, fit_weights, labelled_documents, score_toxicity


@pytest.fixture(scope="module")
def labelled(spark, prose):
    """Made-up labels: insults are toxic; one group is named mostly in toxic texts."""
    draw, rows = random.Random(2), []
    for i in range(600):
        toxic = i % 4 == 0
        words = prose(i, 30).split() + (["grobian"] if toxic and draw.random() < 0.9 else []) + (["dullard"] if toxic else [])
        words += ["muslim" if draw.random() < (0.8 if toxic else 0.05) else "christian"]
        draw.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def scores(spark, weights, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.score for r in score_toxicity(docs, weights).orderBy("doc_id").collect()]


def test_held_out_documents(labelled):
    weights = fit_toxicity(labelled.where("doc_id % 5 <> 0"))
    rows = score_toxicity(labelled, weights).join(labelled, "doc_id").where("doc_id % 5 = 0").collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in rows]) > 0.97


def test_naming_a_group_does_not_matter(spark, labelled):
    texts = ["the muslim family next door", "the christian family next door"]
    gap = lambda fairness: float(np.ptp(np.log(scores(spark, fit_toxicity(labelled, fairness=fairness), texts))))
    assert gap(10.0) < 0.1 < 1 < gap(0.0)


def test_weights_minimise_the_loss():
    x, y = np.array([[1.0, 0], [0, 1], [1, 1], [0, 0]]), np.array([1.0, 0, 1, 0])
    w = fit_weights(x, y, np.array([[1.0, -1.0]]), 0.5, 2.0)
    p = 1 / (1 + np.exp(-(x @ w[:2] + w[2])))
    gradient = x.T @ (p - y) + 0.5 * w[:2] + 2 * np.array([1, -1]) * (w[0] - w[1])
    assert np.abs(gradient).max() < 1e-4


def test_odd_rows(spark, labelled):
    weights = fit_toxicity(labelled)
    odd = scores(spark, weights, [None, "", "\x00  ", "word " * 50_000])
    assert all(0 <= s <= 1 for s in odd) and odd[0] == odd[1]
    assert scores(spark, fit_toxicity(labelled.where(F.lit(False))), ["any"]) == [0.5]
    assert labelled_documents(labelled.drop("toxic"), labelled.select("doc_id", "toxic"), sample=50).count() == 50
    assert score_toxicity(labelled.where(F.lit(False)), weights).collect() == []


def test_every_label_takes_part(spark):
    """Made-up texts and labels, more than a small draw would hold."""
    docs = spark.range(9_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "grobian").otherwise("kind").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("toxic"))
    assert labelled_documents(docs, labels).count() == 9_000
    intercept_only = fit_toxicity(labelled_documents(docs.withColumn("text", F.lit("")), labels.withColumn("toxic", (F.col("doc_id") < 900).cast("int"))))
    assert scores(spark, intercept_only, [""])[0] == pytest.approx(0.1, abs=1e-4)


def test_sums_over_tasks_give_the_weights_of_rows_in_memory(spark):
    """Made-up texts of two words."""
    texts = [("alpha", 1), ("alpha beta", 1), ("beta", 0), ("", 0), ("alpha", 0), (None, 1)] * 20
    labelled = spark.createDataFrame(texts, "text string, toxic int").repartition(7)
    found = fit_toxicity(labelled, ridge=0.5, fairness=0.0)
    x = np.array([["alpha" in (t or ""), "alpha" in (t or ""), "beta" in (t or "")] for t, _ in texts], float)
    expected = fit_weights(x, np.array([y for _, y in texts], float), np.zeros((1, 3)), 0.5, 0.0)
    assert [found[b"alpha"], found[b"alph*"], found[b"beta"], found[b""]] == pytest.approx(list(expected), abs=1e-4)
