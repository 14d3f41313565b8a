"""The points table against a direct solution, and the reasons given for refusals."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecraft import jobs
from scorecraft.columns import MODEL_INPUTS
from scorecraft.operators import woe_scorecard


def test_points_are_at_the_minimum_and_score_alone(spark, sf01):
    table = jobs.loan_training_set(spark, sf01).checkpoint()
    found = jobs.woe_scorecard(spark, sf01)
    bins = found.collect()
    weights = np.array([next(b.coefficient for b in bins if b.feature == c) for c in MODEL_INPUTS])
    rows = table.select(F.array(*woe_scorecard.bin_values(bins, "woe")).alias("x"), "defaulted").collect()
    x, y = np.array([r.x for r in rows]), np.array([r.defaulted for r in rows])
    p = 1 / (1 + np.exp(-(x @ weights - bins[0].base_points)))
    z = np.hstack([x, np.ones((len(y), 1))])
    gradient = z.T @ (p - y) + np.append(weights, 0)
    step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag([1] * 16 + [0]), gradient)
    assert np.abs(step).max() < 1e-3
    scored = woe_scorecard.score_with_points(table, found).select("probability").collect()
    assert np.allclose([r.probability for r in scored], p) and abs(p.mean() - y.mean()) < 1e-3
    for b in bins:
        assert b.points == pytest.approx(-b.coefficient * b.woe)


def test_every_loan_gets_the_weight_of_its_own_range(spark, sf01):
    table = jobs.loan_training_set(spark, sf01).checkpoint()
    bins = jobs.loans.weight_of_evidence(table).collect()
    sums = table.select(*woe_scorecard.bin_values(bins, "woe")).agg(*[F.sum(c).alias(c) for c in MODEL_INPUTS]).first()
    for c in MODEL_INPUTS:
        assert sums[c] == pytest.approx(sum(b.woe * (b.n_good + b.n_bad) for b in bins if b.feature == c), abs=1e-6)


def test_one_outcome_gives_no_points(spark, sf001):
    table = jobs.loan_training_set(spark, sf001).withColumn("defaulted", F.lit(0))
    assert {(r.woe, r.points, r.base_points) for r in woe_scorecard.fit_scorecard(table).collect()} == {(None, None, None)}


def test_only_refused_applicants_get_reasons(spark, sf01):
    reasons = jobs.refusal_reasons(spark, sf01)
    refused = {(r.request_id, r.customer_id) for r in jobs.score_requests_batch(spark, sf01).where("risk_category = 'High'").collect()}
    rows = reasons.collect()
    assert rows and {(r.request_id, r.customer_id) for r in rows} <= refused and all(r.contribution > 0 for r in rows)
