"""Loan outcomes and what is measured against them. Rows built here are made up for the tests."""

import math
import random
from collections import defaultdict

import pytest

from scorecraft import jobs
from scorecraft.operators import loans_sql, metrics
from tests.oracle import assert_matches


def test_outcomes_match_reference_sql(spark, sf01):
    assert_matches(jobs.loan_outcomes(spark, sf01), sf01, loans_sql.LOAN_OUTCOMES_SQL, "LoanId")


def test_training_set_matches_reference_sql(spark, sf01):
    assert_matches(jobs.loan_training_set(spark, sf01), sf01, loans_sql.LOAN_TRAINING_SET_SQL, "LoanId")


def test_calibration_deciles(spark):
    draw = random.Random(4)
    rows = [(f"c{i}", draw.randint(0, 20) / 20, draw.randint(0, 1)) for i in range(137)]
    found = metrics.calibration_table(spark.createDataFrame(rows, "CustomerId string, probability double, is_high_risk int").repartition(6)).collect()
    groups = defaultdict(list)
    for i, row in enumerate(sorted(rows, key=lambda r: (r[1], r[0]))):
        groups[10 * i // len(rows) + 1].append(row)
    assert {r.decile for r in found} == set(groups)
    for r in found:
        p, y = [x[1] for x in groups[r.decile]], [x[2] for x in groups[r.decile]]
        assert (r.n_customers, r.min_probability, r.max_probability) == (len(p), min(p), max(p))
        assert (r.mean_probability, r.observed_rate) == (pytest.approx(sum(p) / len(p)), pytest.approx(sum(y) / len(y)))
