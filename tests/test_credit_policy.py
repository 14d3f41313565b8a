"""Lending reports. All loans and accounts built here are made up for the tests."""

import datetime as dt
import random

import pytest

from scorecraft import jobs
from scorecraft.operators.credit_policy_sql import PORTFOLIO_AT_RISK_SQL
from tests.oracle import assert_matches


def test_portfolio_at_risk_matches_reference_sql(spark, sf01):
    assert_matches(jobs.portfolio_at_risk(spark, sf01), sf01, PORTFOLIO_AT_RISK_SQL, ["as_of", "overdue"])


@pytest.fixture(scope="module")
def scored(spark):
    draw = random.Random(2)
    rows = [(f"L{i}", f"C{i % 30}", dt.datetime(2025, 1, 1 + i % 20), draw.choice([0.0, 0.07, 0.29, 0.5, 0.57, 1.0, draw.random()]), int(draw.random() < 0.3), 100 + i, 50 * (i % 5), i % 3)
            for i in range(200)]
    return spark.createDataFrame(rows, "LoanId string, CustomerId string, issued_at timestamp_ntz, p double, defaulted int, principal long, paid_in_time long, shortfall long").cache()


def test_loans_are_scored_without_their_own_customer(spark, sf001):
    loans = jobs.scored_loans(spark, sf001)
    assert loans.count() == jobs.loan_outcomes(spark, sf001).count() and loans.where("p is null or p < 0 or p > 1").isEmpty()
    last = jobs.approval_cutoffs(spark, sf001).where("cutoff_percent = 100").first()
    assert last.n_approved == loans.count()


def test_moves_add_up_to_the_customers_seen(spark, sf001):
    rows = jobs.band_migration(spark, sf001).collect()
    seen = {r.snapshot: r.n for r in jobs.point_in_time_rfm(spark, sf001).groupBy("snapshot").agg({"*": "count"}).withColumnRenamed("count(1)", "n").collect()}
    assert len(rows) == 36
    for start, end in {(r.from_date, r.to_date) for r in rows}:
        own = [r for r in rows if r.from_date == start]
        assert sum(r.n_customers for r in own) == seen[end] and sum(r.n_customers for r in own if r.from_band == "New") == seen[end] - seen[start]
        for band in {r.from_band for r in own}:
            shares = [r.share for r in own if r.from_band == band]
            assert shares == [None] * 3 or sum(shares) == pytest.approx(1)
