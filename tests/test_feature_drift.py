"""Drift of model inputs between two feature tables."""

import statistics

import pytest

from scorecraft import jobs
from scorecraft.columns import CATEGORICAL_INPUTS, MODEL_INPUTS


def test_equals_plain_statistics(spark, sf001):
    tables = {"training": jobs.customer_features(spark, sf001).collect(), "later": jobs.request_features(spark, sf001).collect()}
    found = {r.feature: r for r in jobs.feature_drift(spark, sf001).collect()}
    assert list(found) == MODEL_INPUTS
    for feature, row in found.items():
        for name, rows in tables.items():
            values = [r[feature] for r in rows if r[feature] is not None]
            assert row[f"missing_{name}"] == pytest.approx(1 - len(values) / len(rows))
            if feature in CATEGORICAL_INPUTS:
                assert row[f"mean_{name}"] is row[f"median_{name}"] is None
            else:
                assert row[f"mean_{name}"] == pytest.approx(statistics.fmean(values))
                assert row[f"median_{name}"] == pytest.approx(statistics.median(values))
        for measure in ("mean", "median", "missing"):
            change = row[f"{measure}_change"]
            assert change == (None if row[f"{measure}_later"] is None else pytest.approx(row[f"{measure}_later"] - row[f"{measure}_training"], abs=1e-9))


def test_a_table_has_not_moved_from_itself(spark, sf001):
    table = jobs.customer_features(spark, sf001).checkpoint()
    for r in jobs.feature_drift(spark, sf001, table).collect():
        assert (r.mean_change, r.median_change, r.missing_change) == ((None, None, 0) if r.feature in CATEGORICAL_INPUTS else (0, 0, 0))


def test_empty_tables_give_nulls(spark, sf001):
    rows = jobs.feature_drift(spark, sf001, jobs.customer_features(spark, sf001).where("false")).collect()
    assert {(r.mean_later, r.median_later, r.missing_later, r.missing_change) for r in rows} == {(None,) * 4}
