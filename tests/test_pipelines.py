"""One stored pipeline from transactions to probability, and what it is kept by. Rows built here are made up."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from scorecraft import jobs, storage
from scorecraft.columns import BEHAVIOUR_COLUMNS
from scorecraft.operators.transformers import CustomerBehaviour, CustomerFeatures, CustomerRfm
from scorecraft.plans import training
from tests.helpers import by_key, clean_log


@pytest.fixture(scope="module")
def own_dir(spark, sf001, tmp_path_factory):
    """A data folder whose tables may grow."""
    path = tmp_path_factory.mktemp("own")
    for name in ("payments", "accounts", "score_requests"):
        os.makedirs(path / f"{name}.parquet")
        shutil.copy(f"{sf001}/{name}.parquet", path / f"{name}.parquet" / "part-0.parquet")
    return str(path)


def test_stages_aggregate_at_the_snapshot(spark):
    log = clean_log(spark, [("C1", "2025-01-01T10:00:00Z", 100.0), ("C1", "2025-01-02T10:00:00Z", -50.0), ("C2", "2025-01-05 10:00:00", 5.0)])
    rfm = by_key(CustomerRfm(snapshot="2025-01-08 09:00:00").transform(log).collect())
    assert {c: tuple(r)[1:] for c, r in rfm.items()} == {"C1": (5, 2, 100.0), "C2": (2, 1, 5.0)}
    assert CustomerBehaviour().transform(log).columns == ["CustomerId", *BEHAVIOUR_COLUMNS]
    at = CustomerFeatures()
    assert by_key(at.transform(log, {at.snapshot: dt.datetime(2025, 1, 8, 11)}).collect())["C1"].Recency == 6
    with pytest.raises(ValueError, match="snapshot"):
        CustomerFeatures().transform(log)


def test_new_log_counts_each_transaction_once(spark, own_dir):
    found = {r.customer_id: r for r in jobs.score_new_log(spark, own_dir).collect()}
    valid = jobs.validate_requests(spark, own_dir).where("valid").select("request_id")
    rows = jobs.flatten_requests(spark, own_dir).join(valid, "request_id").orderBy("received_at").collect()
    latest = {r.TransactionId: r for r in rows}
    counts = {}
    for r in latest.values():
        counts[r.CustomerId] = counts.get(r.CustomerId, 0) + 1
    assert sum(r.n_transactions for r in found.values()) == len(latest) and set(found) == set(counts)
    assert all(0 <= r.risk_probability <= 1 and r.credit_score == int(300 + (1 - r.risk_probability) * 550) for r in found.values())


def test_model_stays_when_other_tables_grow(spark, own_dir):
    path, runs = jobs.scoring_path(spark, own_dir), jobs.model_run_log(spark, own_dir).count()
    for name in ("score_requests", "accounts"):
        spark.read.parquet(f"{own_dir}/{name}.parquet").limit(1).write.mode("append").parquet(f"{own_dir}/{name}.parquet")
        assert jobs.scoring_path(spark, own_dir) == path
    spark.read.parquet(f"{own_dir}/payments.parquet").limit(1).write.mode("append").parquet(f"{own_dir}/payments.parquet")
    assert jobs.scoring_path(spark, own_dir) == path
    assert jobs.model_run_log(spark, own_dir).count() == runs


def test_half_written_results_are_written_again(spark, own_dir):
    labels = training.paths(storage.dataset_dir(spark, own_dir))["labels"]
    jobs.stored_labels(spark, own_dir)
    encoded = training.paths(storage.dataset_dir(spark, own_dir))["encoded"]
    for path in (labels, encoded):
        os.remove(f"{path}/_SUCCESS")
        os.remove(next(e.path for e in os.scandir(path) if e.name.endswith(".parquet")))
    assert jobs.stored_labels(spark, own_dir).count() == jobs.customer_rfm(spark, own_dir).count()


@pytest.fixture(scope="module")
def loan_rows(spark):
    rows = [(f"L{i}", i % 40, i % 7 if i % 9 else None, "web" if i % 3 else "ussd", float(i * i % 101), int(i % 40 > 25)) for i in range(300)]
    table = spark.createDataFrame(rows, "LoanId string, Recency long, Frequency long, ChannelId_mode string, Monetary double, defaulted int")
    return table.checkpoint()


def test_unlisted_features_cannot_change_a_score(spark, loan_rows, tmp_path):
    board = training.train_default_model(spark, loan_rows, f"{tmp_path}/m", f"{tmp_path}/log", ["Recency", "ChannelId_mode"]).collect()
    assert [(r.n_features, r.n_train, r.n_test) for r in board] == [(2, 240, 60)] * 4 and sum(r.selected for r in board) == 1
    assert board[0].n_test_defaulted == 20 and max(r.roc_auc for r in board) > 0.99
    model = PipelineModel.load(training.selected_path(spark, f"{tmp_path}/log"))
    assert model.stages[0].feature_names() == ["Recency", "ChannelId_mode=ussd", "ChannelId_mode=web"]
    changed = loan_rows.withColumns({"Frequency": F.lit(99), "Monetary": F.lit(-1e9), "defaulted": F.lit(0)})
    assert model.transform(loan_rows).select("LoanId", "probability").exceptAll(model.transform(changed).select("LoanId", "probability")).count() == 0


def test_any_labels_and_single_kinds_of_features(spark, loan_rows, tmp_path):
    other = loan_rows.select("LoanId", F.when(F.col("Monetary") > 50, 1).otherwise(0).alias("defaulted")).where("LoanId <> 'L7'")
    board = training.train_default_model(spark, loan_rows, f"{tmp_path}/m", f"{tmp_path}/log", ["Monetary"], other).collect()
    assert board[0].n_train + board[0].n_test == 299 and max(r.roc_auc for r in board) == 1.0
    board = training.train_default_model(spark, loan_rows, f"{tmp_path}/m", f"{tmp_path}/log", ["ChannelId_mode"]).collect()
    assert {r.n_features for r in board} == {1}
    assert spark.read.parquet(f"{tmp_path}/log").count() == 8


def test_unknown_features_are_errors(spark, loan_rows):
    with pytest.raises(ValueError, match="shoe_size"):
        training.train_default_model(spark, loan_rows, "", "", ["Recency", "shoe_size"])
    with pytest.raises(ValueError, match="at least one"):
        training.train_default_model(spark, loan_rows, "", "", [])


@pytest.mark.parametrize("turned", [False, True])
def test_the_better_model_is_used(spark, loan_rows, tmp_path, turned):
    """Half-way, the sign of risk turns around; only the newer loans show it."""
    number = F.substring("LoanId", 2, 9).cast("int")
    risky = F.col("Monetary") > 50
    table = loan_rows.withColumn("issued_at", F.lit("2025-01-01").cast("timestamp_ntz") + F.make_dt_interval(days=number)).withColumn(
        "defaulted", (F.when(number >= 150, ~risky).otherwise(risky) if turned else risky).cast("int"))
    rows = {r.role: r for r in training.retrain_default_model(spark, table, f"{tmp_path}/m", f"{tmp_path}/log").collect()}
    assert [(rows[r].n_train, rows[r].n_judged, str(rows[r].trained_until.date())) for r in ("current", "new")] == [(180, 60, "2025-06-29"), (240, 60, "2025-08-28")]
    assert sum(r.in_use for r in rows.values()) == 1 and rows["new"].in_use == (rows["new"].roc_auc > rows["current"].roc_auc)
    model = training.model_in_use(spark, f"{tmp_path}/log")
    used = next(r for r in rows.values() if r.in_use)
    newest = table.where(number >= 240)
    assert training.evaluate(model, newest, "LoanId", "defaulted")["roc_auc"] == pytest.approx(used.roc_auc)
