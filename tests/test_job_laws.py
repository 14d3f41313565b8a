"""Laws the jobs must satisfy on the smallest tables."""

from pyspark.sql import functions as F

from scorecraft import jobs


def test_every_transaction_is_clean_or_quarantined(spark, sf001):
    raw = jobs.raw_payments(spark, sf001)
    clean = {r.TransactionId for r in jobs.clean(spark, sf001).select("TransactionId").collect()}
    bad = {r.TransactionId for r in jobs.quarantine_payments(spark, sf001).select("TransactionId").collect()}
    ids = {r.TransactionId for r in raw.select("TransactionId").distinct().collect()}
    assert not clean & bad and clean | bad == ids
    assert all(r.reasons for r in jobs.quarantine_payments(spark, sf001).collect())


def test_point_in_time_frequency_never_falls(spark, sf001):
    rows = jobs.point_in_time_rfm(spark, sf001).collect()
    by_customer = {}
    for r in sorted(rows, key=lambda r: r.snapshot):
        by_customer.setdefault(r.CustomerId, []).append(r.Frequency)
    assert all(a <= b for f in by_customer.values() for a, b in zip(f, f[1:]))


def test_log_monetary_keeps_order(spark, sf001):
    raw = jobs.customer_features(spark, sf001).select("CustomerId", "Amount_min")
    logged = jobs.log_monetary(spark, sf001).select("CustomerId", F.col("Amount_min").alias("l"))
    pairs = sorted((r.Amount_min, r.l) for r in raw.join(logged, "CustomerId").collect())
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))


def test_training_table_laws(spark, sf001):
    table = jobs.prepare_training_data(spark, sf001)
    n_clean_customers = jobs.clean(spark, sf001).select("CustomerId").distinct().count()
    assert table.count() == table.select("CustomerId").distinct().count() == n_clean_customers
    flagged = {r.CustomerId for r in table.where("is_high_risk = 1").collect()}
    assert flagged
    seg = jobs.stored_labels(spark, sf001)
    groups = {}
    for r in seg.collect():
        groups.setdefault(r.segment, set()).add(r.CustomerId)
    assert flagged in groups.values()


def test_requests_batch_and_stream_agree(spark, sf001):
    batch = jobs.score_requests_batch(spark, sf001)
    stream = jobs.score_request_stream(spark, sf001)
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, stream.collect()))
    valid = jobs.validate_requests(spark, sf001)
    flat = jobs.flatten_requests(spark, sf001).groupBy("request_id").count()
    mismatched = valid.join(flat, "request_id", "left").where(
        F.col("n_transactions").isNotNull() & (F.coalesce("count", F.lit(0)) != F.col("n_transactions")))
    assert mismatched.count() == 0
    scored_requests = {r.request_id for r in batch.select("request_id").distinct().collect()}
    assert scored_requests == {r.request_id for r in valid.where("valid AND n_transactions > 0").collect()}


def test_train_and_select_picks_one(spark, sf001):
    board = jobs.train_and_select_model(spark, sf001).collect()
    assert [r.model for r in board] == ["logistic_regression", "random_forest", "gradient_boosting",
                                        "boosted_trees_deep"]
    assert sum(r.selected for r in board) == 1
    best = max(board, key=lambda r: (r.roc_auc if r.roc_auc is not None else -1.0))
    assert [r for r in board if r.selected][0].roc_auc == best.roc_auc
    log = jobs.model_run_log(spark, sf001)
    assert log.groupBy("run_id").agg(F.sum(F.col("selected").cast("int")).alias("s")).where("s != 1").count() == 0
