"""Streams over a log landed in several files, stopped and restarted, against batch results."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scorecraft import jobs
from scorecraft.operators import customer as cust
from scorecraft.operators import monitoring
from scorecraft.sources import ingest
from scorecraft.sources.batches import BatchTable
from scorecraft.streaming import payments as pay_stream
from tests.oracle import _same


def land(spark, raw, folder, parts):
    """Write the log as ``parts`` files in loaded_at order (file times follow the order)."""
    ordered = raw.withColumn("__part", F.ntile(parts).over(Window.orderBy("loaded_at", "TransactionId")))
    names = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i:03d}")
        ordered.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        names.append(path)
    return names


def assert_same_rows(a, b, key):
    ra = {tuple(r[k] for k in key): r.asDict() for r in a.collect()}
    rb = {tuple(r[k] for k in key): r.asDict() for r in b.collect()}
    assert set(ra) == set(rb), (len(set(ra) - set(rb)), len(set(rb) - set(ra)))
    for k, row in ra.items():
        for c, v in row.items():
            assert _same(v, rb[k][c]), (k, c, v, rb[k][c])


def assert_equals_batch(state, raw):
    clean = ingest.clean_payments(raw)
    assert_same_rows(state.clean(), clean, ["TransactionId"])
    assert_same_rows(state.quarantine(), ingest.quarantine_payments(raw), ["TransactionId"])
    assert_same_rows(state.customer_features(), cust.customer_features(clean), ["CustomerId"])
    assert_same_rows(state.daily_spend(), monitoring.daily_customer_spend(raw), ["CustomerId", "day"])


def test_batch_stopped_after_any_write_loses_nothing(spark, sf001, tmp_path, monkeypatch):
    raw = jobs.raw_payments(spark, sf001)
    parts = [spark.read.parquet(p) for p in land(spark, raw, str(tmp_path / "staged"), 2)]
    state = pay_stream.PaymentState(spark, str(tmp_path / "state"))
    state.ingest_batch(parts[0], 0)
    write = BatchTable.write
    for allowed in range(1, 5):
        left = iter(range(allowed))

        def stopped(table, rows, batch_id):
            if next(left, None) is None:
                raise InterruptedError
            write(table, rows, batch_id)

        monkeypatch.setattr(BatchTable, "write", stopped)
        with pytest.raises(InterruptedError):
            state.ingest_batch(parts[1], 1)
    monkeypatch.setattr(BatchTable, "write", write)
    state.ingest_batch(parts[1], 1)
    state.ingest_batch(parts[1], 1)
    assert_equals_batch(state, raw)


def test_rows_sent_again_change_nothing(spark, sf001, tmp_path):
    raw = jobs.raw_payments(spark, sf001)
    state = pay_stream.PaymentState(spark, str(tmp_path))
    state.ingest_batch(raw, 0)
    later = F.lit("2100-01-01").cast("timestamp_ntz")
    again = ingest.merged_versions(state.versions.read()).limit(50).withColumn("loaded_at", later)
    state.ingest_batch(again.select(raw.columns), 1)
    assert state.customer_sums.read().where("batch = 1").isEmpty()


def test_summing_up_stopped_after_any_write_loses_nothing(spark, sf001, tmp_path, monkeypatch):
    raw = jobs.raw_payments(spark, sf001)
    parts = [spark.read.parquet(p) for p in land(spark, raw, str(tmp_path / "staged"), 3)]
    root = str(tmp_path / "state")
    state = pay_stream.PaymentState(spark, root, buckets=5)
    state.ingest_batch(parts[0], 0)
    state.sum_up()
    state.ingest_batch(parts[1], 1)
    write = BatchTable.write

    def stopped(table, rows, batch_id):
        if table.path.endswith("customer_values"):
            raise InterruptedError
        write(table, rows, batch_id)

    monkeypatch.setattr(BatchTable, "write", stopped)
    with pytest.raises(InterruptedError):
        state.sum_up()
    monkeypatch.setattr(BatchTable, "write", write)
    state = pay_stream.PaymentState(spark, root, buckets=5)
    assert state.generation == 0
    state.ingest_batch(parts[2], 2)
    assert_equals_batch(state, raw)
    state.sum_up()
    assert state.generation == 2 and pay_stream.PaymentState(spark, root).generation == 2
    for name, key in (("clean", "TransactionId"), ("quarantine", "TransactionId"), ("customers", "CustomerId")):
        assert spark.read.parquet(f"{root}/through=2/{name}").select(key).distinct().count() == spark.read.parquet(f"{root}/through=2/{name}").count() > 0
    assert_equals_batch(state, raw)


def test_a_moved_payment_counts_on_one_day(spark, sf001, tmp_path):
    first = jobs.raw_payments(spark, sf001).where("Amount > 0 and CustomerId is not null and TransactionStartTime like '2024-11-0%'").limit(1).withColumn(
        "loaded_at", F.lit("2024-11-10").cast("timestamp_ntz")).checkpoint()
    moved = first.withColumn("TransactionStartTime", F.lit("2024-11-28T10:00:00Z")).withColumn("loaded_at", F.lit("2024-11-29").cast("timestamp_ntz"))
    state = pay_stream.PaymentState(spark, str(tmp_path))
    state.ingest_batch(first, 0)
    state.ingest_batch(moved, 1)
    assert [str(r.day) for r in state.daily_spend().collect()] == ["2024-11-28"]
    assert_equals_batch(state, first.unionByName(moved))


def test_a_late_correction_leaves_the_day_as_it_was(spark, sf001, tmp_path):
    """The times and the amount of the correction are made up for the test."""
    first = jobs.raw_payments(spark, sf001).where("Amount > 0 and CustomerId is not null and TransactionStartTime like '2024-11-0%'").limit(1).withColumn(
        "loaded_at", F.lit("2024-11-10").cast("timestamp_ntz")).checkpoint()
    late = first.withColumns({"Amount": F.lit(1.0), "loaded_at": F.lit("2025-03-01").cast("timestamp_ntz")})
    raw = first.unionByName(late)
    state = pay_stream.PaymentState(spark, str(tmp_path))
    state.ingest_batch(raw, 0)
    assert_equals_batch(state, raw)
    state.sum_up()
    state.ingest_batch(late, 1)
    assert_equals_batch(state, raw.unionByName(late))
    state.sum_up()
    assert_equals_batch(state, raw.unionByName(late))


def test_first_batch_sends_payments_once(spark, sf001, tmp_path):
    state = pay_stream.PaymentState(spark, str(tmp_path))
    state.ingest_batch(jobs.raw_payments(spark, sf001), 0)
    changes = pay_stream.signed_changes(state.versions.beside(0), 0)
    assert "Exchange" not in changes._jdf.queryExecution().executedPlan().toString()
    assert changes.count() == state.clean().count() > 0


def test_stream_with_restart_equals_batch(spark, sf001):
    raw = jobs.raw_payments(spark, sf001)
    base = tempfile.mkdtemp(prefix="scorecraft-stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    staged = land(spark, raw, os.path.join(base, "staged"), 4)
    root = os.path.join(base, "state")
    checkpoint = os.path.join(base, "checkpoint")
    # first run sees two files, the restart sees all four
    for i, path in enumerate(staged):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(landing, f"p{i}-{f}"))
        if i == 1 or i == 3:
            source = pay_stream.read_payment_stream(spark, landing, files_per_batch=1)
            state = pay_stream.run_payment_stream(spark, source, root, checkpoint)

    assert_equals_batch(state, raw)
