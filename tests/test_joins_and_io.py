"""Join forms of the customer features and CSV round trips (rows are made up)."""

import math

from pyspark.sql import functions as F

from scorecraft.operators import customer as cust
from scorecraft.sources import readers
from scorecraft.sources.schemas import PAYMENTS_SCHEMA
from scorecraft.storage import storage_root
from tests.helpers import clean_log, ts

ROWS = [("C1", "2023-01-01 10:00:00", 100.0), ("C1", "2023-01-03 10:00:00", -50.0),
        ("C2", "2023-01-02 10:00:00", -20.0)]


def test_join_forms_equal_fused_aggregate(spark):
    log = clean_log(spark, ROWS)
    snap = ts("2023-01-10 00:00:00")
    last = log.groupBy("CustomerId").agg(F.max("TransactionStartTime").alias("last_event"))
    recency = cust.add_recency(last, snap).select("CustomerId", "Recency")
    frequency = log.groupBy("CustomerId").agg(F.count(F.lit(1)).alias("Frequency"))
    monetary = log.where("Amount > 0").groupBy("CustomerId").agg(F.sum("Amount").alias("Monetary"))
    joined = cust.join_monetary(cust.join_recency_frequency(recency, frequency), monetary)
    fused = cust.customer_rfm(log, snap)
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, fused.select(*joined.columns).collect()))
    with_behaviour = cust.join_behaviour(fused, cust.behaviour_features(log))
    assert sorted(map(tuple, with_behaviour.collect())) == sorted(
        map(tuple, cust.customer_features(log, snap).collect()))


def test_csv_round_trips(spark, tmp_path):
    root = storage_root(spark) + "/test-csv-" + tmp_path.name
    table = cust.customer_features(clean_log(spark, ROWS), ts("2023-01-10 00:00:00"))
    table.write.mode("overwrite").option("header", True).csv(root + "/customers")
    back = spark.read.schema(table.schema).option("header", True).csv(root + "/customers")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, table.collect()))

    raw = spark.createDataFrame(
        [("T1", "A1", "C1", "UGX", "256", "P1", "X1", "airtime", "web", 10.0, 10.0,
          "2024-11-15T02:18:49Z", "NA", 0, None)], PAYMENTS_SCHEMA)
    raw.write.mode("overwrite").option("header", True).csv(root + "/payments")
    got = readers.read_payments_csv(spark, root + "/payments").first()
    assert got.PricingStrategy is None and got.Amount == 10.0 and got.FraudResult == 0
    assert not math.isnan(got.Value)
