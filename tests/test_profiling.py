import math

import numpy as np
from pyspark.sql import functions as F

from scorecraft import jobs
from scorecraft.operators import monitoring, profiling


def test_table_profile_lists_every_column(spark, sf001):
    out = jobs.table_profile(spark, sf001).orderBy("position").collect()
    raw = jobs.raw_payments(spark, sf001)
    assert [r.column for r in out] == raw.columns
    assert {r.n_columns for r in out} == {15}
    assert {r.n_rows for r in out} == {raw.count()}
    types = {r.column: r.data_type for r in out}
    assert types["Amount"] == "double" and types["FraudResult"] == "int"
    assert types["loaded_at"] == "timestamp_ntz" and types["TransactionId"] == "string"


def test_histogram_constant_column_has_one_bin(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (float("nan"),), (None,)], "Amount double")
    rows = profiling.amount_histogram(df).collect()
    assert len(rows) == 1 and rows[0].n == 2 and rows[0].lower == rows[0].upper == 5.0


def test_histogram_last_bin_holds_maximum(spark):
    df = spark.createDataFrame([(float(i),) for i in range(0, 101)], "Amount double")
    rows = {r.bin: r for r in profiling.amount_histogram(df).collect()}
    assert len(rows) == 100 and rows[100].n == 2 and sum(r.n for r in rows.values()) == 101


def test_correlation_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (3.0, 3.0)], "Amount double, Value double")
    got = {(r.x, r.y): r.corr for r in profiling.correlation_matrix(df).collect()}
    assert got[("Amount", "Amount")] == 1.0 and got[("Amount", "Value")] is None
    assert got[("Value", "Value")] is None


def test_density_brute_force(spark):
    values = [1.0, 2.0, 2.0, 5.0, 9.5]
    df = spark.createDataFrame([(v,) for v in values], "Amount double")
    rows = {r.k: r for r in profiling.amount_density(df).collect()}
    n, lo, hi = len(values), min(values), max(values)
    mean = sum(values) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
    h = s * n ** -0.2
    for k in (0, 57, 199):
        x = lo + k * (hi - lo) / 199
        dens = (hi - lo) / 100 / h * sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in values) / math.sqrt(2 * math.pi)
        assert math.isclose(rows[k].density, dens, rel_tol=1e-9)


def test_approx_distinct_within_five_percent(spark, sf01):
    approx = jobs.approx_distinct_customers(spark, sf01)
    exact = jobs.clean(spark, sf01).groupBy(F.to_date("TransactionStartTime").alias("day"), "ProductCategory").agg(
        F.count_distinct("CustomerId").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = approx.join(exact, ["day", "ProductCategory"]).collect()
    assert len(rows) == approx.count() == exact.count()
    for r in rows:
        assert r.n_transactions == r.n
        assert abs(r.n_customers - r.exact) <= 0.05 * r.exact


def test_approx_quantiles_rank_error(spark, sf01):
    clean = jobs.clean(spark, sf01)
    out = monitoring.approx_amount_quantiles(clean).collect()
    amounts = {}
    for r in clean.select("ProductCategory", "Amount").collect():
        amounts.setdefault(r.ProductCategory, []).append(r.Amount)
    by_cat = {}
    for r in out:
        vals = sorted(amounts[r.ProductCategory])
        n = len(vals)
        assert r.n == n
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.amount]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
        by_cat.setdefault(r.ProductCategory, []).append((r.q, r.amount))
    for pairs in by_cat.values():
        pairs.sort()
        assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))


def test_duplicates_treat_nan_and_null_as_equal(spark):
    # made-up transaction ids and amounts
    rows = [
        ("T1", None, float("nan"), "2024-01-01 00:00:00"),
        ("T1", None, float("nan"), "2024-01-02 00:00:00"),
        ("T2", "a", 1.0, "2024-01-01 00:00:00"),
        ("T2", "a", 2.0, "2024-01-03 00:00:00"),
        ("T3", "a", 1.0, "2024-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "TransactionId string, CustomerId string, Amount double, loaded string")
    for name in ["AccountId", "CurrencyCode", "CountryCode", "ProviderId", "ProductId", "ProductCategory",
                 "ChannelId", "TransactionStartTime", "PricingStrategy"]:
        df = df.withColumn(name, F.lit(None).cast("string"))
    df = (df.withColumn("Value", F.lit(None).cast("double")).withColumn("FraudResult", F.lit(None).cast("int"))
          .withColumn("loaded_at", F.col("loaded").cast("timestamp_ntz")).drop("loaded"))
    got = {r.TransactionId: r for r in monitoring.duplicate_transactions(df).collect()}
    assert set(got) == {"T1", "T2"}
    assert got["T1"].n_versions == 1 and not got["T1"].conflicting
    assert got["T2"].n_versions == 2 and got["T2"].conflicting and got["T2"].n_rows == 2


def test_density_of_distinct_amounts_equals_the_direct_sum(spark):
    rng = np.random.default_rng(9)
    x = np.concatenate([rng.normal(0, 1, 3000), rng.normal(40, 0.1, 300), [-300.0, 900.0]])
    rows = profiling.amount_density(spark.createDataFrame([(float(v),) for v in x], "Amount double")).orderBy("k").collect()
    h = x.std(ddof=1) * len(x) ** -0.2
    direct = np.array([np.exp(-0.5 * ((r.x - x) / h) ** 2).sum() for r in rows]) / math.sqrt(2 * math.pi) * np.ptp(x) / 100 / h
    assert np.allclose([r.density for r in rows], direct, rtol=1e-9, atol=1e-9)
