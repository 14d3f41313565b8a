"""Stored results follow their input, and streams read a table stored as a folder."""

from pyspark.sql import functions as F

from scorecraft import jobs
from scorecraft.operators import monitoring, profiling


def test_labels_cover_customers_who_arrive_later(spark, sf001, tmp_path):
    log = spark.read.parquet(f"{sf001}/payments.parquet")
    early = log.where(F.col("loaded_at") < F.lit("2024-11-20").cast("timestamp_ntz"))
    early.write.parquet(f"{tmp_path}/payments.parquet")
    first = jobs.proxy_risk_labels(spark, str(tmp_path)).count()
    log.join(early.select("TransactionId").distinct(), "TransactionId", "left_anti").select(*log.columns).write.mode("append").parquet(f"{tmp_path}/payments.parquet")
    assert first < jobs.proxy_risk_labels(spark, str(tmp_path)).count() == jobs.customer_rfm(spark, str(tmp_path)).count()


def test_stream_reads_a_folder_of_part_files(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/payments.parquet").repartition(3).write.parquet(f"{tmp_path}/payments.parquet")
    assert jobs.stream_ingest_payments(spark, str(tmp_path)).count() == jobs.ingest_payments(spark, sf001).count() > 0


def test_density_of_equal_amounts_is_null(spark):
    rows = profiling.amount_density(spark.createDataFrame([(50.0,)] * 3, "Amount double")).collect()
    assert len(rows) == 200 and {r.density for r in rows} == {None}


def test_small_groups_are_counted_exactly(spark):
    log = spark.range(1800).select(F.format_string("c%d", F.col("id")).alias("CustomerId"), F.format_string("p%d", F.col("id") % 100).alias("ProductCategory"),
                                   F.lit("2025-01-01 10:00:00").cast("timestamp_ntz").alias("TransactionStartTime"))
    assert {r.n_customers for r in monitoring.approx_distinct_customers(log).collect()} == {18}
