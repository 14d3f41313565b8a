"""Small builders for hand-made transaction logs."""

import datetime as dt

from pyspark.sql import functions as F

from scorecraft.functions import parse_event_time


def ts(text):
    return dt.datetime.fromisoformat(text)


def clean_log(spark, rows, columns="CustomerId string, TransactionStartTime string, Amount double"):
    """A clean log from (customer, time text, amount, ...) tuples; times parsed as ingest does."""
    df = spark.createDataFrame(rows, columns)
    for name, default in [("Value", None), ("ProductCategory", "airtime"), ("ChannelId", "web")]:
        if name not in df.columns:
            df = df.withColumn(name, F.abs("Amount") if name == "Value" else F.lit(default))
    return df.withColumn("TransactionStartTime", parse_event_time("TransactionStartTime"))


def by_key(rows, key="CustomerId"):
    return {r[key]: r for r in rows}
