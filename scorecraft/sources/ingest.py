"""Ingest of the raw payment log: latest version per transaction, validation, split.

The latest-loaded row of each TransactionId is kept with ``row_number() = 1`` over a
window partitioned by the id and ordered by ``loaded_at`` and every other column, so the
choice is deterministic. Spark plans this as a partial group limit before the shuffle, so
an id delivered millions of times is cut to one row per map task before it is sent, and
as one sort on the reduce side. Where row counts are needed too, for the quarantine, one
partial aggregate finds both the greatest version and the count. The kept row is then
validated with plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecraft.columns import EVENT_TIME, REQUIRED_FIELDS
from scorecraft.functions import nan_to_null, parse_event_time
from scorecraft.sources.schemas import CLEAN_PAYMENTS_SCHEMA, PAYMENTS_SCHEMA

PAYMENT_COLUMNS = [f.name for f in PAYMENTS_SCHEMA.fields]
# Versions of one transaction are ordered by load time, then by every other column
# (descending, NULLs last), so the kept version is the same however rows are partitioned.
VERSION_ORDER = ["loaded_at"] + [c for c in PAYMENT_COLUMNS if c not in ("TransactionId", "loaded_at")]
QUARANTINE_COLUMNS = ["TransactionId", "CustomerId", "raw_time", "loaded_at", "n_rows", "reasons"]


def _missing(name: str) -> Column:
    c = F.col(name)
    return nan_to_null(c).isNull() if name in ("Amount",) else c.isNull()


def rejection_reasons(time_col: str = EVENT_TIME) -> Column:
    """Ascending, duplicate-free reason codes of one payment row (empty when valid).

    ``missing:<Field>`` for each null required field (Amount NaN counts as null) and
    ``bad_time`` for event-time text that does not parse.
    """
    codes = [F.when(_missing(name), F.lit(f"missing:{name}")) for name in REQUIRED_FIELDS]
    t = F.col(time_col)
    codes.append(F.when(t.isNotNull() & parse_event_time(t).isNull(), F.lit("bad_time")))
    return F.array_sort(F.array_compact(F.array(*codes)))


def latest_versions(payments: DataFrame) -> DataFrame:
    """One row per TransactionId: the latest-loaded version (all 15 columns)."""
    order = Window.partitionBy("TransactionId").orderBy(
        *[F.col(c).desc_nulls_last() for c in VERSION_ORDER])
    return (payments.withColumn("__rn", F.row_number().over(order))
            .where(F.col("__rn") == 1).drop("__rn"))


def version() -> Column:
    """A payment row as one value; the greatest of a transaction is its latest version."""
    return F.struct(*VERSION_ORDER)


def merged_versions(rows: DataFrame) -> DataFrame:
    """Latest version per TransactionId (null ids are one) and the sum of its ``n_rows``."""
    return rows.groupBy("TransactionId").agg(F.max(version()).alias("version"), F.sum("n_rows").alias("n_rows")).select(
        "TransactionId", "version.*", "n_rows")


def counted_versions(payments: DataFrame) -> DataFrame:
    """Latest version per TransactionId and the number of its rows, repeats included."""
    return merged_versions(payments.withColumn("n_rows", F.lit(1)))


def checked(versions: DataFrame) -> DataFrame:
    """Versions with ``reasons``, ``raw_time`` and the parsed event time."""
    return versions.withColumn("reasons", rejection_reasons()).withColumn("raw_time", F.col(EVENT_TIME)) \
        .withColumn(EVENT_TIME, parse_event_time(EVENT_TIME))


def clean_from_checked(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") == 0).select(*PAYMENT_COLUMNS)


def quarantine_from_checked(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS)


def clean_payments(payments: DataFrame) -> DataFrame:
    """The clean typed log: one row per TransactionId whose latest version is valid."""
    return clean_from_checked(checked(latest_versions(payments)))


def quarantine_payments(payments: DataFrame) -> DataFrame:
    """Transactions whose latest version fails validation, with reasons and row counts."""
    return quarantine_from_checked(checked(counted_versions(payments)))


def write_ingest(payments: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the clean log and the quarantine table, and return the clean log as written.

    The checked versions are written once (partitioned by validity) to
    ``<clean_path>_checked``; both outputs are then written from that table, so the
    dedup shuffle runs once. Rerunning overwrites both outputs with the same rows.
    """
    spark, staged = payments.sparkSession, clean_path.rstrip("/") + "_checked"
    versions = checked(counted_versions(payments)).withColumn("valid", F.size("reasons") == 0)
    versions.write.mode("overwrite").partitionBy("valid").parquet(staged)
    stored = spark.read.schema(versions.schema).parquet(staged)
    valid = F.col("valid")
    stored.where(valid).select(*PAYMENT_COLUMNS).write.mode("overwrite").parquet(clean_path)
    quarantine_from_checked(stored.where(~valid)).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.schema(CLEAN_PAYMENTS_SCHEMA).parquet(clean_path)
