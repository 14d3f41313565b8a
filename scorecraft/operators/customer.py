"""Per-customer features from the clean payment log.

Everything a customer needs -- last and first event, frequency, monetary value, the 16
behaviour aggregates and the mean absolute amount -- comes out of ONE ``groupBy`` on the
key. All aggregates are partial (map-side) aggregates, so the heavy customer is reduced
before the shuffle: each map task sends one small row per customer. Distinct counts use
``collect_set`` over small domains (categories, channels, months), which needs one
exchange instead of the ``Expand`` that several ``count(DISTINCT)`` would plan.

Recency needs the snapshot, by default the latest event of the whole log. That is a
one-row aggregate over the (much smaller) customer table, joined back as a broadcast
scalar, so the plan stays lazy and distributed.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecraft.columns import BEHAVIOUR_COLUMNS, EVENT_TIME, FEATURE_COLUMNS, KEY
from scorecraft.functions import calendar_days, elapsed_days

Snapshot = "dt.datetime | str | Column | None"


def behaviour_aggregates(ts: str = EVENT_TIME) -> list[Column]:
    """The 16 behaviour aggregates, named and typed as the feature table expects."""
    t = F.col(ts)
    return [
        F.sum("Amount").alias("Amount_sum"),
        F.avg("Amount").alias("Amount_mean"),
        F.stddev_samp("Amount").alias("Amount_std"),
        F.min("Amount").alias("Amount_min"),
        F.max("Amount").alias("Amount_max"),
        F.sum("Value").alias("Value_sum"),
        F.avg("Value").alias("Value_mean"),
        F.size(F.collect_set("ProductCategory")).cast("long").alias("ProductCategory_nunique"),
        F.mode("ProductCategory", True).alias("ProductCategory_mode"),
        F.size(F.collect_set("ChannelId")).cast("long").alias("ChannelId_nunique"),
        F.mode("ChannelId", True).alias("ChannelId_mode"),
        F.avg(F.hour(t)).alias("TransactionHour_mean"),
        F.stddev_samp(F.hour(t)).alias("TransactionHour_std"),
        F.avg(F.dayofmonth(t)).alias("TransactionDay_mean"),
        F.size(F.collect_set(F.month(t))).cast("long").alias("TransactionMonth_nunique"),
        F.max(F.year(t)).alias("TransactionYear_max"),
    ]


def rfm_aggregates(ts: str = EVENT_TIME) -> list[Column]:
    amount = F.col("Amount")
    return [
        F.max(ts).alias("last_event"),
        F.count(F.lit(1)).alias("Frequency"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("Monetary"),
    ]


def customer_aggregates(clean: DataFrame, keys: Sequence[str] = (KEY,),
                        extra: Iterable[Column] = ()) -> DataFrame:
    """One row per key: ``last_event``, ``first_event``, RFM parts, behaviour, ``mean_abs_amount``."""
    return clean.groupBy(*keys).agg(
        *rfm_aggregates(),
        F.min(EVENT_TIME).alias("first_event"),
        *behaviour_aggregates(),
        F.avg(F.abs("Amount")).alias("mean_abs_amount"),
        *extra,
    )


def snapshot_time(clean: DataFrame) -> DataFrame:
    """One row: the latest clean event time, the clean row count and distinct customers."""
    return clean.agg(
        F.max(EVENT_TIME).alias("snapshot"),
        F.count(F.lit(1)).alias("n_transactions"),
        F.count_distinct(KEY).alias("n_customers"),
    )


def _snapshot_literal(snapshot) -> Column:
    if isinstance(snapshot, Column):
        return snapshot
    if isinstance(snapshot, str):
        return F.lit(snapshot).cast("timestamp_ntz")
    return F.lit(snapshot).cast("timestamp_ntz")


def with_snapshot(customers: DataFrame, snapshot=None, last_col: str = "last_event") -> DataFrame:
    """Attach a ``snapshot`` column: the given time, or the latest ``last_col`` overall."""
    if snapshot is not None:
        return customers.withColumn("snapshot", _snapshot_literal(snapshot))
    latest = customers.agg(F.max(last_col).alias("snapshot"))
    return customers.crossJoin(F.broadcast(latest))


def add_recency(customers: DataFrame, snapshot=None, calendar: bool = False) -> DataFrame:
    with_snap = with_snapshot(customers, snapshot)
    days = calendar_days if calendar else elapsed_days
    return with_snap.withColumn("Recency", days(F.col("snapshot"), F.col("last_event")))


def customer_rfm(clean: DataFrame, snapshot=None, calendar: bool = False) -> DataFrame:
    """Recency (whole elapsed days, floored), Frequency (rows) and Monetary (positive sum).

    ``calendar=True`` counts date changes instead of elapsed whole days.
    """
    agg = clean.groupBy(KEY).agg(*rfm_aggregates())
    return add_recency(agg, snapshot, calendar).select(KEY, "Recency", "Frequency", "Monetary")


def behaviour_features(clean: DataFrame) -> DataFrame:
    return clean.groupBy(KEY).agg(*behaviour_aggregates()).select(KEY, *BEHAVIOUR_COLUMNS)


def customer_features(clean: DataFrame, snapshot=None, keep: Sequence[str] = ()) -> DataFrame:
    """RFM beside the 16 behaviour columns, one fused aggregate; ``keep`` adds extra columns."""
    agg = customer_aggregates(clean)
    return add_recency(agg, snapshot).select(KEY, *FEATURE_COLUMNS, *keep)


def mean_abs_amount(clean: DataFrame) -> DataFrame:
    return clean.groupBy(KEY).agg(
        F.avg(F.abs("Amount")).alias("mean_abs_amount"),
        F.count(F.lit(1)).alias("n"),
    )


def join_recency_frequency(recency: DataFrame, frequency: DataFrame) -> DataFrame:
    """Inner join of separately computed recency and frequency tables on the key."""
    return recency.join(frequency, KEY, "inner")


def join_monetary(rf: DataFrame, monetary: DataFrame) -> DataFrame:
    """Left join of monetary value; customers without positive amounts get 0."""
    out = rf.join(monetary, KEY, "left")
    return out.fillna(0, subset=["Recency", "Frequency", "Monetary"])


def join_behaviour(rfm: DataFrame, behaviour: DataFrame) -> DataFrame:
    """RFM (and a label, if present) beside separately computed behaviour columns."""
    return rfm.join(behaviour, KEY, "left")


DEFAULT_MONTH_STARTS = [
    dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 1),
    dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1),
]


def point_in_time_rfm(clean: DataFrame, snapshots: Sequence[dt.datetime] | None = None) -> DataFrame:
    """RFM as it stood at each snapshot, over events strictly before it only.

    No event is copied per snapshot: one ``groupBy`` on the customer computes, for every
    snapshot ``s``, conditional aggregates over the events before ``s`` (a few columns per
    snapshot, all partial aggregates). The small per-customer row is then unpivoted with
    ``inline`` into one row per snapshot, dropping snapshots the customer had not reached.
    """
    snaps = sorted(snapshots or DEFAULT_MONTH_STARTS)
    t, amount = F.col(EVENT_TIME), F.col("Amount")
    aggs = []
    for j, s in enumerate(snaps):
        before = t < _snapshot_literal(s)
        aggs += [
            F.max(F.when(before, t)).alias(f"last_{j}"),
            F.count_if(before).alias(f"freq_{j}"),
            F.coalesce(F.sum(F.when(before & (amount > 0), amount)), F.lit(0.0)).alias(f"mon_{j}"),
        ]
    wide = clean.groupBy(KEY).agg(*aggs)
    rows = F.array(*[
        F.struct(_snapshot_literal(s).alias("snapshot"), F.col(f"last_{j}").alias("last_event"),
                 F.col(f"freq_{j}").alias("Frequency"), F.col(f"mon_{j}").alias("Monetary"))
        for j, s in enumerate(snaps)
    ])
    long = wide.select(KEY, F.inline(rows)).where(F.col("Frequency") > 0)
    return long.select(
        "snapshot", KEY,
        elapsed_days(F.col("snapshot"), F.col("last_event")).alias("Recency"),
        "Frequency", "Monetary",
    )
