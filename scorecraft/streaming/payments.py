"""Streaming ingest of the payment log, with incremental customer features and daily spend.

The log is read as a file stream (new Parquet files as they land, in arrival order).
Every micro-batch appends to these tables (see ``sources.batches``):

- ``versions``: the latest version of each transaction in the batch and its row count. If it
  arrived more than 15 days after its event, daily spend ignores it; the latest version that
  did not stands beside it as ``timely``;
- ``changes``: the valid rows that the batch brought or replaced;
- ``customer_sums``, ``customer_values``: what these change in each customer's features; see
  ``customer_state``;
- ``daily_changes``: what the batch changed in daily spend.

To find the versions that it replaces, a batch reads only the buckets that its own
transaction ids fall into. What a batch writes depends only on the batch and on earlier
ones. A batch that runs again after a stop, wherever it stopped, replaces what it had
written and counts nothing twice.

When later batches have grown to a share of what was summed up before, all are summed up
into a new generation. Beside the tables above it has the finished ones: ``clean``,
``quarantine``, ``customers``, ``daily_spend``. So every row is rewritten a few times in its
life, and not once per batch. Readers take the finished tables and merge what changed since.
A stop on the way leaves an unfinished generation that nobody reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft import storage
from scorecraft.columns import EVENT_TIME, FEATURE_COLUMNS, KEY
from scorecraft.functions import elapsed_days
from scorecraft.operators import customer as cust
from scorecraft.operators import customer_state as cstate
from scorecraft.operators.monitoring import arrived_in_time
from scorecraft.sources import ingest
from scorecraft.sources.batches import BatchTable, latest_generation, publish_generation
from scorecraft.sources.schemas import PAYMENTS_SCHEMA

DAILY_TOTALS = ["n", "debit_total", "credit_total"]


def read_payment_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                        files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAYMENTS_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _timely() -> Column:
    """The latest version that counts for daily spend, of a row that may have one beside it."""
    return F.when(arrived_in_time(), ingest.version()).otherwise(F.col("timely"))


def merged_in_buckets(rows: DataFrame) -> DataFrame:
    """One row per transaction, as in ``versions``. Rows are sent once, to their ``bucket``."""
    merged = rows.repartition("bucket").groupBy("bucket", "TransactionId").agg(
        F.max(ingest.version()).alias("version"), F.sum("n_rows").alias("n_rows"), F.max(_timely()).alias("timely"))
    latest = merged.select("bucket", "TransactionId", "version.*", "n_rows", "timely")
    return latest.withColumn("timely", F.when(~arrived_in_time(), F.col("timely")))


def timely_versions(versions: DataFrame) -> DataFrame:
    """The latest version of each transaction in each batch that counts for daily spend."""
    latest = versions.where(arrived_in_time()).select("batch", "TransactionId", *ingest.VERSION_ORDER)
    return latest.unionByName(versions.where("timely is not null").select("batch", "TransactionId", "timely.*"))


def signed_changes(stored: DataFrame, batch_id: int) -> DataFrame:
    """Clean rows that a batch brought (sign 1) or replaced (sign -1).

    A transaction that was sent again without a change gives no row. ``stored`` has one row
    for each transaction of a batch, so without earlier batches there is nothing to compare.
    """
    new, earlier = stored.where(F.col("batch") == batch_id), stored.where(F.col("batch") < batch_id)
    if earlier.isEmpty():
        return ingest.checked(new.select("TransactionId", F.lit(1).alias("sign"), *ingest.VERSION_ORDER)).where(F.size("reasons") == 0)
    old = earlier.join(new.select("TransactionId"), "TransactionId", "left_semi")
    both = old.unionByName(new).groupBy("TransactionId").agg(
        F.max(F.when(F.col("batch") < batch_id, ingest.version())).alias("before"), F.max(ingest.version()).alias("after"))
    content = lambda version: F.col(version).dropFields("loaded_at")
    signed = F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(version).alias("version")) for sign, version in ((-1, "before"), (1, "after"))])
    rows = both.where(~content("before").eqNullSafe(content("after"))).select("TransactionId", F.inline(signed))
    return ingest.checked(rows.where("version is not null").select("TransactionId", "sign", "version.*")).where(F.size("reasons") == 0)


def _daily(rows: DataFrame) -> DataFrame:
    return rows.groupBy(KEY, "day").agg(*[F.sum(c).alias(c) for c in DAILY_TOTALS])


class PaymentState:
    """The tables that one payment stream keeps under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root, self.buckets = spark, root, buckets
        self._open(latest_generation(spark, root))

    def _open(self, generation: int) -> None:
        self.generation = generation
        table = lambda name, by=None: BatchTable(self.spark, f"{self.root}/through={generation}/{name}", by, self.buckets)
        self.versions, self.changes = table("versions", "TransactionId"), table("changes")
        self.customer_sums, self.customer_values, self.daily_changes = map(table, ("customer_sums", "customer_values", "daily_changes"))

    def _finished(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/through={self.generation}/{name}")

    def _merged(self, name: str, changes: DataFrame, keys: list[str], current) -> DataFrame:
        """A finished table in which the rows of all keys that changed since are worked out anew."""
        if self.generation < 0:
            return current(lambda rows: rows)
        changed = changes.where(F.col("batch") > self.generation).select(*keys).distinct().checkpoint(eager=True)
        if changed.isEmpty():
            return self._finished(name)
        same = [F.col(f"changed.{k}").eqNullSafe(F.col(f"rows.{k}")) for k in keys]
        pick = lambda how: lambda rows: rows.alias("rows").join(changed.alias("changed"), same, how)
        fresh = current(pick("left_semi"))
        return pick("left_anti")(self._finished(name)).select(*fresh.columns).unionByName(fresh)

    def _checked(self, only) -> DataFrame:
        return ingest.checked(ingest.merged_versions(only(self.versions.read())))

    def clean(self) -> DataFrame:
        return self._merged("clean", self.versions.read(), ["TransactionId"], lambda only: ingest.clean_from_checked(self._checked(only)))

    def quarantine(self) -> DataFrame:
        return self._merged("quarantine", self.versions.read(), ["TransactionId"], lambda only: ingest.quarantine_from_checked(self._checked(only)))

    def _customers(self, only) -> DataFrame:
        totals = cstate.customer_totals(only(self.customer_sums.read()), self.clean())
        return cstate.features_from_totals(totals, cstate.value_totals(only(self.customer_values.read())))

    def customer_features(self) -> DataFrame:
        features = self._merged("customers", self.customer_sums.read(), [KEY], self._customers)
        return cust.with_snapshot(features, None).select(
            KEY, elapsed_days(F.col("snapshot"), F.col("last_event")).alias("Recency"), *FEATURE_COLUMNS[1:])

    def daily_spend(self) -> DataFrame:
        return self._merged("daily_spend", self.daily_changes.read(), [KEY, "day"], lambda only: _daily(only(self.daily_changes.read())).where("n > 0"))

    def ingest_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*ingest.PAYMENT_COLUMNS).withColumns({"bucket": self.versions.bucket(), "n_rows": F.lit(1)})
        self.versions.write(merged_in_buckets(rows.withColumn("timely", F.when(F.lit(False), ingest.version()))), batch_id)
        stored = self.versions.beside(batch_id)
        self.changes.write(signed_changes(stored, batch_id).select("sign", KEY, EVENT_TIME, "Amount", "Value", "ProductCategory", "ChannelId"), batch_id)
        signed = self.changes.read().where(F.col("batch") == batch_id)
        self.customer_sums.write(cstate.changed_sums(signed), batch_id)
        self.customer_values.write(cstate.changed_values(signed), batch_id)
        self._add_daily_changes(stored, batch_id)

    def _add_daily_changes(self, stored: DataFrame, batch_id: int) -> None:
        """Payments that the batch adds to a day, and those that it takes off one.

        New payments stop counting for a day 15 days after it ends. A correction that moves a
        payment to a later day still takes it off its old one, so it never counts twice.
        """
        sign, amount = F.col("sign"), F.col("Amount")
        self.daily_changes.write(_daily(signed_changes(timely_versions(stored), batch_id).select(
            KEY, F.to_date(EVENT_TIME).alias("day"), sign.alias("n"), (sign * F.greatest(amount, F.lit(0.0))).alias("debit_total"),
            (sign * F.greatest(-amount, F.lit(0.0))).alias("credit_total"))), batch_id)

    def sum_up(self) -> None:
        """Write a new generation from all batches so far, then use it."""
        versions = self.versions.read()
        first, through = versions.agg(F.min("batch"), F.max("batch")).first()
        new = PaymentState(self.spark, self.root, self.buckets)
        new._open(through)
        # The rows of a single batch are merged already and lie in their buckets.
        new.versions.write(versions.drop("batch") if first == through else merged_in_buckets(versions), through)
        checked = ingest.checked(new.versions.read())
        finished = {"clean": ingest.clean_from_checked(checked), "quarantine": ingest.quarantine_from_checked(checked)}
        for name, rows in finished.items():
            rows.write.mode("overwrite").parquet(f"{self.root}/through={through}/{name}")
        new.customer_sums.write(cstate.customer_totals(self.customer_sums.read(), new._finished("clean")), through)
        new.customer_values.write(cstate.value_totals(self.customer_values.read()), through)
        new.daily_changes.write(_daily(self.daily_changes.read()).where("n > 0"), through)
        finished |= {"customers": cstate.features_from_totals(new.customer_sums.read(), new.customer_values.read()),
                     "daily_spend": new.daily_changes.read().drop("batch")}
        for name in ("customers", "daily_spend"):
            finished[name].write.mode("overwrite").parquet(f"{self.root}/through={through}/{name}")
        publish_generation(self.spark, self.root, through, list(finished))
        self._open(through)

    def sum_up_if_grown(self, share: float = 0.25) -> None:
        """Sum up once the batches since hold more than ``share`` of the rows before them."""
        counts = self.versions.read().agg(
            F.count_if(F.col("batch") <= self.generation).alias("before"), F.count_if(F.col("batch") > self.generation).alias("since")).first()
        if counts.since > share * counts.before:
            self.sum_up()


def run_payment_stream(spark: SparkSession, source: DataFrame, state_root: str, checkpoint: str) -> PaymentState:
    """Process everything available now, then stop; rerun to pick up newly landed files."""
    state = PaymentState(spark, state_root)
    query = (source.writeStream.foreachBatch(state.ingest_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if storage.exists(spark, state.versions.path):
        state.sum_up_if_grown()
    return state
