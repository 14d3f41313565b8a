"""Ingest of odd rows, made up for the test."""

import datetime as dt

from scorecraft.sources import ingest
from scorecraft.sources.schemas import PAYMENTS_SCHEMA


def test_rows_without_an_id_are_counted_together(spark):
    names = [f.name for f in PAYMENTS_SCHEMA.fields]
    rows = [{"TransactionId": key, "CustomerId": customer, "loaded_at": dt.datetime(2025, 1, day)}
            for key, customer, day in ((None, "a", 1), (None, "b", 2), ("t", "c", 3))]
    payments = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], PAYMENTS_SCHEMA)
    found = {r.TransactionId: (r.CustomerId, r.n_rows) for r in ingest.quarantine_payments(payments).collect()}
    assert found == {None: ("b", 2), "t": ("c", 1)}
