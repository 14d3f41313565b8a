"""Customer aggregates as pipeline stages: from clean transactions to one row per customer.

In front of a fitted encoder and classifier, such a stage makes one stored pipeline that
leads from raw transactions to a probability. Each stage takes the columns of the clean log
that it aggregates, and learns nothing. The time that history is measured from is a
parameter, ``snapshot``, given when a log is transformed:

    pipeline.transform(log, {pipeline.stages[0].snapshot: "2025-03-01 00:00:00"})
"""

from __future__ import annotations

import datetime as dt

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from scorecraft.operators import customer as cust


def _time_text(value) -> str:
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value).isoformat(sep=" ")
    raise TypeError(f"a snapshot is a time or its text, not {value!r}")


class _AtSnapshot(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    snapshot = Param(Params._dummy(), "snapshot", "time that history is measured from", typeConverter=_time_text)

    @keyword_only
    def __init__(self, snapshot=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _time(self) -> str:
        if not self.isDefined(self.snapshot):
            raise ValueError("set the snapshot that history is measured from")
        return self.getOrDefault(self.snapshot)


class CustomerRfm(_AtSnapshot):
    """CustomerId, Recency, Frequency, Monetary."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return cust.customer_rfm(dataset, self._time())


class CustomerBehaviour(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """CustomerId and the 16 behaviour aggregates, which need no snapshot."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return cust.behaviour_features(dataset)


class CustomerFeatures(_AtSnapshot):
    """Both in one aggregate, with the mean absolute amount that credit limits are based on."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return cust.customer_features(dataset, self._time(), keep=["mean_abs_amount"])
