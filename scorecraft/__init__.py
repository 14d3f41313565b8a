"""scorecraft: behavioural credit scoring on Spark.

From a payment-transaction log the package computes recency, frequency, monetary and
behavioural features per customer, manufactures a proxy risk label by clustering, trains
and compares classifiers with MLlib, and turns their probabilities into credit scores,
risk bands, recommended limits and per-feature explanations -- for whole tables or for a
stream of scoring requests -- along with profiling tables for the raw log.

Every operator is a ``DataFrame -> DataFrame`` function (or a ``pyspark.ml`` estimator)
so Catalyst plans the work; ``scorecraft.jobs`` wires them to the stored tables.
"""

__version__ = "0.3.1"
