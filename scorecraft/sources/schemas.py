"""Explicit schemas of the raw inputs; nothing is inferred."""

from pyspark.sql import types as T

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("TransactionId", T.StringType()),
    T.StructField("AccountId", T.StringType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("CurrencyCode", T.StringType()),
    T.StructField("CountryCode", T.StringType()),
    T.StructField("ProviderId", T.StringType()),
    T.StructField("ProductId", T.StringType()),
    T.StructField("ProductCategory", T.StringType()),
    T.StructField("ChannelId", T.StringType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("Value", T.DoubleType()),
    T.StructField("TransactionStartTime", T.StringType()),
    T.StructField("PricingStrategy", T.StringType()),
    T.StructField("FraudResult", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# The clean log: the event time is parsed to a wall-clock timestamp.
CLEAN_PAYMENTS_SCHEMA = T.StructType([
    f if f.name != "TransactionStartTime" else T.StructField(f.name, T.TimestampNTZType())
    for f in PAYMENTS_SCHEMA.fields
])

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("AccountId", T.StringType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("registered_at", T.TimestampNTZType()),
    T.StructField("card_count", T.IntegerType()),
    T.StructField("base_score", T.DoubleType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

SCORE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

LOANS_SCHEMA = T.StructType([
    T.StructField("LoanId", T.StringType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("issued_at", T.TimestampNTZType()),
    T.StructField("due_at", T.TimestampNTZType()),
    T.StructField("principal", T.LongType()),
    T.StructField("amount_due", T.LongType()),
])

REPAYMENTS_SCHEMA = T.StructType([
    T.StructField("RepaymentId", T.StringType()),
    T.StructField("LoanId", T.StringType()),
    T.StructField("paid_at", T.TimestampNTZType()),
    T.StructField("amount", T.LongType()),
])

# A request body as parsed; a malformed body lands in _corrupt_record.
REQUEST_BODY_SCHEMA = T.StructType([
    T.StructField("transactions", T.ArrayType(T.StringType())),
    T.StructField("_corrupt_record", T.StringType()),
])

# An element of its transactions: every leaf is text so that quoted numbers and junk can be
# told apart afterwards.
TRANSACTION_SCHEMA = T.StructType([
    T.StructField(name, T.StringType())
    for name in [
        "TransactionId", "AccountId", "CustomerId", "CurrencyCode", "CountryCode",
        "ProviderId", "ProductId", "ProductCategory", "ChannelId", "Amount", "Value",
        "TransactionStartTime", "PricingStrategy", "FraudResult",
    ]
])
