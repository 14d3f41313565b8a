"""Spark jobs against DuckDB reference SQL on the sf0.01 tables."""

import pytest

from scorecraft import jobs
from scorecraft.operators import customer_sql, profiling_sql, scorecard_sql
from scorecraft.sources import ingest_sql
from tests.oracle import assert_matches

CASES = [
    ("ingest_payments", ingest_sql.INGEST_PAYMENTS_SQL, "TransactionId"),
    ("quarantine_payments", ingest_sql.QUARANTINE_PAYMENTS_SQL, "TransactionId"),
    ("snapshot_time", customer_sql.SNAPSHOT_TIME_SQL, "snapshot"),
    ("customer_rfm", customer_sql.CUSTOMER_RFM_SQL, "CustomerId"),
    ("rfm_calendar_recency", customer_sql.RFM_CALENDAR_RECENCY_SQL, "CustomerId"),
    ("behaviour_features", customer_sql.BEHAVIOUR_FEATURES_SQL, "CustomerId"),
    ("customer_features", customer_sql.CUSTOMER_FEATURES_SQL, "CustomerId"),
    ("mean_abs_amount", customer_sql.MEAN_ABS_AMOUNT_SQL, "CustomerId"),
    ("point_in_time_rfm", customer_sql.POINT_IN_TIME_RFM_SQL, ["snapshot", "CustomerId"]),
    ("missing_profile", profiling_sql.MISSING_PROFILE_SQL, "column"),
    ("category_share", profiling_sql.CATEGORY_SHARE_SQL, "ProductCategory"),
    ("channel_share", profiling_sql.CHANNEL_SHARE_SQL, "ChannelId"),
    ("fraud_counts", profiling_sql.FRAUD_COUNTS_SQL, "FraudResult"),
    ("amount_histogram", profiling_sql.AMOUNT_HISTOGRAM_SQL, "bin"),
    ("amount_density", profiling_sql.AMOUNT_DENSITY_SQL, "k"),
    ("hourly_volume", profiling_sql.HOURLY_VOLUME_SQL, "hour"),
    ("weekday_volume", profiling_sql.WEEKDAY_VOLUME_SQL, "day_number"),
    ("correlation_matrix", profiling_sql.CORRELATION_MATRIX_SQL, ["x", "y"]),
    ("amount_outliers", profiling_sql.AMOUNT_OUTLIERS_SQL, "n"),
    ("duplicate_transactions", profiling_sql.DUPLICATE_TRANSACTIONS_SQL, "TransactionId"),
    ("fraud_rate_by_category", profiling_sql.FRAUD_RATE_BY_CATEGORY_SQL, "ProductCategory"),
    ("account_current", scorecard_sql.ACCOUNT_CURRENT_SQL, "AccountId"),
    ("basic_variables", scorecard_sql.BASIC_VARIABLES_SQL, "CustomerId"),
    ("rfms_by_category", scorecard_sql.RFMS_BY_CATEGORY_SQL, ["CustomerId", "category"]),
    ("risk_rule_flags", scorecard_sql.RISK_RULE_FLAGS_SQL, "CustomerId"),
    ("log_monetary", scorecard_sql.LOG_MONETARY_SQL, "CustomerId"),
    ("stream_ingest_payments", ingest_sql.INGEST_PAYMENTS_SQL, "TransactionId"),
    ("incremental_customer_features", customer_sql.CUSTOMER_FEATURES_SQL, "CustomerId"),
    ("daily_customer_spend", profiling_sql.DAILY_CUSTOMER_SPEND_SQL, ["CustomerId", "day"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf01, name, sql, key):
    assert_matches(getattr(jobs, name)(spark, sf01), sf01, sql, key)
