"""DuckDB reference SQL for the per-customer feature queries."""

from scorecraft.sources.ingest_sql import CLEAN_PAYMENTS_CTE

# Whole elapsed days from b to a, floored.
ELAPSED_DAYS_SQL = "CAST(floor(epoch_us({a} - {b}) / 86400000000.0) AS BIGINT)"

RFM_CTE = CLEAN_PAYMENTS_CTE + """,
snap AS (SELECT max(TransactionStartTime) AS snapshot FROM clean),
rfm AS (
  SELECT CustomerId,
         """ + ELAPSED_DAYS_SQL.format(a="(SELECT snapshot FROM snap)", b="max(TransactionStartTime)") + """ AS Recency,
         count(*) AS Frequency,
         coalesce(sum(CASE WHEN Amount > 0 THEN Amount END), 0.0) AS Monetary
  FROM clean GROUP BY CustomerId
)
"""

SNAPSHOT_TIME_SQL = CLEAN_PAYMENTS_CTE + """
SELECT max(TransactionStartTime) AS snapshot, count(*) AS n_transactions,
       count(DISTINCT CustomerId) AS n_customers
FROM clean
"""

CUSTOMER_RFM_SQL = RFM_CTE + "SELECT * FROM rfm"

RFM_CALENDAR_RECENCY_SQL = CLEAN_PAYMENTS_CTE + """,
snap AS (SELECT max(TransactionStartTime) AS snapshot FROM clean)
SELECT CustomerId,
       CAST(date_diff('day', CAST(max(TransactionStartTime) AS DATE),
                      CAST((SELECT snapshot FROM snap) AS DATE)) AS BIGINT) AS Recency,
       count(*) AS Frequency,
       coalesce(sum(CASE WHEN Amount > 0 THEN Amount END), 0.0) AS Monetary
FROM clean GROUP BY CustomerId
"""

BEHAVIOUR_CTE = """,
cat_counts AS (
  SELECT CustomerId, ProductCategory AS v, count(*) AS n FROM clean GROUP BY ALL
),
cat_mode AS (
  SELECT CustomerId, arg_min(v, (-n, v)) AS ProductCategory_mode FROM cat_counts GROUP BY CustomerId
),
chan_counts AS (
  SELECT CustomerId, ChannelId AS v, count(*) AS n FROM clean GROUP BY ALL
),
chan_mode AS (
  SELECT CustomerId, arg_min(v, (-n, v)) AS ChannelId_mode FROM chan_counts GROUP BY CustomerId
),
behaviour AS (
  SELECT c.CustomerId,
         sum(Amount) AS Amount_sum, avg(Amount) AS Amount_mean, stddev_samp(Amount) AS Amount_std,
         min(Amount) AS Amount_min, max(Amount) AS Amount_max,
         sum(Value) AS Value_sum, avg(Value) AS Value_mean,
         count(DISTINCT ProductCategory) AS ProductCategory_nunique,
         any_value(m1.ProductCategory_mode) AS ProductCategory_mode,
         count(DISTINCT ChannelId) AS ChannelId_nunique,
         any_value(m2.ChannelId_mode) AS ChannelId_mode,
         avg(hour(TransactionStartTime)) AS TransactionHour_mean,
         stddev_samp(hour(TransactionStartTime)) AS TransactionHour_std,
         avg(day(TransactionStartTime)) AS TransactionDay_mean,
         count(DISTINCT month(TransactionStartTime)) AS TransactionMonth_nunique,
         CAST(max(year(TransactionStartTime)) AS INTEGER) AS TransactionYear_max
  FROM clean c JOIN cat_mode m1 USING (CustomerId) JOIN chan_mode m2 USING (CustomerId)
  GROUP BY c.CustomerId
)
"""

BEHAVIOUR_FEATURES_SQL = CLEAN_PAYMENTS_CTE + BEHAVIOUR_CTE + "SELECT * FROM behaviour"

CUSTOMER_FEATURES_SQL = RFM_CTE + BEHAVIOUR_CTE + """
SELECT r.CustomerId, Recency, Frequency, Monetary, Amount_sum, Amount_mean, Amount_std,
       Amount_min, Amount_max, Value_sum, Value_mean, ProductCategory_nunique,
       ProductCategory_mode, ChannelId_nunique, ChannelId_mode, TransactionHour_mean,
       TransactionHour_std, TransactionDay_mean, TransactionMonth_nunique, TransactionYear_max
FROM rfm r JOIN behaviour b USING (CustomerId)
"""

MEAN_ABS_AMOUNT_SQL = CLEAN_PAYMENTS_CTE + """
SELECT CustomerId, avg(abs(Amount)) AS mean_abs_amount, count(*) AS n FROM clean GROUP BY CustomerId
"""

POINT_IN_TIME_RFM_SQL = CLEAN_PAYMENTS_CTE + """,
snaps AS (
  SELECT unnest([TIMESTAMP '2024-12-01', TIMESTAMP '2025-01-01',
                 TIMESTAMP '2025-02-01', TIMESTAMP '2025-03-01']) AS snapshot
)
SELECT s.snapshot, CustomerId,
       """ + ELAPSED_DAYS_SQL.format(a="s.snapshot", b="max(TransactionStartTime)") + """ AS Recency,
       count(*) AS Frequency,
       coalesce(sum(CASE WHEN Amount > 0 THEN Amount END), 0.0) AS Monetary
FROM clean JOIN snaps s ON TransactionStartTime < s.snapshot
GROUP BY s.snapshot, CustomerId
"""
