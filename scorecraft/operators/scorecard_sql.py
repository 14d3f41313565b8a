"""DuckDB reference SQL for the account table and scorecard variables."""

from scorecraft.operators.customer_sql import ELAPSED_DAYS_SQL, RFM_CTE
from scorecraft.sources.ingest_sql import CLEAN_PAYMENTS_CTE

CURRENT_ACCOUNTS_CTE = """
acc_distinct AS (SELECT DISTINCT * FROM accounts),
acc_ranked AS (
  SELECT *, count(*) OVER (PARTITION BY AccountId) AS n_versions,
         row_number() OVER (PARTITION BY AccountId
                            ORDER BY updated_at DESC NULLS LAST, card_count DESC NULLS LAST,
                                     base_score DESC NULLS LAST) AS rn
  FROM acc_distinct),
acc_current AS (
  SELECT AccountId, CustomerId, registered_at, card_count, base_score, updated_at, n_versions
  FROM acc_ranked WHERE rn = 1)
"""

ACCOUNT_CURRENT_SQL = "WITH " + CURRENT_ACCOUNTS_CTE + "SELECT * FROM acc_current"

BASIC_VARIABLES_SQL = CLEAN_PAYMENTS_CTE + ", " + CURRENT_ACCOUNTS_CTE + """,
snap AS (SELECT max(TransactionStartTime) AS snapshot FROM clean),
tx AS (SELECT CustomerId, count(*) AS trans_count, avg(Amount) AS avg_transaction,
              max(Amount) AS max_transaction,
              avg(CASE WHEN ChannelId = 'card' THEN 1.0 ELSE 0.0 END) AS credit_debit_ratio
       FROM clean GROUP BY CustomerId),
acc AS (SELECT CustomerId, max(base_score) AS basic_score, CAST(sum(card_count) AS BIGINT) AS card_count,
               min(registered_at) AS first_registered
        FROM acc_current GROUP BY CustomerId)
SELECT tx.CustomerId, basic_score,
       """ + ELAPSED_DAYS_SQL.format(a="(SELECT snapshot FROM snap)", b="first_registered") + """ AS reg_days,
       trans_count, avg_transaction, max_transaction, credit_debit_ratio, acc.card_count
FROM tx LEFT JOIN acc USING (CustomerId)
"""

RFMS_BY_CATEGORY_SQL = CLEAN_PAYMENTS_CTE + """,
snap AS (SELECT max(TransactionStartTime) AS snapshot FROM clean),
cats AS (SELECT unnest(['airtime', 'financial_services', 'utility_bill', 'data_bundles', 'tv',
                        'transport', 'ticket', 'movies', 'retail', 'loan_repayment']) AS category),
custs AS (SELECT DISTINCT CustomerId FROM clean),
per AS (SELECT CustomerId, ProductCategory AS category, max(TransactionStartTime) AS last_t,
               count(*) AS frequency, avg(Amount) AS monetary_mean, stddev_samp(Amount) AS amount_std
        FROM clean GROUP BY ALL)
SELECT c.CustomerId, k.category,
       """ + ELAPSED_DAYS_SQL.format(a="(SELECT snapshot FROM snap)", b="per.last_t") + """ AS recency,
       coalesce(per.frequency, 0) AS frequency, per.monetary_mean, per.amount_std
FROM custs c CROSS JOIN cats k LEFT JOIN per ON per.CustomerId = c.CustomerId AND per.category = k.category
"""

RISK_RULE_FLAGS_SQL = CLEAN_PAYMENTS_CTE + """,
snap AS (SELECT max(TransactionStartTime) AS snapshot FROM clean),
c AS (SELECT CustomerId,
             """ + ELAPSED_DAYS_SQL.format(a="(SELECT snapshot FROM snap)", b="max(TransactionStartTime)") + """ AS recency_days,
             greatest(1.0, """ + ELAPSED_DAYS_SQL.format(a="(SELECT snapshot FROM snap)", b="min(TransactionStartTime)") + """ / 30.0) AS months,
             count(*) AS freq, avg(abs(Amount)) AS m
      FROM clean GROUP BY CustomerId)
SELECT CustomerId, recency_days, months, freq / months AS per_month, recency_days > 30 AS stale,
       freq / months < 2 AS infrequent, m < 10 AS small
FROM c
"""

LOG_MONETARY_SQL = RFM_CTE + """,
b AS (SELECT CustomerId, sum(Amount) AS Amount_sum, avg(Amount) AS Amount_mean, min(Amount) AS Amount_min,
             max(Amount) AS Amount_max, sum(Value) AS Value_sum, avg(Value) AS Value_mean
      FROM clean GROUP BY CustomerId)
SELECT CustomerId,
       sign(Monetary) * ln(1 + abs(Monetary)) AS Monetary,
       sign(Amount_sum) * ln(1 + abs(Amount_sum)) AS Amount_sum,
       sign(Amount_mean) * ln(1 + abs(Amount_mean)) AS Amount_mean,
       sign(Amount_min) * ln(1 + abs(Amount_min)) AS Amount_min,
       sign(Amount_max) * ln(1 + abs(Amount_max)) AS Amount_max,
       sign(Value_sum) * ln(1 + abs(Value_sum)) AS Value_sum,
       sign(Value_mean) * ln(1 + abs(Value_mean)) AS Value_mean
FROM rfm JOIN b USING (CustomerId)
"""
