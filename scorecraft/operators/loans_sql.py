"""DuckDB reference SQL for the loan queries."""

from scorecraft.operators.customer_sql import ELAPSED_DAYS_SQL
from scorecraft.sources.ingest_sql import CLEAN_PAYMENTS_CTE

OUTCOMES_CTE = """
paid AS (
  SELECT r.LoanId, sum(r.amount) AS paid
  FROM (SELECT DISTINCT * FROM repayments) r JOIN loans l ON r.LoanId = l.LoanId AND r.paid_at <= l.due_at + INTERVAL 90 DAY
  GROUP BY r.LoanId
),
outcomes AS (
  SELECT l.LoanId, CustomerId, issued_at, principal, amount_due, CAST(coalesce(paid, 0) AS BIGINT) AS paid_in_time,
         CAST(greatest(amount_due - coalesce(paid, 0), 0) AS BIGINT) AS shortfall,
         CAST(amount_due > coalesce(paid, 0) AS INTEGER) AS defaulted
  FROM loans l LEFT JOIN paid p ON l.LoanId = p.LoanId
)
"""

LOAN_OUTCOMES_SQL = "WITH " + OUTCOMES_CTE + "SELECT * FROM outcomes"

TRAINING_SET_CTE = CLEAN_PAYMENTS_CTE + "," + OUTCOMES_CTE + """,
known AS (SELECT o.LoanId, o.issued_at, c.* FROM outcomes o JOIN clean c ON o.CustomerId = c.CustomerId AND c.TransactionStartTime < o.issued_at),
category AS (SELECT LoanId, arg_min(v, (-n, v)) AS v FROM (SELECT LoanId, ProductCategory AS v, count(*) AS n FROM known GROUP BY ALL) GROUP BY LoanId),
channel AS (SELECT LoanId, arg_min(v, (-n, v)) AS v FROM (SELECT LoanId, ChannelId AS v, count(*) AS n FROM known GROUP BY ALL) GROUP BY LoanId),
history AS (
  SELECT LoanId, """ + ELAPSED_DAYS_SQL.format(a="any_value(issued_at)", b="max(TransactionStartTime)") + """ AS Recency, count(*) AS Frequency,
         sum(CASE WHEN Amount > 0 THEN Amount END) AS Monetary, sum(Amount) AS Amount_sum, avg(Amount) AS Amount_mean,
         stddev_samp(Amount) AS Amount_std, min(Amount) AS Amount_min, max(Amount) AS Amount_max, sum(Value) AS Value_sum, avg(Value) AS Value_mean,
         avg(hour(TransactionStartTime)) AS TransactionHour_mean, stddev_samp(hour(TransactionStartTime)) AS TransactionHour_std,
         avg(day(TransactionStartTime)) AS TransactionDay_mean, count(DISTINCT month(TransactionStartTime)) AS TransactionMonth_nunique
  FROM known GROUP BY LoanId
),
training AS (
  SELECT o.LoanId, CustomerId, issued_at, Recency, coalesce(Frequency, 0) AS Frequency, coalesce(Monetary, 0.0) AS Monetary,
         Amount_sum, Amount_mean, Amount_std, Amount_min, Amount_max, Value_sum, Value_mean, TransactionHour_mean, TransactionHour_std,
         TransactionDay_mean, TransactionMonth_nunique, g.v AS ProductCategory_mode, c.v AS ChannelId_mode, defaulted
  FROM outcomes o LEFT JOIN history h ON o.LoanId = h.LoanId LEFT JOIN category g ON o.LoanId = g.LoanId LEFT JOIN channel c ON o.LoanId = c.LoanId
)
"""

LOAN_TRAINING_SET_SQL = TRAINING_SET_CTE + "SELECT * FROM training"
