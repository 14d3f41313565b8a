"""DuckDB reference SQL of the lending reports."""

PORTFOLIO_AT_RISK_SQL = """
WITH booked AS (SELECT DISTINCT RepaymentId, LoanId, paid_at, amount FROM repayments),
dates AS (SELECT make_timestamp(2025, m, 1, 0, 0, 0) AS as_of FROM range(1, 10) r(m)),
owed AS (
  SELECT as_of, l.LoanId, due_at, amount_due - coalesce(sum(b.amount), 0) AS owed
  FROM dates JOIN loans l ON l.issued_at < as_of LEFT JOIN booked b ON b.LoanId = l.LoanId AND b.paid_at < as_of
  GROUP BY as_of, l.LoanId, due_at, amount_due),
open AS (
  SELECT as_of, owed, CASE WHEN as_of <= due_at THEN 0 WHEN as_of - due_at <= INTERVAL 30 DAYS THEN 1
                           WHEN as_of - due_at <= INTERVAL 60 DAYS THEN 2 WHEN as_of - due_at <= INTERVAL 90 DAYS THEN 3 ELSE 4 END AS place
  FROM owed WHERE owed > 0),
sums AS (SELECT d.as_of, p.place, count(o.owed) AS n, coalesce(sum(o.owed), 0) AS owed
         FROM dates d CROSS JOIN range(0, 5) p(place) LEFT JOIN open o ON o.as_of = d.as_of AND o.place = p.place GROUP BY 1, 2)
SELECT as_of, ['current', 'to_30', 'to_60', 'to_90', 'over_90'][place + 1] AS overdue, n AS n_loans, CAST(owed AS BIGINT) AS outstanding,
       sum(owed) OVER (PARTITION BY as_of ORDER BY place DESC) / nullif(sum(owed) OVER (PARTITION BY as_of), 0) AS at_risk_share
FROM sums
"""
