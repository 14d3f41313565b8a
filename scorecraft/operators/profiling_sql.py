"""DuckDB reference SQL for the profiling and monitoring tables."""

from scorecraft.sources.ingest_sql import CLEAN_PAYMENTS_CTE, PARSE_TIME_SQL

MISSING_PROFILE_SQL = """
WITH t AS (SELECT count(*) AS total,
  count_if(TransactionId IS NULL) AS TransactionId, count_if(AccountId IS NULL) AS AccountId,
  count_if(CustomerId IS NULL) AS CustomerId, count_if(CurrencyCode IS NULL) AS CurrencyCode,
  count_if(CountryCode IS NULL) AS CountryCode, count_if(ProviderId IS NULL) AS ProviderId,
  count_if(ProductId IS NULL) AS ProductId, count_if(ProductCategory IS NULL) AS ProductCategory,
  count_if(ChannelId IS NULL) AS ChannelId, count_if(Amount IS NULL OR isnan(Amount)) AS Amount,
  count_if(Value IS NULL OR isnan(Value)) AS Value,
  count_if(TransactionStartTime IS NULL) AS TransactionStartTime,
  count_if(PricingStrategy IS NULL) AS PricingStrategy, count_if(FraudResult IS NULL) AS FraudResult,
  count_if(loaded_at IS NULL) AS loaded_at FROM payments)
SELECT "column", n_missing, 100.0 * n_missing / total AS pct_missing
FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (total)) INTO NAME "column" VALUE n_missing)
"""

SHARE_SQL = """
WITH total AS (SELECT count(*) AS t FROM payments),
c AS (SELECT {col}, count(*) AS n FROM payments WHERE {col} IS NOT NULL GROUP BY {col})
SELECT {col}, n, 100.0 * n / (SELECT t FROM total) AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, {col}) AS INTEGER) AS rank
FROM c
"""
CATEGORY_SHARE_SQL = SHARE_SQL.replace("{col}", "ProductCategory")
CHANNEL_SHARE_SQL = SHARE_SQL.replace("{col}", "ChannelId")

FRAUD_COUNTS_SQL = """
SELECT FraudResult, count(*) AS n FROM payments WHERE FraudResult IS NOT NULL GROUP BY FraudResult
"""

AMOUNT_HISTOGRAM_SQL = """
WITH x AS (SELECT Amount AS x FROM payments WHERE Amount IS NOT NULL AND NOT isnan(Amount)),
s AS (SELECT min(x) AS lo, max(x) AS hi, avg(x) AS mean_amount, (max(x) - min(x)) / 100.0 AS w FROM x),
g AS (SELECT CAST(floor((x - lo) / w) AS INTEGER) + 1 AS guess, x, lo, hi, w FROM x, s),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(greatest(
          CASE WHEN x < lo + (guess - 1) * w THEN guess - 1
               WHEN x >= lo + guess * w THEN guess + 1 ELSE guess END, 1), 100) END AS bin
      FROM g),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
grid AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 101) r(i), s WHERE s.hi <> s.lo OR i = 1)
SELECT grid.bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (grid.bin - 1) * w END AS lower,
       CASE WHEN hi = lo THEN hi ELSE lo + grid.bin * w END AS upper,
       CAST(coalesce(n, 0) AS BIGINT) AS n, mean_amount
FROM grid CROSS JOIN s LEFT JOIN c USING (bin)
"""

AMOUNT_DENSITY_SQL = """
WITH x AS (SELECT Amount AS x FROM payments WHERE Amount IS NOT NULL AND NOT isnan(Amount)),
s AS (SELECT min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd, count(*) AS n FROM x),
v AS (SELECT x, count(*) AS c FROM x GROUP BY x),
grid AS (SELECT CAST(k AS INTEGER) AS k, lo + k * (hi - lo) / 199.0 AS xk,
                sd * pow(n, -0.2) AS h, (hi - lo) / 100.0 AS w, n, sd
         FROM range(0, 200) r(k), s),
d AS (SELECT k, sum(c * exp(-0.5 * ((xk - x) / h) * ((xk - x) / h))) / sqrt(2 * pi()) AS ks
      FROM grid, v GROUP BY k)
SELECT grid.k, xk AS x, CASE WHEN n >= 2 AND sd > 0 THEN w / h * ks END AS density
FROM grid JOIN d USING (k)
"""

_PARSED = PARSE_TIME_SQL.replace("{t}", "TransactionStartTime")

HOURLY_VOLUME_SQL = """
WITH p AS (SELECT """ + _PARSED + """ AS ts FROM payments),
c AS (SELECT hour(ts) AS hour, count(*) AS n FROM p WHERE ts IS NOT NULL GROUP BY 1)
SELECT CAST(h AS INTEGER) AS hour, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM range(0, 24) r(h) LEFT JOIN c ON c.hour = h
"""

WEEKDAY_VOLUME_SQL = """
WITH p AS (SELECT """ + _PARSED + """ AS ts FROM payments),
c AS (SELECT isodow(ts) AS d, count(*) AS n FROM p WHERE ts IS NOT NULL GROUP BY 1),
days AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                               (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) v(day_number, weekday))
SELECT CAST(day_number AS INTEGER) AS day_number, weekday, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM days LEFT JOIN c ON c.d = day_number
"""

CORRELATION_MATRIX_SQL = """
WITH p AS (SELECT Amount, Value FROM payments),
pairs AS (
  SELECT 'Amount' AS x, 'Amount' AS y, Amount AS a, Amount AS b FROM p
  UNION ALL SELECT 'Amount', 'Value', Amount, Value FROM p
  UNION ALL SELECT 'Value', 'Amount', Value, Amount FROM p
  UNION ALL SELECT 'Value', 'Value', Value, Value FROM p),
ok AS (SELECT * FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL AND NOT isnan(a) AND NOT isnan(b))
SELECT x, y, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(a) > 0 AND stddev_samp(b) > 0
            THEN CASE WHEN x = y THEN 1.0 ELSE covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END
       END AS corr
FROM ok GROUP BY x, y
"""

AMOUNT_OUTLIERS_SQL = """
WITH x AS (SELECT Amount AS x FROM payments WHERE Amount IS NOT NULL AND NOT isnan(Amount)),
q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM x),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT n, q1, median, q3, lower_fence, upper_fence,
       (SELECT min(x) FROM x WHERE x >= lower_fence) AS lower_whisker,
       (SELECT max(x) FROM x WHERE x <= upper_fence) AS upper_whisker,
       (SELECT count(*) FROM x WHERE x < lower_fence) AS n_low,
       (SELECT count(*) FROM x WHERE x > upper_fence) AS n_high
FROM f
"""

DUPLICATE_TRANSACTIONS_SQL = """
WITH v AS (
  SELECT TransactionId, count(*) AS c, min(loaded_at) AS f, max(loaded_at) AS l
  FROM payments
  GROUP BY TransactionId, AccountId, CustomerId, CurrencyCode, CountryCode, ProviderId, ProductId,
           ProductCategory, ChannelId, Amount, Value, TransactionStartTime, PricingStrategy, FraudResult)
SELECT TransactionId, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_versions,
       count(*) > 1 AS conflicting, min(f) AS first_loaded_at, max(l) AS last_loaded_at
FROM v GROUP BY TransactionId HAVING sum(c) > 1
"""

FRAUD_RATE_BY_CATEGORY_SQL = CLEAN_PAYMENTS_CTE + """
SELECT ProductCategory, count(*) AS n, count_if(FraudResult = 1) AS n_fraud,
       count_if(FraudResult IS NULL) AS n_unknown,
       CASE WHEN count(*) - count_if(FraudResult IS NULL) > 0
            THEN count_if(FraudResult = 1) / (count(*) - count_if(FraudResult IS NULL)) END AS fraud_rate,
       coalesce(sum(CASE WHEN FraudResult = 1 THEN abs(Amount) END), 0.0) AS fraud_amount
FROM clean GROUP BY ProductCategory
"""

DAILY_CUSTOMER_SPEND_SQL = CLEAN_PAYMENTS_CTE.replace(
    "FROM payments\n),",
    "FROM payments WHERE NOT coalesce(loaded_at > " + PARSE_TIME_SQL.replace("{t}", "TransactionStartTime")
    + " + INTERVAL 15 DAY, false)\n),", 1) + """
SELECT CustomerId, CAST(TransactionStartTime AS DATE) AS day, count(*) AS n,
       coalesce(sum(CASE WHEN Amount > 0 THEN Amount END), 0.0) AS debit_total,
       coalesce(sum(CASE WHEN Amount < 0 THEN -Amount END), 0.0) AS credit_total
FROM clean GROUP BY ALL
"""
