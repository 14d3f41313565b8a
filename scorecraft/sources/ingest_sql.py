"""DuckDB reference SQL for the ingest rules, used to test the Spark jobs.

``CLEAN_PAYMENTS_CTE`` defines ``checked`` (the latest version of each transaction,
with its parsed time and validity) and ``clean`` (its valid rows) over a ``payments``
view; query SQL appends its own SELECT.
"""

# Accepted event-time text; group 1 date, 2 time, 3 fraction, 4 zone or offset.
TIME_REGEX = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)

PARSE_TIME_SQL = (
    "CASE WHEN regexp_matches({t}, '" + TIME_REGEX + "') THEN "
    "try_strptime(regexp_extract({t}, '" + TIME_REGEX + "', 1) || ' ' || "
    "regexp_extract({t}, '" + TIME_REGEX + "', 2), '%Y-%m-%d %H:%M:%S') + "
    "to_microseconds(coalesce(TRY_CAST(rpad(substr(regexp_extract({t}, '" + TIME_REGEX
    + "', 3), 2, 6), 6, '0') AS BIGINT), 0)) END"
)

CLEAN_PAYMENTS_CTE = """
WITH ranked AS (
  SELECT *,
         count(*) OVER (PARTITION BY TransactionId) AS n_rows,
         row_number() OVER (PARTITION BY TransactionId ORDER BY loaded_at DESC NULLS LAST,
           AccountId DESC NULLS LAST, CustomerId DESC NULLS LAST, CurrencyCode DESC NULLS LAST,
           CountryCode DESC NULLS LAST, ProviderId DESC NULLS LAST, ProductId DESC NULLS LAST,
           ProductCategory DESC NULLS LAST, ChannelId DESC NULLS LAST, Amount DESC NULLS LAST,
           Value DESC NULLS LAST, TransactionStartTime DESC NULLS LAST,
           PricingStrategy DESC NULLS LAST, FraudResult DESC NULLS LAST) AS rn
  FROM payments
),
checked AS (
  SELECT TransactionId, AccountId, CustomerId, CurrencyCode, CountryCode, ProviderId,
         ProductId, ProductCategory, ChannelId, Amount, Value,
         """ + PARSE_TIME_SQL.replace("{t}", "TransactionStartTime") + """ AS ts,
         TransactionStartTime AS raw_time, PricingStrategy, FraudResult, loaded_at, n_rows
  FROM ranked WHERE rn = 1
),
flagged AS (
  SELECT *,
         list_sort(list_filter([
           CASE WHEN AccountId IS NULL THEN 'missing:AccountId' END,
           CASE WHEN Amount IS NULL OR isnan(Amount) THEN 'missing:Amount' END,
           CASE WHEN ChannelId IS NULL THEN 'missing:ChannelId' END,
           CASE WHEN CountryCode IS NULL THEN 'missing:CountryCode' END,
           CASE WHEN CurrencyCode IS NULL THEN 'missing:CurrencyCode' END,
           CASE WHEN CustomerId IS NULL THEN 'missing:CustomerId' END,
           CASE WHEN ProductCategory IS NULL THEN 'missing:ProductCategory' END,
           CASE WHEN ProductId IS NULL THEN 'missing:ProductId' END,
           CASE WHEN ProviderId IS NULL THEN 'missing:ProviderId' END,
           CASE WHEN raw_time IS NULL THEN 'missing:TransactionStartTime' END,
           CASE WHEN TransactionId IS NULL THEN 'missing:TransactionId' END,
           CASE WHEN Value IS NULL THEN 'missing:Value' END,
           CASE WHEN raw_time IS NOT NULL AND ts IS NULL THEN 'bad_time' END
         ], lambda x: x IS NOT NULL)) AS reasons
  FROM checked
),
clean AS (
  SELECT TransactionId, AccountId, CustomerId, CurrencyCode, CountryCode, ProviderId,
         ProductId, ProductCategory, ChannelId, Amount, Value, ts AS TransactionStartTime,
         PricingStrategy, FraudResult, loaded_at
  FROM flagged WHERE len(reasons) = 0
)
"""

INGEST_PAYMENTS_SQL = CLEAN_PAYMENTS_CTE + "SELECT * FROM clean"

QUARANTINE_PAYMENTS_SQL = CLEAN_PAYMENTS_CTE + """
SELECT TransactionId, CustomerId, raw_time, loaded_at, n_rows, reasons
FROM flagged WHERE len(reasons) > 0
"""
