"""Column names and fixed lists shared by every job."""

KEY = "CustomerId"
EVENT_TIME = "TransactionStartTime"

# Fields a transaction must carry, in the order the source sends them.
REQUIRED_FIELDS = [
    "TransactionId", "AccountId", "CustomerId", "CurrencyCode", "CountryCode",
    "ProviderId", "ProductId", "ProductCategory", "ChannelId", "Amount", "Value",
    "TransactionStartTime",
]
OPTIONAL_FIELDS = ["PricingStrategy", "FraudResult"]
TRANSACTION_FIELDS = REQUIRED_FIELDS + OPTIONAL_FIELDS

RFM_COLUMNS = ["Recency", "Frequency", "Monetary"]

# Behaviour aggregates, in output order.
BEHAVIOUR_COLUMNS = [
    "Amount_sum", "Amount_mean", "Amount_std", "Amount_min", "Amount_max",
    "Value_sum", "Value_mean",
    "ProductCategory_nunique", "ProductCategory_mode",
    "ChannelId_nunique", "ChannelId_mode",
    "TransactionHour_mean", "TransactionHour_std", "TransactionDay_mean",
    "TransactionMonth_nunique", "TransactionYear_max",
]
FEATURE_COLUMNS = RFM_COLUMNS + BEHAVIOUR_COLUMNS

# Model inputs: 14 numeric columns, then 2 categorical ones.
NUMERIC_INPUTS = [
    "Recency", "Frequency", "Monetary",
    "Amount_sum", "Amount_mean", "Amount_std", "Amount_min", "Amount_max",
    "Value_sum", "Value_mean",
    "TransactionHour_mean", "TransactionHour_std", "TransactionDay_mean",
    "TransactionMonth_nunique",
]
CATEGORICAL_INPUTS = ["ProductCategory_mode", "ChannelId_mode"]
MODEL_INPUTS = NUMERIC_INPUTS + CATEGORICAL_INPUTS

LABEL = "is_high_risk"

# The ten product categories of the payment platform, as the source spells them.
PRODUCT_CATEGORIES = [
    "airtime", "financial_services", "utility_bill", "data_bundles", "tv",
    "transport", "ticket", "movies", "retail", "loan_repayment",
]

# Proxy-label risk score weights on unscaled segment means: recency, frequency, monetary.
RISK_WEIGHTS = (0.6, -0.2, -0.2)
