"""Column names, feature groups and schemas shared by all jobs."""

PAYMENT_ID = "transaction_id"
CUSTOMER = "customer_id"
AMOUNT = "amount"
TIME = "transaction_start_time"
LABEL = "is_high_risk"
AMOUNT_RATIO = "amount_vs_avg"

PAYMENT_COLUMNS = {
    PAYMENT_ID: "string",
    "batch_id": "string",
    "account_id": "string",
    "subscription_id": "string",
    CUSTOMER: "string",
    "currency_code": "string",
    "country_code": "int",
    "provider_id": "string",
    "product_id": "string",
    "product_category": "string",
    "channel_id": "string",
    AMOUNT: "double",
    "transaction_value": "double",
    TIME: "string",
    "pricing_strategy": "int",
    "fraud_result": "int",
}

# Required fields of a scoring request.
REQUEST_FIELDS = {
    CUSTOMER: "string",
    TIME: "string",
    "product_category": "string",
    "channel_id": "string",
    "currency_code": "string",
    "provider_id": "string",
    "product_id": "string",
    AMOUNT: "double",
    "total_transaction_amount": "double",
    "average_transaction_amount": "double",
    "transaction_variability": "double",
    "transaction_count": "bigint",
    "transaction_hour": "bigint",
    "transaction_day": "bigint",
    "transaction_month": "bigint",
    "transaction_year": "bigint",
    "pricing_strategy": "bigint",
}

# Maps partner column names and request keys to canonical names, e.g. CustomerId to customer_id.
PARTNER_COLUMN_MAPPING = {
    "Value" if name == "transaction_value" else name.title().replace("_", ""): name
    for name in (*PAYMENT_COLUMNS, *REQUEST_FIELDS)
}

# Columns grouped by their role in the model.
CUSTOMER_FIGURES = (
    "total_transaction_amount",
    "average_transaction_amount",
    "transaction_count",
    "transaction_variability",
)
DATE_FEATURES = (
    "transaction_hour",
    "transaction_day",
    "transaction_month",
    "transaction_year",
)
NUMERIC_FEATURES = (AMOUNT, *CUSTOMER_FIGURES, *DATE_FEATURES)
CATEGORY_COLUMNS = (
    "product_category",
    "channel_id",
    "pricing_strategy",
    "currency_code",
    "provider_id",
    "product_id",
)
PASSTHROUGH_COLUMNS = ("transaction_value", "fraud_result")

MODEL_NAME = "payer_risk"
SEED = 42


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


PAYMENT_SCHEMA = to_ddl(PAYMENT_COLUMNS)
CSV_LINE_SCHEMA = (
    "file_id bigint, line_no bigint, delivered_at timestamp_ntz, line_text string"
)
REQUEST_LOG_SCHEMA = "request_id bigint, received_at timestamp_ntz, payload string"
