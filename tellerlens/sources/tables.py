"""Names of the bronze (raw), silver (typed) and gold (aggregate) tables, and the raw schemas."""

BRONZE_ACCOUNTS = "bronze_accounts"
BRONZE_CUSTOMERS = "bronze_customers"
BRONZE_TRANSACTIONS = "bronze_transactions"

NEW_TRANSACTIONS = "new_transactions"
ACCOUNT_UPDATES = "account_updates"
CUSTOMER_UPDATES = "customer_updates"
TRANSACTION_LINES = "transaction_lines"
FEEDS = (NEW_TRANSACTIONS, ACCOUNT_UPDATES, CUSTOMER_UPDATES, TRANSACTION_LINES)

# Raw transactions ingested incrementally from CSV exports and deliveries (see `plans.intake`).
EXPORTED_TRANSACTIONS = "bronze_exported_transactions"
DELIVERED_TRANSACTIONS = "bronze_delivered_transactions"
TRANSACTION_INGEST_TABLES = (EXPORTED_TRANSACTIONS, DELIVERED_TRANSACTIONS)

SILVER_ACCOUNTS = "silver_accounts"
SILVER_CUSTOMERS = "silver_customers"
SILVER_TRANSACTIONS = "silver_transactions"

GOLD_CUSTOMER_RFM = "gold_customer_rfm"
GOLD_BRANCH_SUMMARY = "gold_branch_summary"
GOLD_MONTHLY_TREND = "gold_monthly_trend"
GOLD_CUSTOMER_SEGMENTS = "gold_customer_segments"
GOLD_CUSTOMER_CLUSTERS = "gold_customer_clusters"
GOLD_CLUSTER_PROFILE = "gold_cluster_profile"

# Each layer's tables, keyed by the short names used in reports.
BRONZE_TABLES = {
    "accounts": BRONZE_ACCOUNTS,
    "customers": BRONZE_CUSTOMERS,
    "transactions": BRONZE_TRANSACTIONS,
}
SILVER_TABLES = {
    "accounts": SILVER_ACCOUNTS,
    "customers": SILVER_CUSTOMERS,
    "transactions": SILVER_TRANSACTIONS,
}

RAW_PROVINCE_COLUMN = "addresses_principalResidence_province"

# Raw records store account and customer IDs as bigint and all other fields as strings.
ACCOUNT_COLUMNS = {
    "id": "bigint",
    "cust_id": "bigint",
    "branchNumber": "string",
    "type": "string",
    "openDate": "string",
    "iban": "string",
    "balance": "string",
    "currency": "string",
}
CUSTOMER_COLUMNS = {
    "id": "bigint",
    "type": "string",
    "gender": "string",
    "birthDate": "string",
    "workActivity": "string",
    "occupationIndustry": "string",
    "totalIncome": "string",
    "relationshipStatus": "string",
    "habitationStatus": "string",
    RAW_PROVINCE_COLUMN: "string",
    "schoolAttendance": "string",
    "schools": "string",
}
TRANSACTION_COLUMNS = {
    "accountId": "bigint",
    "description": "string",
    "currencyAmount": "string",
    "originationDateTime": "string",
    "categoryTags": "string",
    "locationRegion": "string",
    "locationCity": "string",
    "merchantId": "string",
}
CDC_COLUMNS = {"update_id": "bigint", "delivery_date": "date", "is_deleted": "boolean"}

RAW_TABLES = {
    BRONZE_ACCOUNTS: ACCOUNT_COLUMNS,
    BRONZE_CUSTOMERS: CUSTOMER_COLUMNS,
    BRONZE_TRANSACTIONS: TRANSACTION_COLUMNS,
    NEW_TRANSACTIONS: {"delivery_date": "date"} | TRANSACTION_COLUMNS,
    ACCOUNT_UPDATES: CDC_COLUMNS | ACCOUNT_COLUMNS,
    CUSTOMER_UPDATES: CDC_COLUMNS | CUSTOMER_COLUMNS,
    TRANSACTION_LINES: {
        "file_name": "string",
        "line_no": "bigint",
        "raw_line": "string",
    },
}


def get_raw_schema(table: str) -> str:
    """Return the declared schema of a raw table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in RAW_TABLES[table].items()
    )
