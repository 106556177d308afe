"""Silver and enriched records in DuckDB SQL, plus helpers shared by the other SQL modules."""

RUN_DATE = "DATE '2024-04-01'"

_NUMBER_PATTERN = r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)"
_LOCAL_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?"


def integer(text: str) -> str:
    return rf"IF(regexp_full_match(trim({text}), '[+-]?\d+'), TRY_CAST({text} AS INTEGER), NULL)"


def number(text: str) -> str:
    return f"IF(regexp_full_match(trim({text}), '{_NUMBER_PATTERN}'), TRY_CAST({text} AS DOUBLE), NULL)"


def day(text: str) -> str:
    parsed_date = f"try_strptime({text}, '%m/%d/%Y')::DATE"
    return rf"IF(regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}'), {parsed_date}, NULL)"


def instant(text: str) -> str:
    offset_hours, offset_minutes = (
        rf"coalesce(TRY_CAST(regexp_extract({text}, '[+-](\d\d):(\d\d)', {group}) AS INTEGER), 0)"
        for group in (1, 2)
    )
    return rf"""
        IF(regexp_full_match(trim({text}), '{_LOCAL_DATETIME_PATTERN}(Z|[+-]\d\d:\d\d)?'),
           TRY_CAST(regexp_extract({text}, '{_LOCAL_DATETIME_PATTERN}') AS TIMESTAMP)
               + to_minutes(IF(contains({text}, '+'), -1, 1) * (60 * {offset_hours} + {offset_minutes})),
           NULL)"""


def years_since(birth_date: str) -> str:
    return f"floor(({RUN_DATE} - {birth_date}) / 365)::BIGINT"


def typed_accounts(source: str, extra_columns: str = "") -> str:
    return f"""
        SELECT {integer("branchNumber")} AS branchNumber, type, {day("openDate")} AS openDate, id,
               {number("balance")} AS balance, currency, cust_id, {extra_columns}
        FROM {source}"""


def typed_customers(source: str, extra_columns: str = "") -> str:
    age = years_since(day("birthDate"))
    return f"""
        SELECT id, type, gender, {day("birthDate")} AS birthDate,
               IF({age} BETWEEN 18 AND 100, {age}, NULL) AS age,
               workActivity, occupationIndustry, {number("totalIncome")} AS totalIncome,
               relationshipStatus, habitationStatus,
               addresses_principalResidence_province AS province, schoolAttendance, schools, {extra_columns}
        FROM {source}"""


def typed_transactions(source: str, extra_columns: str = "") -> str:
    return f"""
        SELECT accountId, description, {number("currencyAmount")} AS amount,
               {instant("originationDateTime")} AS txn_time,
               categoryTags, locationRegion, locationCity, merchantId, {extra_columns}
        FROM {source}"""


def enriched(transactions_query: str, accounts_query: str) -> str:
    return f"""
        SELECT accountId, cust_id AS customerId, branchNumber, type AS accountType, amount,
               txn_time, categoryTags, merchantId, locationRegion, locationCity
        FROM ({transactions_query}) JOIN ({accounts_query}) ON accountId = id"""


SILVER_ACCOUNTS = typed_accounts("bronze_accounts")

SILVER_CUSTOMERS = typed_customers("bronze_customers")

CUSTOMER_AGE = f"SELECT id, birthDate, age FROM ({SILVER_CUSTOMERS})"

SILVER_TRANSACTIONS = typed_transactions("bronze_transactions")

ENRICHED_TRANSACTIONS = enriched(SILVER_TRANSACTIONS, SILVER_ACCOUNTS)

TRANSACTIONS_WITH_CUSTOMER = f"""
    SELECT t.*, cust_id AS customerId
    FROM ({SILVER_TRANSACTIONS}) t LEFT JOIN bronze_accounts ON accountId = id"""

TRANSACTION_FEATURES = f"""
    SELECT customerId, txn_time AS txn_ts, amount
    FROM ({ENRICHED_TRANSACTIONS})
    WHERE customerId IS NOT NULL AND txn_time IS NOT NULL"""
